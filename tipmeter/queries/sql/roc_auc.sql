-- The Mann-Whitney statistic, from the mid-ranks of the tipped trips.
WITH ranked AS (
    SELECT taxi_type, score_name, tip_given,
           rank() OVER (PARTITION BY taxi_type, score_name ORDER BY score)
               + (count(*) OVER (PARTITION BY taxi_type, score_name, score) - 1) / 2 AS mid_rank
    FROM (
        SELECT taxi_type, tip_given, tip_probability AS baseline, trip_distance, fare_amount,
               trip_duration_minutes
        FROM baseline_scores JOIN clean_trips USING (taxi_type, trip_id, tip_given)
    )
    UNPIVOT (score FOR score_name IN (baseline, trip_distance, fare_amount, trip_duration_minutes))
)
SELECT taxi_type, score_name, count(*) FILTER (tip_given = 1) AS positives,
       count(*) FILTER (tip_given = 0) AS negatives,
       (sum(mid_rank * tip_given) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY taxi_type, score_name
