WITH months AS (
    SELECT taxi_type, pickup_borough, pickup_zone, pickup_month,
           count(*) AS trips, avg(tip_given) AS tip_rate,
           sum(sum(tip_given)) OVER so_far / sum(count(*)) OVER so_far AS rate_to_date,
           (row_number() OVER (
               PARTITION BY taxi_type, pickup_month
               ORDER BY tip_rate DESC, trips DESC, pickup_borough, pickup_zone
           ))::INT AS zone_rank
    FROM model_table
    GROUP BY taxi_type, pickup_borough, pickup_zone, pickup_month
    WINDOW so_far AS (PARTITION BY taxi_type, pickup_borough, pickup_zone ORDER BY pickup_month)
)
SELECT * FROM months
LEFT JOIN (
    SELECT taxi_type, pickup_borough, pickup_zone, pickup_month + 1 AS pickup_month,
           tip_rate AS previous_rate, zone_rank AS previous_rank
    FROM months
) USING (taxi_type, pickup_borough, pickup_zone, pickup_month)
