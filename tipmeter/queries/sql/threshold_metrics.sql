SELECT taxi_type, threshold_pct,
       count(*) FILTER (predicted AND tip_given = 1) AS tp,
       count(*) FILTER (predicted AND tip_given = 0) AS fp,
       count(*) FILTER (NOT predicted AND tip_given = 1) AS fn,
       count(*) FILTER (NOT predicted AND tip_given = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision_value,
       tp / greatest(tp + fn, 1) AS recall_value,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_value
FROM (
    SELECT *, tip_probability >= threshold_pct / 100 AS predicted
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM baseline_scores)
)
GROUP BY taxi_type, threshold_pct
