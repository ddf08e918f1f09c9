WITH met AS (
    SELECT *, unnest(['classifier', 'regressor']) AS stage
    FROM (
        SELECT 'test' AS origin, * FROM model_table WHERE pickup_month > 10
        UNION ALL BY NAME
        SELECT 'request' AS origin, * FROM request_features WHERE taxi_type IN ('yellow', 'green')
    ) UNPIVOT (level_name FOR feature IN (
        vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    ))
)
SELECT taxi_type, stage, origin, feature, level_name, count(*) AS occurrences
FROM met ANTI JOIN feature_vocabulary USING (taxi_type, stage, feature, level_name)
GROUP BY ALL
