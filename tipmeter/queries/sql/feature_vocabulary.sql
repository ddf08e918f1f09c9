SELECT taxi_type, stage, feature, level_name,
       (5 + row_number() OVER (PARTITION BY taxi_type, stage ORDER BY list_position([
           'vendor_id', 'passenger_bucket', 'ratecode', 'store_and_fwd_flag',
           'pickup_borough', 'pickup_zone', 'dropoff_borough', 'dropoff_zone'
       ], feature), level_name))::INT AS slot,
       count(*) AS trips
FROM stage_trips
    UNPIVOT (level_name FOR feature IN (
        vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    ))
WHERE pickup_month <= 10
GROUP BY taxi_type, stage, feature, level_name
