WITH hot AS (
    SELECT taxi_type, trip_id, stage, list(slot ORDER BY slot) AS slots
    FROM stage_trips UNPIVOT (level_name FOR feature IN (
        vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    ))
    JOIN feature_vocabulary USING (taxi_type, stage, feature, level_name)
    GROUP BY ALL
), sizes AS (
    SELECT taxi_type, stage, count(*) AS levels FROM feature_vocabulary GROUP BY ALL
)
SELECT taxi_type, trip_id, stage, (6 + coalesce(levels, 0))::INT AS vector_size,
       [pickup_hour, pickup_weekday, pickup_month, trip_distance, fare_amount,
        trip_duration_minutes] AS numeric_values,
       coalesce(slots, []) AS hot_slots, (8 - len(hot_slots))::INT AS unseen_count
FROM stage_trips
LEFT JOIN hot USING (taxi_type, trip_id, stage)
LEFT JOIN sizes USING (taxi_type, stage)
