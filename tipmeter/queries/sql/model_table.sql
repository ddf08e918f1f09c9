SELECT taxi_type, trip_id, pickup_hour, pickup_weekday, pickup_month, trip_distance, fare_amount,
       trip_duration_minutes, vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
       coalesce(pickup.borough, 'Unknown') AS pickup_borough,
       coalesce(pickup.zone, 'Unknown') AS pickup_zone,
       coalesce(dropoff.borough, 'Unknown') AS dropoff_borough,
       coalesce(dropoff.zone, 'Unknown') AS dropoff_zone,
       month_split, pulocationid, dolocationid, tip_amount, tip_given, log_tip_amount
FROM clean_trips
LEFT JOIN zone_names AS pickup ON pickup.location_id = pulocationid
LEFT JOIN zone_names AS dropoff ON dropoff.location_id = dolocationid
