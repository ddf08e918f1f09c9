WITH boroughs AS (SELECT zone, min(borough) AS borough FROM zone_options GROUP BY zone)
SELECT DISTINCT request_id, taxi_type, pickup_hour, pickup_weekday, pickup_month,
       nullif(trip_distance::VARCHAR, 'nan')::DOUBLE AS trip_distance,
       nullif(fare_amount::VARCHAR, 'nan')::DOUBLE AS fare_amount,
       nullif(trip_duration_minutes::VARCHAR, 'nan')::DOUBLE AS trip_duration_minutes,
       vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
       coalesce(pickup.borough, 'Unknown') AS pickup_borough, pickup_zone,
       coalesce(dropoff.borough, 'Unknown') AS dropoff_borough, dropoff_zone
FROM tip_requests
LEFT JOIN boroughs AS pickup ON pickup.zone = pickup_zone
LEFT JOIN boroughs AS dropoff ON dropoff.zone = dropoff_zone
