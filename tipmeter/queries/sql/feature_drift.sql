WITH weighted AS (
    SELECT *, count(*) FILTER (pickup_month <= 10) OVER (PARTITION BY taxi_type) AS fit_trips,
           count(*) FILTER (pickup_month > 10) OVER (PARTITION BY taxi_type) AS test_trips,
           if(pickup_month <= 10, test_trips, -fit_trips) AS weight
    FROM model_table
), gaps AS (
    SELECT taxi_type, feature, 'max_cdf_gap' AS measure, fit_trips, test_trips,
           abs(sum(weight) OVER (PARTITION BY taxi_type, feature ORDER BY value)) AS gap
    FROM weighted UNPIVOT (value FOR feature IN (trip_distance, fare_amount, trip_duration_minutes))
    UNION ALL
    SELECT taxi_type, feature, 'total_variation', fit_trips, test_trips, abs(sum(weight))
    FROM (
        SELECT * REPLACE (
            pickup_hour::VARCHAR AS pickup_hour, pickup_weekday::VARCHAR AS pickup_weekday
        ) FROM weighted
    ) UNPIVOT (level_name FOR feature IN (
        pickup_hour, pickup_weekday, vendor_id, passenger_bucket, ratecode, store_and_fwd_flag,
        pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    ))
    GROUP BY taxi_type, feature, fit_trips, test_trips, level_name
)
SELECT taxi_type, feature, measure, fit_trips, test_trips,
       if(measure = 'max_cdf_gap', max(gap), sum(gap) / 2) / fit_trips / test_trips AS drift
FROM gaps
WHERE fit_trips > 0 AND test_trips > 0
GROUP BY taxi_type, feature, measure, fit_trips, test_trips
