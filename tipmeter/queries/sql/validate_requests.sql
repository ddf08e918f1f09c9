WITH numbers AS (
    SELECT request_id, 'out_of_range' AS problem,
           pickup_hour BETWEEN 0 AND 23 AS pickup_hour,
           pickup_weekday BETWEEN 0 AND 6 AS pickup_weekday,
           pickup_month BETWEEN 1 AND 12 AS pickup_month,
           trip_distance BETWEEN 0.1 AND 30 AS trip_distance,
           fare_amount BETWEEN 3 AND 120 AS fare_amount,
           trip_duration_minutes BETWEEN 1 AND 120 AS trip_duration_minutes
    FROM request_features
), choices AS (
    SELECT request_id, 'not_a_choice' AS problem,
           taxi_type IN ('yellow', 'green') AS taxi_type,
           vendor_id IN ('1', '2', '6', '7') AS vendor_id,
           passenger_bucket IN ('Unknown', '1', '2', '3', '4', '5', '6+') AS passenger_bucket,
           ratecode IN ('1', '2', '3', '4', '5', '6', '99') AS ratecode,
           store_and_fwd_flag IN ('N', 'Y', 'Unknown') AS store_and_fwd_flag,
           CASE WHEN pickup_zone IS NOT NULL
                THEN pickup_zone IN (SELECT zone FROM zone_options) END AS pickup_zone,
           CASE WHEN dropoff_zone IS NOT NULL
                THEN dropoff_zone IN (SELECT zone FROM zone_options) END AS dropoff_zone
    FROM request_features
)
SELECT request_id, field_name, if(allowed IS NULL, 'missing', problem) AS problem
FROM (
    FROM numbers UNPIVOT INCLUDE NULLS
        (allowed FOR field_name IN (COLUMNS(* EXCLUDE (request_id, problem))))
    UNION ALL
    FROM choices UNPIVOT INCLUDE NULLS
        (allowed FOR field_name IN (COLUMNS(* EXCLUDE (request_id, problem))))
)
WHERE allowed IS NOT TRUE
