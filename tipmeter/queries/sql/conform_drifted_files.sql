SELECT origin, trip_id, source_file, edition, try_cast(trunc(vendorid) AS INT) AS vendorid,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       CASE WHEN regexp_full_match(
                passenger_count::VARCHAR, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(passenger_count AS DOUBLE) END AS passenger_count,
       nullif(trip_distance::VARCHAR, 'nan')::DOUBLE AS trip_distance,
       try_cast(trunc(ratecodeid) AS INT) AS ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid,
       try_cast(trunc(payment_type) AS INT) AS payment_type,
       nullif(fare_amount::VARCHAR, 'nan')::DOUBLE AS fare_amount,
       nullif(tip_amount::VARCHAR, 'nan')::DOUBLE AS tip_amount,
       nullif(total_amount::VARCHAR, 'nan')::DOUBLE AS total_amount,
       try_cast(trunc(trip_type) AS INT) AS trip_type,
       nullif(ehail_fee::VARCHAR, 'nan')::DOUBLE AS ehail_fee
FROM (
    SELECT 'first' AS origin, 1 AS edition, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'reissue' AS origin, * FROM green_reissues
)
