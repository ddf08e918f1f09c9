-- NaN is recognised by its text, because Parquet statistics make DuckDB skip rows under isnan().
SELECT taxi_type, trip_id, source_file, pickup_month, vendorid,
       coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
       coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
       nullif(passenger_count::VARCHAR, 'nan')::DOUBLE AS passenger_count,
       nullif(trip_distance::VARCHAR, 'nan')::DOUBLE AS trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       nullif(fare_amount::VARCHAR, 'nan')::DOUBLE AS fare_amount,
       nullif(tip_amount::VARCHAR, 'nan')::DOUBLE AS tip_amount,
       nullif(total_amount::VARCHAR, 'nan')::DOUBLE AS total_amount,
       nullif(airport_fee::VARCHAR, 'nan')::DOUBLE AS airport_fee,
       trip_type,
       nullif(ehail_fee::VARCHAR, 'nan')::DOUBLE AS ehail_fee
FROM (
    SELECT 'yellow' AS taxi_type, * FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, * FROM green_trips
)
JOIN taken_files USING (taxi_type, source_file)
