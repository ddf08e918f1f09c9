SELECT taxi_type, pickup_month, column_name, count(*) AS raw_rows,
       count(*) - count(value) AS missing_rows, count(*) FILTER (value = 0) AS zero_rows,
       count(*) FILTER (value < 0) AS negative_rows, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ingest_trips
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    vendorid, passenger_count, trip_distance, ratecodeid, payment_type, fare_amount, tip_amount,
    total_amount
))
GROUP BY ALL
