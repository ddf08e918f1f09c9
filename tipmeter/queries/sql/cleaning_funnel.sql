SELECT taxi_type, pickup_month, source_file, count(trip_id) AS raw_rows,
       count(*) FILTER (by_card) AS card_rows,
       count(*) FILTER (with_fare) AS fare_rows,
       count(*) FILTER (with_distance) AS distance_rows,
       count(*) FILTER (with_distance AND micros > 0) AS clean_rows,
       count(*) FILTER (with_distance AND micros > 180 * 60e6) AS long_rows,
       clean_rows / nullif(raw_rows, 0) AS clean_share
FROM taken_files
LEFT JOIN (
    SELECT *, payment_type = 1 AS by_card, by_card AND fare_amount > 0 AS with_fare,
           with_fare AND trip_distance > 0 AS with_distance,
           date_diff('microsecond', pickup_datetime, dropoff_datetime) AS micros
    FROM ingest_trips
) USING (taxi_type, pickup_month, source_file)
GROUP BY taxi_type, pickup_month, source_file
