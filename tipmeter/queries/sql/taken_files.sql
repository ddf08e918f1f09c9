-- The year's monthly files. A file's month is its place in name order.
SELECT file_name AS source_file, delivered_at, split_part(file_name, '_', 1) AS taxi_type,
       (row_number() OVER (PARTITION BY taxi_type ORDER BY file_name))::INT AS pickup_month
FROM trip_files
WHERE regexp_full_match(file_name, '(?s)(yellow|green)_tripdata_2025-.*\.parquet')
