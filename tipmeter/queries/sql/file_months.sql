SELECT file_name, taxi_type, pickup_month,
       CASE WHEN pickup_month <= 9 THEN 'train' WHEN pickup_month = 10 THEN 'valid'
            WHEN pickup_month > 10 THEN 'test' END AS month_split,
       (SELECT count(*) FROM yellow_trips WHERE source_file = file_name)
           + (SELECT count(*) FROM green_trips WHERE source_file = file_name) AS raw_rows
FROM trip_files LEFT JOIN taken_files ON source_file = file_name
