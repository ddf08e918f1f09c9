WITH newest AS (
    SELECT 'green' AS taxi_type, * FROM conform_drifted_files WHERE origin = 'reissue'
    QUALIFY edition = max(edition) OVER (PARTITION BY source_file)
), in_use AS (
    SELECT taxi_type, pickup_month, 1 AS edition, tip_given, tip_amount, fare_amount
    FROM clean_trips ANTI JOIN newest USING (taxi_type, source_file)
    UNION ALL
    SELECT taxi_type, pickup_month, edition, coalesce(tip_amount > 0, false)::INT, tip_amount,
           fare_amount
    FROM newest JOIN taken_files USING (taxi_type, source_file)
    WHERE payment_type = 1 AND fare_amount > 0 AND trip_distance > 0
      AND dropoff_datetime > pickup_datetime
)
SELECT taxi_type, pickup_month, edition,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       avg(fare_amount) AS avg_fare_amount
FROM in_use
GROUP BY ALL
