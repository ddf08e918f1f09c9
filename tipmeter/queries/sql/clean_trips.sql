-- Clean card trips with every feature but the zone names.
SELECT * REPLACE (coalesce(nullif(store_and_fwd_flag, ''), 'Unknown') AS store_and_fwd_flag),
       hour(pickup_datetime)::INT AS pickup_hour,
       (isodow(pickup_datetime) - 1)::INT AS pickup_weekday,
       least(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 60, 180)
           AS trip_duration_minutes,
       coalesce(vendorid, -1)::VARCHAR AS vendor_id,
       coalesce(ratecodeid, 99)::VARCHAR AS ratecode,
       CASE WHEN passenger_count >= 6 THEN '6+'
            WHEN passenger_count >= 1 THEN trunc(passenger_count)::INT::VARCHAR
            ELSE 'Unknown' END AS passenger_bucket,
       CASE WHEN pickup_month <= 9 THEN 'train' WHEN pickup_month = 10 THEN 'valid'
            ELSE 'test' END AS month_split,
       coalesce(tip_amount > 0, false)::INT AS tip_given,
       ln(1 + CASE WHEN tip_amount < 0 THEN 0 ELSE tip_amount END) AS log_tip_amount
FROM ingest_trips
WHERE payment_type = 1 AND fare_amount > 0 AND trip_distance > 0
  AND dropoff_datetime > pickup_datetime
