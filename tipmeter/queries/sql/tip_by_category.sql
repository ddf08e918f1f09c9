SELECT taxi_type, feature, level_name,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       trips / any_value(service_trips) AS trip_share,
       tip_rate / nullif(any_value(service_rate), 0) AS rate_lift
FROM (
    SELECT * REPLACE (pickup_weekday::VARCHAR AS pickup_weekday),
           count(*) OVER (PARTITION BY taxi_type) AS service_trips,
           avg(tip_given) OVER (PARTITION BY taxi_type) AS service_rate
    FROM model_table
) UNPIVOT (level_name FOR feature IN (
    vendor_id, passenger_bucket, ratecode, store_and_fwd_flag, pickup_weekday, pickup_borough,
    dropoff_borough
))
GROUP BY taxi_type, feature, level_name
