SELECT taxi_type, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       avg(fare_amount) AS avg_fare_amount, avg(trip_duration_minutes) AS avg_duration_minutes,
       trips / sum(trips) OVER (PARTITION BY taxi_type, pickup_borough, pickup_zone) AS pickup_share
FROM model_table
GROUP BY taxi_type, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
