SELECT taxi_type, pickup_month,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       avg(fare_amount) AS avg_fare_amount
FROM clean_trips
GROUP BY ALL
