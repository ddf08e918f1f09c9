SELECT taxi_type, pickup_hour,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount
FROM clean_trips
GROUP BY ALL
