SELECT request_id, count(trip_id) AS trips, avg(tip_given) AS tip_rate,
       avg(tip_amount) AS avg_tip_amount
FROM (
    SELECT DISTINCT request_id, taxi_type, pickup_zone, dropoff_zone, pickup_hour FROM tip_requests
)
LEFT JOIN model_table USING (taxi_type, pickup_zone, dropoff_zone, pickup_hour)
GROUP BY ALL
