WITH fit AS (
    SELECT * FROM model_table WHERE pickup_month <= 10
), peers AS (
    SELECT taxi_type, ratecode, pickup_zone, count(*) AS trips, avg(tip_given) AS rate,
           avg(log_tip_amount) FILTER (tip_given = 1) AS log_tip
    FROM fit GROUP BY ALL
), services AS (
    SELECT taxi_type, avg(tip_given) AS rate, avg(log_tip_amount) FILTER (tip_given = 1) AS log_tip
    FROM fit GROUP BY ALL HAVING max(tip_given) = 1
)
SELECT taxi_type, trip_id, tip_given, log_tip_amount, coalesce(peers.trips, 0) AS peer_trips,
       coalesce(peers.rate, services.rate) AS tip_probability,
       coalesce(peers.log_tip, services.log_tip) AS predicted_log_tip,
       greatest(exp(predicted_log_tip) - 1, 0) AS conditional_tip,
       tip_probability * conditional_tip AS expected_tip,
       (tip_probability >= 0.5)::INT AS predicted_label
FROM model_table
JOIN services USING (taxi_type)
LEFT JOIN peers USING (taxi_type, ratecode, pickup_zone)
WHERE pickup_month > 10
