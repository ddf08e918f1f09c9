SELECT taxi_type, pickup_datetime::DATE AS pickup_date,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       (sum(count(*)) OVER last_week)::BIGINT AS week_trips,
       sum(sum(tip_given)) OVER last_week / week_trips AS week_tip_rate
FROM clean_trips
GROUP BY taxi_type, pickup_date
WINDOW last_week AS (PARTITION BY taxi_type ORDER BY pickup_date RANGE INTERVAL 6 DAYS PRECEDING)
