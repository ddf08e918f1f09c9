SELECT taxi_type, pickup_borough, pickup_zone,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount,
       (row_number() OVER (
           PARTITION BY taxi_type ORDER BY tip_rate DESC, trips DESC, pickup_borough, pickup_zone
       ))::INT AS zone_rank
FROM model_table
GROUP BY taxi_type, pickup_borough, pickup_zone
