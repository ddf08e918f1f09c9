SELECT taxi_type, pickup_weekday, pickup_hour,
       (row_number() OVER (
           PARTITION BY taxi_type, pickup_weekday, pickup_hour
           ORDER BY round(avg(tip_amount), 6) DESC, count(*) DESC, pickup_borough, pickup_zone
       ))::INT AS zone_rank,
       pickup_borough, pickup_zone,
       count(*) AS trips, avg(tip_given) AS tip_rate, avg(tip_amount) AS avg_tip_amount
FROM (
    SELECT * FROM model_table
    QUALIFY count(*) OVER (PARTITION BY taxi_type, pickup_borough, pickup_zone) >= 100
)
GROUP BY taxi_type, pickup_weekday, pickup_hour, pickup_borough, pickup_zone
HAVING avg_tip_amount IS NOT NULL
QUALIFY zone_rank <= 5
