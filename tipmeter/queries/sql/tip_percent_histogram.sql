SELECT *, trips / sum(trips) OVER service AS trip_share,
       sum(trips) OVER (service ORDER BY tip_percent) / sum(trips) OVER service AS cumulative_share
FROM (
    SELECT taxi_type, floor(least(100 * tip_amount / fare_amount + 1e-6, 100))::INT AS tip_percent,
           count(*) AS trips, avg(tip_amount) AS avg_tip_amount
    FROM clean_trips
    WHERE tip_amount > 0
    GROUP BY ALL
)
WINDOW service AS (PARTITION BY taxi_type)
