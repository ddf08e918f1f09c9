SELECT taxi_type, pickup_borough, pickup_zone, place::INT AS zone_rank,
       trips, tip_rate, avg_tip_amount,
       round_even(tip_rate * 1000, 0) / 1000 AS tip_rate_shown,
       round_even(round(avg_tip_amount * 100, 8), 0) / 100 AS avg_tip_shown
FROM (
    SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY zone_rank) AS place
    FROM zone_summary
    WHERE trips >= 100
)
WHERE place <= 15
