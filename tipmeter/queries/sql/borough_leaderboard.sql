SELECT taxi_type, metric, pickup_zone,
       (row_number() OVER (
           PARTITION BY taxi_type, metric ORDER BY value DESC NULLS LAST, trips DESC, pickup_zone
       ))::INT AS list_no,
       trips, tip_rate, avg_tip_amount,
       round_even(tip_rate * 1000, 0) / 1000 AS tip_rate_shown,
       round_even(round(avg_tip_amount * 100, 8), 0) / 100 AS avg_tip_shown
FROM (
    SELECT *, unnest(['tip_rate', 'avg_tip_amount', 'trips']) AS metric,
           round(unnest([tip_rate, avg_tip_amount, trips]), 10) AS value
    FROM zone_summary
    WHERE pickup_borough = 'Corvane'
)
