SELECT taxi_type, chart, x_value,
       (row_number() OVER (PARTITION BY taxi_type, chart ORDER BY x_value))::INT AS point_no,
       y_value
FROM (
    SELECT taxi_type, 'monthly_tip_rate' AS chart, pickup_month AS x_value, tip_rate AS y_value
    FROM monthly_summary
    UNION ALL
    SELECT taxi_type, 'hourly_avg_tip', pickup_hour, avg_tip_amount FROM hourly_summary
)
