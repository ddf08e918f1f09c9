SELECT 'monthly' AS summary_name, taxi_type, '' AS pickup_borough,
       pickup_month::VARCHAR AS group_name, trips, tip_rate, avg_tip_amount, avg_fare_amount
FROM monthly_summary
UNION ALL
SELECT 'hourly', taxi_type, '', pickup_hour::VARCHAR, trips, tip_rate, avg_tip_amount, NULL
FROM hourly_summary
UNION ALL
SELECT 'zone', taxi_type, pickup_borough, pickup_zone, trips, tip_rate, avg_tip_amount, NULL
FROM zone_summary
