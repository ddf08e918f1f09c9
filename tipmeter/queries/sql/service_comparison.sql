SELECT pickup_borough, pickup_zone,
       coalesce(yellow.trips, 0) AS yellow_count, coalesce(green.trips, 0) AS green_count,
       yellow.tip_rate AS yellow_tip_rate, green.tip_rate AS green_tip_rate,
       yellow.avg_tip_amount AS yellow_avg_tip, green.avg_tip_amount AS green_avg_tip,
       yellow.tip_rate - green.tip_rate AS rate_gap
FROM (SELECT * FROM zone_summary WHERE taxi_type = 'yellow') AS yellow
FULL JOIN (SELECT * FROM zone_summary WHERE taxi_type = 'green') AS green
    USING (pickup_borough, pickup_zone)
