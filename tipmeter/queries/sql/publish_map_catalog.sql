SELECT *,
       row_number() OVER (
           PARTITION BY taxi_type, metric
           ORDER BY pickup_borough = 'Unknown', trips DESC, pickup_borough
       ) = 1 AS is_default
FROM (
    SELECT taxi_type, pickup_borough, metric, count(*) AS markers, sum(trips)::BIGINT AS trips,
           min(metric_value) AS low_value, max(metric_value) AS high_value,
           avg(lat) AS centre_lat, avg(lon) AS centre_lon
    FROM zone_summary UNPIVOT (metric_value FOR metric IN (tip_rate, avg_tip_amount))
    JOIN zone_centroids ON zone = pickup_zone
    GROUP BY ALL
)
