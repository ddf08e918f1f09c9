SELECT *,
       printf('#%02x%02x%02x', trunc(30 + 80 * (1 - intensity))::INT,
              trunc(110 + 130 * intensity)::INT, trunc(200 - 150 * intensity)::INT) AS fill_color,
       trunc(8 + 12 * intensity)::INT AS radius
FROM (
    SELECT taxi_type, metric, pickup_zone, trips, metric_value, lat, lon,
           (metric_value - min(metric_value) OVER one_map)
               / greatest(max(metric_value) OVER one_map - min(metric_value) OVER one_map, 1e-6)
               AS intensity
    FROM zone_summary UNPIVOT (metric_value FOR metric IN (tip_rate, avg_tip_amount))
    JOIN zone_centroids ON zone = pickup_zone
    WHERE pickup_borough = 'Corvane'
    WINDOW one_map AS (PARTITION BY taxi_type, metric)
)
