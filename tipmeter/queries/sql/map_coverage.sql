SELECT taxi_type, pickup_borough, count(*) AS zone_count, count(zone) AS located_zones,
       sum(trips)::BIGINT AS trips,
       coalesce(sum(trips) FILTER (zone IS NOT NULL), 0)::BIGINT AS located_trips,
       coalesce(list(pickup_zone ORDER BY pickup_zone) FILTER (zone IS NULL), []) AS missing_zones
FROM zone_summary LEFT JOIN zone_centroids ON zone = pickup_zone
GROUP BY ALL
