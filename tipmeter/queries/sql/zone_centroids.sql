SELECT zone, feature_pos, point_count, lat, lon
FROM feature_outlines
WHERE zone IS NOT NULL AND point_count > 0
QUALIFY feature_pos = max(feature_pos) OVER (PARTITION BY zone)
