WITH parsed AS (
    SELECT feature_pos, properties.zone AS zone, geometry.type AS geometry_type,
           CASE geometry.type
               WHEN 'Polygon' THEN [try_cast(geometry.coordinates AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(geometry.coordinates AS DOUBLE[][][][])
           END AS polygons,
           flatten([rings[1] FOR rings IN polygons]) AS listed,
           CASE WHEN list_bool_and([p[1] + p[2] IS NOT NULL FOR p IN listed]) THEN listed
                ELSE [] END AS points
    FROM zone_shapes
)
SELECT feature_pos, zone, geometry_type, len(points)::INT AS point_count,
       [p[1] FOR p IN points] AS lons, [p[2] FOR p IN points] AS lats,
       list_avg(lats) AS lat, list_avg(lons) AS lon
FROM parsed
