WITH visits AS (
    SELECT taxi_type, 'pickup' AS trip_end, pulocationid AS location_id FROM clean_trips
    UNION ALL
    SELECT taxi_type, 'dropoff', dolocationid FROM clean_trips
), counted AS (
    SELECT taxi_type, trip_end, visits.location_id,
           CASE WHEN visits.location_id IS NULL THEN 'null_id'
                WHEN named.location_id IS NULL THEN 'not_in_lookup'
                WHEN borough IS NULL OR zone IS NULL THEN 'missing_name' END AS cause,
           count(*) AS trips
    FROM visits LEFT JOIN zone_names AS named ON named.location_id = visits.location_id
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY taxi_type, trip_end) AS trip_share
FROM counted
QUALIFY cause IS NOT NULL
