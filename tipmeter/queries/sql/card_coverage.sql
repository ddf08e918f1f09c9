SELECT taxi_type, coalesce(borough, 'Unknown') AS pickup_borough,
       coalesce(zone, 'Unknown') AS pickup_zone, count(*) AS raw_trips,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       raw_trips - card_trips - cash_trips AS other_trips,
       count(tip_given) AS clean_trips, count(tip_given) / count(*) AS clean_share
FROM ingest_trips
LEFT JOIN (SELECT taxi_type, trip_id, tip_given FROM clean_trips) USING (taxi_type, trip_id)
LEFT JOIN zone_names ON location_id = pulocationid
GROUP BY 1, 2, 3
