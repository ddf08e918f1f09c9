SELECT locationid AS location_id,
       nullif(nullif(borough, ''), 'N/A') AS borough,
       nullif(nullif(zone, ''), 'N/A') AS zone,
       nullif(nullif(service_zone, ''), 'N/A') AS service_zone
FROM zone_lookup
