SELECT *, (row_number() OVER (ORDER BY borough, zone))::INT AS option_no
FROM (SELECT DISTINCT pickup_zone AS zone, pickup_borough AS borough FROM model_table)
