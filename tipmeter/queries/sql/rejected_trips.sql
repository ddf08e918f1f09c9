SELECT taxi_type, trip_id, source_file, pickup_month, reasons[1] AS first_reason, reasons
FROM (
    SELECT *, list_filter([
        CASE WHEN (payment_type = 1) IS NOT TRUE THEN 'not_card' END,
        CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'bad_fare' END,
        CASE WHEN (trip_distance > 0) IS NOT TRUE THEN 'bad_distance' END,
        CASE WHEN (dropoff_datetime > pickup_datetime) IS NOT TRUE THEN 'bad_duration' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM ingest_trips
)
WHERE len(reasons) > 0
