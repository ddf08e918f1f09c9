WITH entries AS (
    SELECT *, {
        'ride': (taxi_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid),
        'fare': abs(fare_amount),
        'tip': sign(fare_amount) * tip_amount + 0,
        'total': sign(fare_amount) * total_amount + 0
    } AS fit
    FROM ingest_trips WHERE fare_amount != 0
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY fit, fare_amount > 0 ORDER BY trip_id) AS turn
    FROM entries
)
SELECT reversal.taxi_type, reversal.trip_id, reversal.pickup_month, reversal.fare_amount,
       reversal.tip_amount, charge.trip_id AS cancelled_trip_id,
       charge.pickup_month AS cancelled_month, clean.trip_id IS NOT NULL AS in_model_table
FROM turns AS reversal
LEFT JOIN (SELECT * FROM turns WHERE fare_amount > 0) AS charge USING (fit, turn)
LEFT JOIN clean_trips AS clean
       ON clean.taxi_type = charge.taxi_type AND clean.trip_id = charge.trip_id
WHERE reversal.fare_amount < 0
