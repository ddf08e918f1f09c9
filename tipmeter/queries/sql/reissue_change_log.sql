WITH delivered AS (
    SELECT origin, source_file, edition, trip_id,
           dense_rank() OVER (PARTITION BY source_file ORDER BY origin, edition) AS version,
           (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid) AS ride,
           struct_pack(ehail_fee, fare_amount, passenger_count, payment_type, ratecodeid,
                       store_and_fwd_flag, tip_amount, total_amount, trip_distance, trip_type) AS v
    FROM conform_drifted_files
), sides AS (
    SELECT source_file, edition, true AS is_new, trip_id, ride, v
    FROM delivered WHERE origin = 'reissue'
    UNION ALL
    SELECT source_file, later.edition, false, trip_id, ride, v
    FROM delivered
    JOIN (SELECT DISTINCT source_file, edition, version - 1 AS version FROM delivered) AS later
    USING (source_file, version)
), unmatched AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY source_file, edition, ride, v, is_new ORDER BY trip_id)
        > count(*) OVER (PARTITION BY source_file, edition, ride, v)
        - count(*) OVER (PARTITION BY source_file, edition, ride, v, is_new)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, edition, ride, is_new ORDER BY trip_id)
                  AS turn
    FROM unmatched
)
SELECT source_file, edition,
       CASE WHEN a.trip_id IS NULL THEN 'added' WHEN b.trip_id IS NULL THEN 'dropped'
            ELSE 'corrected' END AS change,
       coalesce(b.trip_id, a.trip_id) AS trip_id, a.trip_id AS old_trip_id,
       a.v.tip_amount AS old_tip_amount, b.v.tip_amount AS new_tip_amount,
       [name FOR name IN [
           if(a.v.ehail_fee IS DISTINCT FROM b.v.ehail_fee, 'ehail_fee', NULL),
           if(a.v.fare_amount IS DISTINCT FROM b.v.fare_amount, 'fare_amount', NULL),
           if(a.v.passenger_count IS DISTINCT FROM b.v.passenger_count, 'passenger_count', NULL),
           if(a.v.payment_type IS DISTINCT FROM b.v.payment_type, 'payment_type', NULL),
           if(a.v.ratecodeid IS DISTINCT FROM b.v.ratecodeid, 'ratecodeid', NULL),
           if(a.v.store_and_fwd_flag IS DISTINCT FROM b.v.store_and_fwd_flag,
              'store_and_fwd_flag', NULL),
           if(a.v.tip_amount IS DISTINCT FROM b.v.tip_amount, 'tip_amount', NULL),
           if(a.v.total_amount IS DISTINCT FROM b.v.total_amount, 'total_amount', NULL),
           if(a.v.trip_distance IS DISTINCT FROM b.v.trip_distance, 'trip_distance', NULL),
           if(a.v.trip_type IS DISTINCT FROM b.v.trip_type, 'trip_type', NULL)
       ] IF name IS NOT NULL AND a.trip_id IS NOT NULL AND b.trip_id IS NOT NULL] AS changed_columns
FROM (SELECT * FROM turns WHERE NOT is_new) AS a
FULL JOIN (SELECT * FROM turns WHERE is_new) AS b USING (source_file, edition, ride, turn)
