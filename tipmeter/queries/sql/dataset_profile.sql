SELECT taxi_type, count(source_file) AS file_count,
       coalesce(sum(raw_rows), 0)::BIGINT AS raw_rows,
       coalesce(sum(clean_rows), 0)::BIGINT AS clean_rows,
       sum(least(coalesce(clean_rows, 0), cap))::BIGINT AS sampled_rows,
       (SELECT count(*) FROM zone_lookup) AS zone_count
FROM (VALUES ('yellow', 30000), ('green', 12000)) AS services (taxi_type, cap)
LEFT JOIN cleaning_funnel USING (taxi_type)
GROUP BY taxi_type
