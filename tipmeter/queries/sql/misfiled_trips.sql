SELECT *, trips / sum(trips) OVER (PARTITION BY taxi_type, pickup_month) AS file_share,
       (pickup_month - date_diff('month', DATE '2024-12-01', calendar_month))::INT AS months_late,
       (pickup_month > 10) <> (calendar_month >= DATE '2025-11-01') AS crosses_split
FROM (
    SELECT taxi_type, pickup_month, date_trunc('month', pickup_datetime)::DATE AS calendar_month,
           count(*) AS trips
    FROM clean_trips
    GROUP BY ALL
)
