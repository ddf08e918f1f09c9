SELECT taxi_type,
       count(*) FILTER (month_split <> 'test') AS samples_train_valid,
       count(*) FILTER (month_split = 'valid') AS samples_valid,
       count(*) FILTER (month_split = 'test') AS samples_test,
       count(*) FILTER (month_split <> 'test' AND tip_given = 1) AS tipped_fit,
       count(*) FILTER (month_split = 'test' AND tip_given = 1) AS tipped_test,
       avg(tip_given) FILTER (month_split = 'test') AS tip_rate_test
FROM clean_trips
GROUP BY ALL
