SELECT taxi_type, count(log_error) AS tipped_trips,
       sqrt(avg(log_error ** 2)) AS rmse_log_tip, avg(abs(log_error)) AS mae_log_tip,
       count(error) AS known_tips,
       sqrt(avg(error ** 2)) AS rmse_expected_tip, avg(abs(error)) AS mae_expected_tip
FROM (
    SELECT taxi_type, expected_tip - tip_amount AS error,
           CASE WHEN tip_amount > 0 THEN predicted_log_tip - scores.log_tip_amount END AS log_error
    FROM baseline_scores AS scores JOIN clean_trips USING (taxi_type, trip_id)
)
GROUP BY ALL
