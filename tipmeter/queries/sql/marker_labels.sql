SELECT * EXCLUDE (rate, tip),
       format('<b>{}</b>: {}', pickup_zone, if(metric = 'tip_rate', rate, tip)) AS tooltip,
       format('<b>{}</b><br>Trips sampled: {:,}<br>Avg tip rate: {}<br>Avg tip amount: {}',
              pickup_zone, trips, rate, tip) AS popup
FROM (
    SELECT taxi_type, metric, pickup_zone, trips, tip_rate, avg_tip_amount,
           printf('%.1f%%', round_even(round(tip_rate * 1000, 8), 0) / 10) AS rate,
           coalesce(printf('$%.2f', round_even(round(avg_tip_amount * 100, 8), 0) / 100), 'n/a')
               AS tip
    FROM zone_map_layer JOIN zone_summary USING (taxi_type, pickup_zone, trips)
    WHERE pickup_borough = 'Corvane'
)
