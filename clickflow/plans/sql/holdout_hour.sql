-- Hour of each holdout click in UTC.
SELECT click_id, CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
FROM holdout_clicks
