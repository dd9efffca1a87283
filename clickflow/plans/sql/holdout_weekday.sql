-- Weekday (Sunday 1) of each holdout click in UTC.
SELECT click_id, CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week
FROM holdout_clicks
