-- Clicks per (ip) over the whole log, a null key being a group of its own.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM click_log
)
SELECT ip, CAST(count(*) AS BIGINT) AS ip_count
FROM calendar
GROUP BY ip
