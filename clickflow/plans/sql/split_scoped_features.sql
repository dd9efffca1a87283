-- Train and test rows with counts taken within their own split.
WITH ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY click_time ASC NULLS FIRST, ip ASC NULLS FIRST, app ASC NULLS FIRST, device ASC NULLS FIRST, os ASC NULLS FIRST, channel ASC NULLS FIRST, attributed_time ASC NULLS FIRST, is_attributed ASC NULLS FIRST) AS BIGINT) AS rank FROM click_log
),
cut AS (
    SELECT *, CASE WHEN rank <= 500000 THEN 'train' ELSE 'test' END AS split
    FROM ranked WHERE rank <= 500000 OR rank BETWEEN 700001 AND 780000
),
calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM cut
)
SELECT rank, split, ip, app, device, os, channel, click_time, is_attributed, day_of_week, hour,
       CAST(CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY split, ip) END AS BIGINT) AS ip_count,
       CAST(CASE WHEN ip IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
                 THEN count(*) OVER (PARTITION BY split, ip, day_of_week, hour) END AS BIGINT) AS ip_day_hour,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND channel IS NOT NULL
                 THEN count(*) OVER (PARTITION BY split, ip, hour, channel) END AS BIGINT) AS ip_hour_channel,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND os IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY split, ip, hour, os) END AS BIGINT) AS ip_hour_os,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND app IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY split, ip, hour, app) END AS BIGINT) AS ip_hour_app,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND device IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY split, ip, hour, device) END AS BIGINT) AS ip_hour_device
FROM calendar
