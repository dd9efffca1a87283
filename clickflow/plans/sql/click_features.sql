-- Every click with calendar features and the six counts over the whole log.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM click_log
)
SELECT ip, app, device, os, channel, click_time, is_attributed, day_of_week, hour,
       CAST(CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS BIGINT) AS ip_count,
       CAST(CASE WHEN ip IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, day_of_week, hour) END AS BIGINT) AS ip_day_hour,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND channel IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, hour, channel) END AS BIGINT) AS ip_hour_channel,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND os IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, os) END AS BIGINT) AS ip_hour_os,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND app IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, app) END AS BIGINT) AS ip_hour_app,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND device IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, device) END AS BIGINT) AS ip_hour_device
FROM calendar
