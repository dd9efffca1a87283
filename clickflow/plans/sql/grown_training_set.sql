-- Every click with the date that added it and counts over the clicks up to that date.
WITH clicks AS (
    SELECT ip, app, device, os, channel, click_time, is_attributed,
           coalesce(CAST(click_time AS DATE), (SELECT min(CAST(click_time AS DATE)) FROM click_log)) AS added_on,
           CAST(dayofweek(click_time) + 1 AS INTEGER) AS day_of_week, CAST(hour(click_time) AS INTEGER) AS hour
    FROM click_log
)
SELECT added_on, ip, app, device, os, channel, click_time, is_attributed, day_of_week, hour,
       CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip ORDER BY added_on) END AS ip_count,
       CASE WHEN ip IS NOT NULL AND hour IS NOT NULL THEN count(*) OVER (PARTITION BY ip, day_of_week, hour ORDER BY added_on) END AS ip_day_hour,
       CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND channel IS NOT NULL THEN count(*) OVER (PARTITION BY ip, hour, channel ORDER BY added_on) END AS ip_hour_channel,
       CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND os IS NOT NULL THEN count(channel) OVER (PARTITION BY ip, hour, os ORDER BY added_on) END AS ip_hour_os,
       CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND app IS NOT NULL THEN count(channel) OVER (PARTITION BY ip, hour, app ORDER BY added_on) END AS ip_hour_app,
       CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND device IS NOT NULL THEN count(channel) OVER (PARTITION BY ip, hour, device ORDER BY added_on) END AS ip_hour_device
FROM clicks
