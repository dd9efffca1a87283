-- Train-split model inputs with no null feature or label.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM click_log
),
featured AS (SELECT *, CAST(CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS BIGINT) AS ip_count,
       CAST(CASE WHEN ip IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, day_of_week, hour) END AS BIGINT) AS ip_day_hour,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND channel IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, hour, channel) END AS BIGINT) AS ip_hour_channel,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND os IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, os) END AS BIGINT) AS ip_hour_os,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND app IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, app) END AS BIGINT) AS ip_hour_app,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND device IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, device) END AS BIGINT) AS ip_hour_device FROM calendar),
ranked AS (SELECT *, row_number() OVER (ORDER BY click_time ASC NULLS FIRST, ip ASC NULLS FIRST, app ASC NULLS FIRST, device ASC NULLS FIRST, os ASC NULLS FIRST, channel ASC NULLS FIRST, attributed_time ASC NULLS FIRST, is_attributed ASC NULLS FIRST) AS rank FROM featured)
SELECT hour, device, app, os, channel, day_of_week, ip_count, ip_day_hour, ip_hour_channel,
       ip_hour_os, ip_hour_app, ip_hour_device, is_attributed
FROM ranked
WHERE rank <= 500000
  AND hour IS NOT NULL AND device IS NOT NULL AND app IS NOT NULL AND os IS NOT NULL
  AND channel IS NOT NULL AND day_of_week IS NOT NULL AND ip_count IS NOT NULL
  AND ip_day_hour IS NOT NULL AND ip_hour_channel IS NOT NULL AND ip_hour_os IS NOT NULL
  AND ip_hour_app IS NOT NULL AND ip_hour_device IS NOT NULL AND is_attributed IS NOT NULL
