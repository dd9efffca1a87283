-- Every click with ip_count and ip_hour_os attached by left joins; null keys never match.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM click_log
),
by_ip AS (SELECT ip, count(*) AS ip_count FROM calendar GROUP BY ip),
by_ip_hour_os AS (SELECT ip, hour, os, count(channel) AS ip_hour_os FROM calendar GROUP BY ip, hour, os)
SELECT c.ip, c.app, c.device, c.os, c.channel, c.click_time, c.is_attributed,
       CAST(a.ip_count AS BIGINT) AS ip_count, CAST(b.ip_hour_os AS BIGINT) AS ip_hour_os
FROM calendar c
LEFT JOIN by_ip a ON a.ip = c.ip
LEFT JOIN by_ip_hour_os b ON b.ip = c.ip AND b.hour = c.hour AND b.os = c.os
