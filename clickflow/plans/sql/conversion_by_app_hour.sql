-- Clicks, installs and install rate per app and UTC hour.
SELECT app, CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS installs,
       CASE WHEN count(is_attributed) > 0
            THEN sum(CASE WHEN is_attributed = 1 THEN 1.0 ELSE 0.0 END) / count(is_attributed) END AS install_rate
FROM click_log GROUP BY ALL
