-- What was known about each click when it happened.
WITH timed AS (
    SELECT *, epoch_us(click_time) AS t FROM click_log
), installs AS (
    SELECT app, greatest(t, epoch_us(attributed_time)) AS at
    FROM timed
    WHERE is_attributed = 1 AND t IS NOT NULL AND attributed_time IS NOT NULL AND app IS NOT NULL
), known AS (
    SELECT m.app, m.t, count(i.at) AS n
    FROM (SELECT DISTINCT app, t FROM timed WHERE app IS NOT NULL AND t IS NOT NULL) m
    LEFT JOIN installs i ON i.app = m.app AND i.at < m.t
    GROUP BY m.app, m.t
)
SELECT ip, c.app, device, os, channel, click_time, is_attributed,
       CASE WHEN ip IS NOT NULL AND c.app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND c.t IS NOT NULL
            THEN (c.t - max(c.t) OVER (PARTITION BY ip, c.app, device, os ORDER BY c.t
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 END AS seconds_since_last,
       CASE WHEN ip IS NOT NULL AND c.t IS NOT NULL
            THEN count(c.t) OVER (PARTITION BY ip ORDER BY c.t
                                  RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) END AS ip_clicks_hour,
       k.n AS app_installs_known
FROM timed c LEFT JOIN known k ON k.app = c.app AND k.t = c.t
