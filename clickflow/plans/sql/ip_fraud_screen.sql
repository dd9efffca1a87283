-- Installs of each address against what its apps bring on average.
WITH clicks AS (
    SELECT ip, app, CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END AS install
    FROM click_log
    WHERE ip IS NOT NULL AND app IS NOT NULL AND is_attributed IS NOT NULL
), rated AS (
    SELECT *, avg(install) OVER (PARTITION BY app) AS rate FROM clicks
)
SELECT ip, count(*) AS clicks, CAST(sum(install) AS BIGINT) AS installs, sum(rate) AS expected_installs,
       CASE WHEN sum(rate) > 0 THEN sum(install) / sum(rate) END AS install_ratio
FROM rated
GROUP BY ip
