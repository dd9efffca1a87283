-- Rows, nulls per column, repeated rows and contradicting attributions of the click log.
WITH copies AS (
    SELECT ip, app, device, os, channel, click_time, attributed_time, is_attributed, count(*) AS c
    FROM click_log GROUP BY ALL
),
totals AS (
    SELECT sum(c) AS rows, sum(c - 1) AS repeated_rows,
           sum(CASE WHEN coalesce((is_attributed = 1 AND attributed_time IS NULL)
                                  OR (is_attributed = 0 AND attributed_time IS NOT NULL)
                                  OR attributed_time < click_time, false) THEN c ELSE 0 END) AS bad_attribution,
           sum(CASE WHEN ip IS NULL THEN c ELSE 0 END) AS n_ip,
           sum(CASE WHEN app IS NULL THEN c ELSE 0 END) AS n_app,
           sum(CASE WHEN device IS NULL THEN c ELSE 0 END) AS n_device,
           sum(CASE WHEN os IS NULL THEN c ELSE 0 END) AS n_os,
           sum(CASE WHEN channel IS NULL THEN c ELSE 0 END) AS n_channel,
           sum(CASE WHEN click_time IS NULL THEN c ELSE 0 END) AS n_click_time,
           sum(CASE WHEN attributed_time IS NULL THEN c ELSE 0 END) AS n_attributed_time,
           sum(CASE WHEN is_attributed IS NULL THEN c ELSE 0 END) AS n_is_attributed
    FROM copies
),
long AS (
    SELECT 'ip' AS "column", n_ip AS nulls, * FROM totals UNION ALL
    SELECT 'app', n_app, * FROM totals UNION ALL
    SELECT 'device', n_device, * FROM totals UNION ALL
    SELECT 'os', n_os, * FROM totals UNION ALL
    SELECT 'channel', n_channel, * FROM totals UNION ALL
    SELECT 'click_time', n_click_time, * FROM totals UNION ALL
    SELECT 'attributed_time', n_attributed_time, * FROM totals UNION ALL
    SELECT 'is_attributed', n_is_attributed, * FROM totals
)
SELECT "column", CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(repeated_rows AS BIGINT) AS repeated_rows, CAST(bad_attribution AS BIGINT) AS bad_attribution
FROM long
