-- Weighted exact ROC-AUC of each of the 100 bootstrap replicates.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM click_log
),
featured AS (
    SELECT *, CAST(CASE WHEN ip IS NOT NULL THEN count(*) OVER (PARTITION BY ip) END AS BIGINT) AS ip_count,
       CAST(CASE WHEN ip IS NOT NULL AND day_of_week IS NOT NULL AND hour IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, day_of_week, hour) END AS BIGINT) AS ip_day_hour,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND channel IS NOT NULL
                 THEN count(*) OVER (PARTITION BY ip, hour, channel) END AS BIGINT) AS ip_hour_channel,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND os IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, os) END AS BIGINT) AS ip_hour_os,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND app IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, app) END AS BIGINT) AS ip_hour_app,
       CAST(CASE WHEN ip IS NOT NULL AND hour IS NOT NULL AND device IS NOT NULL
                 THEN count(channel) OVER (PARTITION BY ip, hour, device) END AS BIGINT) AS ip_hour_device FROM calendar
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY click_time ASC NULLS FIRST, ip ASC NULLS FIRST, app ASC NULLS FIRST, device ASC NULLS FIRST, os ASC NULLS FIRST, channel ASC NULLS FIRST, attributed_time ASC NULLS FIRST, is_attributed ASC NULLS FIRST) AS BIGINT) AS rank FROM featured
),
test AS (SELECT * FROM ranked WHERE rank BETWEEN 700001 AND 780000),
latest AS (
    SELECT run_id FROM model_runs
    WHERE status = 'FINISHED' AND run_id IN (SELECT run_id FROM model_coefficients)
    ORDER BY started_at DESC, run_id DESC LIMIT 1
),
weights AS (
    SELECT max(CASE WHEN feature = '(intercept)' THEN coefficient END) AS b,
           max(CASE WHEN feature = 'hour' THEN coefficient END) AS w_hour,
           max(CASE WHEN feature = 'device' THEN coefficient END) AS w_device,
           max(CASE WHEN feature = 'app' THEN coefficient END) AS w_app,
           max(CASE WHEN feature = 'os' THEN coefficient END) AS w_os,
           max(CASE WHEN feature = 'channel' THEN coefficient END) AS w_channel,
           max(CASE WHEN feature = 'day_of_week' THEN coefficient END) AS w_day_of_week,
           max(CASE WHEN feature = 'ip_count' THEN coefficient END) AS w_ip_count,
           max(CASE WHEN feature = 'ip_day_hour' THEN coefficient END) AS w_ip_day_hour,
           max(CASE WHEN feature = 'ip_hour_channel' THEN coefficient END) AS w_ip_hour_channel,
           max(CASE WHEN feature = 'ip_hour_os' THEN coefficient END) AS w_ip_hour_os,
           max(CASE WHEN feature = 'ip_hour_app' THEN coefficient END) AS w_ip_hour_app,
           max(CASE WHEN feature = 'ip_hour_device' THEN coefficient END) AS w_ip_hour_device
    FROM model_coefficients WHERE run_id = (SELECT run_id FROM latest)
),
scored AS (
    SELECT rank, is_attributed, 1.0 / (1.0 + exp(-(b + w_hour * hour + w_device * device + w_app * app + w_os * os + w_channel * channel
        + w_day_of_week * day_of_week + w_ip_count * ip_count + w_ip_day_hour * ip_day_hour
        + w_ip_hour_channel * ip_hour_channel + w_ip_hour_os * ip_hour_os + w_ip_hour_app * ip_hour_app
        + w_ip_hour_device * ip_hour_device))) AS probability
    FROM test CROSS JOIN weights
),
draws AS (
    SELECT s.rank, s.is_attributed, s.probability, CAST(r.range AS INTEGER) AS replicate,
           CAST('0x' || substr(md5(concat_ws(':', 29, r.range, s.rank)), 1, 8) AS BIGINT) AS u
    FROM scored s CROSS JOIN range(100) r
    WHERE s.probability IS NOT NULL AND s.is_attributed IS NOT NULL
),
weighted AS (
    SELECT *, CAST((u >= 1580030168) AS INTEGER) + CAST((u >= 3160060337) AS INTEGER) + CAST((u >= 3950075421) AS INTEGER)
              + CAST((u >= 4213413783) AS INTEGER) + CAST((u >= 4279248373) AS INTEGER) + CAST((u >= 4292415291) AS INTEGER)
              + CAST((u >= 4294609777) AS INTEGER) + CAST((u >= 4294923276) AS INTEGER) + CAST((u >= 4294962463) AS INTEGER) AS weight
    FROM draws
),
levels AS (
    SELECT replicate, probability AS score,
           CAST(sum(CASE WHEN is_attributed = 1 THEN weight ELSE 0 END) AS DOUBLE) AS p,
           CAST(sum(CASE WHEN is_attributed = 0 THEN weight ELSE 0 END) AS DOUBLE) AS n
    FROM weighted WHERE weight > 0 GROUP BY replicate, probability
),
below AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY replicate ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS m
    FROM levels
),
aucs AS (
    SELECT replicate, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (2 * m + n)) / (2 * sum(p) * sum(n)) END AS auc
    FROM below GROUP BY replicate
),
replicate_aucs AS (
    SELECT CAST(r.range AS INTEGER) AS replicate, a.auc FROM range(100) r LEFT JOIN aucs a ON a.replicate = r.range
)
SELECT replicate, auc FROM replicate_aucs
