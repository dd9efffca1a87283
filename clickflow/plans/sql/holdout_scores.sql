-- Holdout clicks scored by the latest published linear model.
WITH calendar AS (
    SELECT *,
           CAST(((epoch_us(click_time) // 86400000000) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
           CAST((epoch_us(click_time) // 3600000000) % 24 AS INTEGER) AS hour
    FROM holdout_clicks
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
scored AS (SELECT click_id, 1.0 / (1.0 + exp(-(b + w_hour * hour + w_device * device + w_app * app + w_os * os + w_channel * channel
        + w_day_of_week * day_of_week + w_ip_count * ip_count + w_ip_day_hour * ip_day_hour
        + w_ip_hour_channel * ip_hour_channel + w_ip_hour_os * ip_hour_os + w_ip_hour_app * ip_hour_app
        + w_ip_hour_device * ip_hour_device))) AS probability FROM featured CROSS JOIN weights)
SELECT click_id, probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction
FROM scored
