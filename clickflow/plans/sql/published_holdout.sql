-- One CSV message per holdout click; a null is an empty field.
SELECT click_id,
       concat_ws(',', coalesce(CAST(click_id AS VARCHAR), ''), coalesce(CAST(ip AS VARCHAR), ''),
                 coalesce(CAST(app AS VARCHAR), ''), coalesce(CAST(device AS VARCHAR), ''),
                 coalesce(CAST(os AS VARCHAR), ''), coalesce(CAST(channel AS VARCHAR), ''),
                 coalesce(CASE WHEN epoch_us(click_time) % 1000000 = 0 THEN strftime(click_time, '%Y-%m-%d %H:%M:%S')
                               ELSE strftime(click_time, '%Y-%m-%d %H:%M:%S.%f') END, '')) AS value
FROM holdout_clicks
