-- Clicks per IP and hour: each click_id and click_time once, if delivered within 12 hours.
WITH on_time AS (
    SELECT d.* FROM ({decoded_records}) d JOIN click_stream s USING (record_offset)
    WHERE reason IS NULL AND s.record_time - d.click_time <= INTERVAL 12 HOURS
),
clicks AS (SELECT click_id, click_time, arg_min(ip, record_offset) AS ip FROM on_time GROUP BY click_id, click_time)
SELECT ip, date_trunc('hour', click_time) AS hour_start, count(*) AS clicks FROM clicks GROUP BY ALL
