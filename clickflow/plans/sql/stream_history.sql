-- Every click at its first valid delivery, with the clicks its IP made before.
WITH firsts AS (
    SELECT click_id, min(record_offset) AS record_offset, arg_min(ip, record_offset) AS ip, arg_min(click_time, record_offset) AS click_time
    FROM ({decoded_records}) WHERE reason IS NULL GROUP BY click_id
)
SELECT click_id, record_offset, ip, CAST(row_number() OVER past - 1 AS BIGINT) AS ip_clicks_before,
       (epoch_us(click_time) - lag(epoch_us(click_time)) OVER past) / 1e6 AS seconds_since_last
FROM firsts WINDOW past AS (PARTITION BY ip ORDER BY record_offset)
