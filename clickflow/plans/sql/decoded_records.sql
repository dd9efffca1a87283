-- Every message decoded into seven typed fields, or the first reason it is rejected.
WITH texts AS (
    SELECT record_offset, record_time, value, try(decode(value)) AS text FROM click_stream
),
bodies AS (
    SELECT *, regexp_replace(text, '(\r\n|\n|\r)$', '') AS body FROM texts
),
parts AS (
    SELECT *, string_split(body, ',') AS f FROM bodies
),
checked AS (
    SELECT *,
           CASE WHEN text IS NULL THEN 'bad_utf8'
                WHEN length(body) = 0 THEN 'empty'
                WHEN lower(body) = 'click_id,ip,app,device,os,channel,click_time' THEN 'header'
                WHEN len(f) <> 7 THEN 'field_count'
                WHEN list_contains(f, '') THEN 'null_field'
                WHEN (CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END) IS NULL OR (CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END) IS NULL
                  OR (CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END) IS NULL
                  OR (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN try_cast(f[6] AS INTEGER) END) IS NULL THEN 'bad_integer'
                WHEN (CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          THEN CAST(try_strptime(substr(f[7], 1, 19), '%Y-%m-%d %H:%M:%S')
                    + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[7], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) END) IS NULL THEN 'bad_timestamp'
           END AS reason
    FROM parts
),
decoded AS (
    SELECT record_offset, record_time, value, reason,
           CASE WHEN reason IS NULL THEN CAST(f[1] AS BIGINT) END AS click_id,
           CASE WHEN reason IS NULL THEN CAST(f[2] AS INTEGER) END AS ip,
           CASE WHEN reason IS NULL THEN CAST(f[3] AS INTEGER) END AS app,
           CASE WHEN reason IS NULL THEN CAST(f[4] AS INTEGER) END AS device,
           CASE WHEN reason IS NULL THEN CAST(f[5] AS INTEGER) END AS os,
           CASE WHEN reason IS NULL THEN CAST(f[6] AS INTEGER) END AS channel,
           CASE WHEN reason IS NULL THEN CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          THEN CAST(try_strptime(substr(f[7], 1, 19), '%Y-%m-%d %H:%M:%S')
                    + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[7], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) END END AS click_time
    FROM checked
)
SELECT record_offset, click_id, ip, app, device, os, channel, click_time, reason FROM decoded
