-- Per batch of 30000 records in offset order: records, valid, rejected, redelivered and late.
WITH numbered AS (
    SELECT *, CAST((row_number() OVER (ORDER BY record_offset) - 1) // 30000 AS BIGINT) AS batch_seq FROM click_stream
),
texts AS (SELECT *, try(decode(value)) AS text FROM numbered),
bodies AS (SELECT *, regexp_replace(text, '(\r\n|\n|\r)$', '') AS body FROM texts),
parts AS (SELECT *, string_split(body, ',') AS f FROM bodies),
checked AS (
    SELECT *,
           text IS NOT NULL AND length(body) > 0
           AND lower(body) <> 'click_id,ip,app,device,os,channel,click_time'
           AND len(f) = 7 AND NOT list_contains(f, '')
           AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[6], '-?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL
           AND regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           AND try_strptime(substr(f[7], 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS ok
    FROM parts
),
valid AS (
    SELECT *, CAST(f[1] AS BIGINT) AS click_id,
           CAST(CAST(try_strptime(substr(f[7], 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ)
                + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[7], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) AS click_time
    FROM checked WHERE ok
),
firsts AS (SELECT click_id, min(record_offset) AS first_offset FROM valid GROUP BY click_id),
marked AS (
    SELECT c.batch_seq, c.ok,
           coalesce(c.ok AND v.record_offset > fi.first_offset, false) AS redelivered,
           coalesce(c.ok AND epoch(c.record_time) - epoch(v.click_time) > 3600, false) AS late
    FROM checked c
    LEFT JOIN valid v ON v.record_offset = c.record_offset
    LEFT JOIN firsts fi ON fi.click_id = v.click_id
)
SELECT batch_seq, CAST(count(*) AS BIGINT) AS records, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS valid,
       CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS rejected,
       CAST(sum(CASE WHEN redelivered THEN 1 ELSE 0 END) AS BIGINT) AS redelivered,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM marked GROUP BY batch_seq
