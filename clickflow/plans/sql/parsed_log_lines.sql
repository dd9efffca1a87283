-- Typed click rows of every CSV data line; fields that do not parse are null.
WITH data AS (
    SELECT *, regexp_replace(line, '\r$', '') AS body FROM log_lines WHERE line_no <> 1
),
split AS (
    SELECT *, string_split(body, ',') AS parts FROM data WHERE length(body) > 0
),
fields AS (
    SELECT *, list_transform(parts, lambda x: nullif(CASE WHEN regexp_full_match(x, '".*"') THEN substr(x, 2, length(x) - 2) ELSE x END, '')) AS f
    FROM split
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS ip,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS app,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS device,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS os,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN try_cast(f[5] AS INTEGER) END AS channel,
       CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          THEN CAST(try_strptime(substr(f[6], 1, 19), '%Y-%m-%d %H:%M:%S')
                    + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[6], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) END AS click_time,
       CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          THEN CAST(try_strptime(substr(f[7], 1, 19), '%Y-%m-%d %H:%M:%S')
                    + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[7], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) END AS attributed_time,
       CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN try_cast(f[8] AS INTEGER) END AS is_attributed
FROM fields
