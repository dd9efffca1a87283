-- The click time of every CSV data line, null when it does not parse.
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
SELECT line_id, CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
          THEN CAST(try_strptime(substr(f[6], 1, 19), '%Y-%m-%d %H:%M:%S')
                    + to_microseconds(CAST(rpad(coalesce(nullif(substr(f[6], 21), ''), '0'), 6, '0') AS BIGINT)) AS TIMESTAMPTZ) END AS click_time FROM fields
