-- Train is the first half of the clicks in time order, test what lies between 70% and 78%.
WITH ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY click_time ASC NULLS FIRST, ip ASC NULLS FIRST, app ASC NULLS FIRST, device ASC NULLS FIRST, os ASC NULLS FIRST, channel ASC NULLS FIRST, attributed_time ASC NULLS FIRST, is_attributed ASC NULLS FIRST) AS BIGINT) AS rank,
           count(*) OVER () AS n, *
    FROM click_log
)
SELECT rank, CASE WHEN rank <= n * 50 // 100 THEN 'train' ELSE 'test' END AS split,
       ip, app, device, os, channel, click_time, attributed_time, is_attributed
FROM ranked
WHERE rank <= n * 50 // 100 OR rank BETWEEN n * 70 // 100 + 1 AND n * 78 // 100
