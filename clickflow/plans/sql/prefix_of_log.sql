-- The earliest 700000 clicks in time order.
WITH ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY click_time ASC NULLS FIRST, ip ASC NULLS FIRST, app ASC NULLS FIRST, device ASC NULLS FIRST, os ASC NULLS FIRST, channel ASC NULLS FIRST, attributed_time ASC NULLS FIRST, is_attributed ASC NULLS FIRST) AS BIGINT) AS rank, *
    FROM click_log
)
SELECT rank, ip, app, device, os, channel, click_time, attributed_time, is_attributed
FROM ranked WHERE rank <= 700000
