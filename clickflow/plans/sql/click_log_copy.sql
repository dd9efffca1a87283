-- The click log as written and read back: the same rows and columns.
SELECT ip, app, device, os, channel, click_time, attributed_time, is_attributed FROM click_log
