-- The seven staged columns of the click log.
SELECT ip, app, device, os, channel, click_time, is_attributed FROM click_log
