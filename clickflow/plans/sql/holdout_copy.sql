-- The holdout file with its stored schema.
SELECT click_id, ip, app, device, os, channel, click_time FROM holdout_clicks
