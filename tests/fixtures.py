"""Small hand-made inputs with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

UTC = dt.timezone.utc


def ts(text):
    if text is None:
        return None
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# 2017-11-06 is a Monday and 2017-11-12 a Sunday.  Nulls sit in ip, channel and time.
NULL_CLICKS = [
    (1, 10, 3, 1, 13, 100, "2017-11-06 14:00:00"),
    (2, 10, 3, 1, 13, 100, "2017-11-06 14:30:00"),
    (3, 10, 4, 1, 19, 200, "2017-11-07 14:05:00"),
    (4, 10, 3, 2, 13, None, "2017-11-06 14:30:00"),
    (5, 20, 3, 1, 13, 100, "2017-11-12 23:59:59"),
    (6, None, 3, 1, 13, 100, "2017-11-06 14:00:00"),
    (7, 20, 3, 1, 13, 100, None),
    (8, 30, 5, 1, 13, None, "2017-11-06 00:00:00"),
]

# click_id -> day_of_week, hour, ip_count, ip_day_hour, ip_hour_channel, ip_hour_os, ip_hour_app, ip_hour_device
NULL_CLICK_FEATURES = {
    1: (2, 14, 4, 3, 2, 2, 2, 3),
    2: (2, 14, 4, 3, 2, 2, 2, 3),
    3: (3, 14, 4, 1, 1, 1, 1, 3),
    4: (2, 14, 4, 3, None, 2, 2, 0),
    5: (1, 23, 2, 1, 1, 1, 1, 1),
    6: (2, 14, None, None, None, None, None, None),
    7: (None, None, 2, None, None, None, None, None),
    8: (2, 0, 1, 1, None, 0, 0, 0),
}

CLICK_ID_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ip", T.IntegerType()),
    T.StructField("app", T.IntegerType()),
    T.StructField("device", T.IntegerType()),
    T.StructField("os", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("click_time", T.TimestampType()),
])


def null_clicks(spark):
    rows = [(*r[:6], ts(r[6])) for r in NULL_CLICKS]
    return spark.createDataFrame(rows, CLICK_ID_SCHEMA)
