"""Declared schemas and the named column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw click log, in file order: the only schema the jobs declare.
CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("ip", T.IntegerType(), True),
    T.StructField("app", T.IntegerType(), True),
    T.StructField("device", T.IntegerType(), True),
    T.StructField("os", T.IntegerType(), True),
    T.StructField("channel", T.IntegerType(), True),
    T.StructField("click_time", T.TimestampType(), True),
    T.StructField("attributed_time", T.TimestampType(), True),
    T.StructField("is_attributed", T.IntegerType(), True),
])
CLICK_LOG_COLUMNS = [f.name for f in CLICK_LOG_SCHEMA.fields]
INTEGER_FIELDS = ["ip", "app", "device", "os", "channel"]

# Staged clicks keep every raw column except the install instant.
STAGED_COLUMNS = ["ip", "app", "device", "os", "channel", "click_time", "is_attributed"]

LABEL = "is_attributed"
TIME = "click_time"

COUNT_FEATURES = ["ip_count", "ip_day_hour", "ip_hour_channel",
                  "ip_hour_os", "ip_hour_app", "ip_hour_device"]

# The model's inputs, in the order every fitted and published model uses.
FEATURES = ["hour", "device", "app", "os", "channel", "day_of_week"] + COUNT_FEATURES

# Train and test datasets: join keys first, then the remaining click columns, then counts.
DATASET_COLUMNS = ["ip", "hour", "device", "app", "os", "channel", "day_of_week",
                   "click_time", "is_attributed"] + COUNT_FEATURES

# Fields of one click message on the input topic, in message order.
MESSAGE_FIELDS = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]
MESSAGE_HEADER = ",".join(MESSAGE_FIELDS)

# Time order of the click log: time first, nulls first, then every other column.
TIME_ORDER = ["click_time", "ip", "app", "device", "os", "channel",
              "attributed_time", "is_attributed"]

INTERCEPT = "(intercept)"
