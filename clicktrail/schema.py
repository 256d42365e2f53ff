"""Schemas, column lists and the fixed words of the clickstream data model.

Raw click rows carry nine nullable columns, in the order a CSV reader with a
fixed schema yields them. Cleaning adds six derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine raw columns, in file order.
RAW_COLUMNS = (
    "user_id",
    "session_id",
    "action",
    "timestamp",
    "region",
    "device",
    "duration_sec",
    "product_id",
    "price",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("duration_sec", T.IntegerType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
    ]
)

# Columns added by cleaning, in output order.
DERIVED_COLUMNS = (
    "event_timestamp",
    "event_date",
    "event_hour",
    "event_dayofweek",
    "session_category",
    "price_category",
)

CLEAN_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

CLEAN_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("event_timestamp", T.TimestampNTZType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("event_hour", T.IntegerType(), True),
        T.StructField("event_dayofweek", T.IntegerType(), True),
        T.StructField("session_category", T.StringType(), True),
        T.StructField("price_category", T.StringType(), True),
    ]
)

# An event is identified by these raw columns, compared exactly (NULL equals NULL).
EVENT_KEY = ("user_id", "session_id", "timestamp")

# Among rows sharing an event key, the survivor is the first in this order
# (ascending, NULLs last).
SURVIVOR_ORDER = ("action", "region", "device", "duration_sec", "product_id", "price")

# Replacement words for NULL values, as the batch job has always written them.
DEFAULT_REGION = "Неизвестно"
DEFAULT_DEVICE = "unknown"
DEFAULT_USER = "unknown_user"
FILL_DEFAULTS = {"region": DEFAULT_REGION, "device": DEFAULT_DEVICE, "user_id": DEFAULT_USER}

# Layout of the raw timestamp text.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Band edges: short < 60 <= medium <= 300 < long; low < 100 <= medium <= 500 < high.
SHORT_SESSION_BELOW = 60
MEDIUM_SESSION_UPTO = 300
LOW_PRICE_BELOW = 100
MEDIUM_PRICE_UPTO = 500

# The expected vocabularies of the source system.
KNOWN_ACTIONS = ("view", "click", "search", "add_to_cart", "purchase", "login", "logout")
KNOWN_DEVICES = ("mobile", "desktop", "tablet")

# Header line of every landed CSV file.
CSV_HEADER = ",".join(RAW_COLUMNS)

# Names of the four published result tables, in publishing order.
RESULT_TABLES = ("activity_by_region_hour", "device_statistics", "top_users", "daily_activity")
