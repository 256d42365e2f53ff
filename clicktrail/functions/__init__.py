"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and never leave the JVM."""

from clicktrail.functions.bands import price_category, session_category
from clicktrail.functions.csvline import parse_csv_fields, split_csv_line
from clicktrail.functions.time import event_time_parts, parse_event_time

__all__ = [
    "event_time_parts",
    "parse_csv_fields",
    "parse_event_time",
    "price_category",
    "session_category",
    "split_csv_line",
]
