"""Column expressions used across the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from fleetline.functions.json import decode_json, encode_json
from fleetline.functions.keys import row_key, row_key_hex, trip_key_text
from fleetline.functions.time import (
    day_of,
    duration_hours,
    file_month,
    format_timestamp,
    hour_start,
    month_start,
    to_event_time,
)

__all__ = [
    "decode_json", "encode_json", "row_key", "row_key_hex",
    "trip_key_text", "day_of", "duration_hours",
    "file_month", "format_timestamp", "hour_start", "month_start", "to_event_time",
]
