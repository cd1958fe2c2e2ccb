"""The hashed row key of the monthly master tables.

The key is the MD5 of the concatenation, without separator, of vendor, pickup
time, drop-off time and both location ids, each as text with NULL as empty
text.  Times print as ``yyyy-MM-dd HH:mm:ss``.  Without a separator, location
pairs such as (1, 23) and (12, 3) produce the same text, which
``row_key_collisions`` reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def trip_key_text(vendor: str, pickup: str, dropoff: str, pu_location: str,
                  do_location: str, separator: str = "") -> Column:
    """The text that is hashed; ``separator`` may be set to avoid collisions."""
    parts = [
        _as_text(F.col(vendor)),
        F.coalesce(F.date_format(F.col(pickup), KEY_TIME_FORMAT), F.lit("")),
        F.coalesce(F.date_format(F.col(dropoff), KEY_TIME_FORMAT), F.lit("")),
        _as_text(F.col(pu_location)),
        _as_text(F.col(do_location)),
    ]
    return F.concat_ws(separator, *parts)


def row_key_hex(vendor: str, pickup: str, dropoff: str, pu_location: str,
                do_location: str, separator: str = "") -> Column:
    """The key as 32 lower-case hex digits."""
    return F.md5(trip_key_text(vendor, pickup, dropoff, pu_location, do_location, separator))


def row_key(vendor: str, pickup: str, dropoff: str, pu_location: str,
            do_location: str, separator: str = "") -> Column:
    """The key as 16 bytes, the stored form."""
    return F.unhex(row_key_hex(vendor, pickup, dropoff, pu_location, do_location, separator))
