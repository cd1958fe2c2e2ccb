"""Decoding trip messages.

A payload decodes to the eight declared fields; a wrong-typed or missing
field gives NULL, bare ``NaN`` is a number, and the two times parse
``yyyy-MM-dd HH:mm:ss`` text (anything else gives NULL).  A payload that is
not a JSON object at all (cut off mid-message, for example) is set aside by
``quarantine`` with its position and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.functions.json import CORRUPT_FIELD, decode_json
from fleetline.functions.time import to_event_time
from fleetline.schemas import TRIP_MESSAGE

_FIELDS = [f.name for f in TRIP_MESSAGE.fields]


def _parsed(records: DataFrame) -> DataFrame:
    return records.withColumn("__m", decode_json("payload", TRIP_MESSAGE))


def _undecodable() -> Column:
    """True when the payload is not one JSON object and nothing else.  A typed
    parse flags broken text and wrong-typed fields, but reads only the first
    value of a text.  Messages that it flags, and those with more than one
    pair of braces or text behind them, are therefore parsed again as a list
    with a map of text values, which any single object satisfies."""
    m = F.col("__m")
    listed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), "array<map<string,string>>",
                         {"allowNonNumericNumbers": "true"})
    one_object = F.coalesce((F.size(listed) == 1) & listed[0].isNotNull(), F.lit(False))
    plain = m[CORRUPT_FIELD].isNull() & F.col("payload").rlike(r"\A[^{}]*\{[^{}]*\}\s*\z")
    return F.when(m.isNull(), F.lit(True)).when(plain, F.lit(False)).otherwise(~one_object)


def decode_messages(records: DataFrame) -> DataFrame:
    """Decoded trips with their topic position; undecodable messages are
    left out.  Times are zoned ``timestamp`` values (UTC wall clock)."""
    m = F.col("__m")
    return _parsed(records).where(~_undecodable()).select(
        "topic_partition", "msg_offset", "broker_time",
        to_event_time(m["lpep_pickup_datetime"]).alias("lpep_pickup_datetime"),
        to_event_time(m["lpep_dropoff_datetime"]).alias("lpep_dropoff_datetime"),
        *[m[name].alias(name) for name in _FIELDS[2:]],
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Messages that are not JSON objects, with position and raw text."""
    return _parsed(records).where(_undecodable()).select("topic_partition", "msg_offset", "payload")
