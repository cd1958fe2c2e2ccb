"""JSON message codecs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT_FIELD = "_corrupt_record"


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row; NULL fields are written as JSON null."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def decode_json(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object into ``schema`` plus a ``_corrupt_record`` field.

    Wrong-typed fields become NULL while the good fields are kept; text that
    is not valid JSON gives every declared field NULL and the raw text in
    ``_corrupt_record``.  Bare ``NaN`` is accepted as a number.
    """
    with_corrupt = StructType([*schema.fields]).add(CORRUPT_FIELD, "string")
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT_FIELD,
                                         "mode": "PERMISSIVE",
                                         "allowNonNumericNumbers": "true"})
