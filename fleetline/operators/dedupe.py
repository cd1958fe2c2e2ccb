"""Keeping one row per key.

``first_per_key`` picks, for each key, the first row under an ordering, with
an aggregation (``min`` over a struct) rather than a ranking window: the
aggregation combines map-side, so a key with millions of copies is reduced
on every mapper before the shuffle instead of being sorted in one task.
NULL keys group together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One ascending ordering term: a column and where its NULLs go."""

    column: str
    nulls_last: bool = True


def first_per_key(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal): the smallest under
    ``order``; remaining ties are broken by the other columns' values, so the
    choice is deterministic."""
    ordered = [o.column for o in order]
    rest = [c for c in df.columns if c not in keys and c not in ordered]
    fields: list[Column] = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        # Struct comparison puts NULL first; a leading flag moves it last.
        fields.append((c.isNull() if o.nulls_last else c.isNotNull()).alias(f"__null{i}"))
        fields.append(c.alias(f"__value{i}"))
    fields.extend(F.col(c).alias(c) for c in rest)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__pick"))
    chosen = {f"__value{i}": o.column for i, o in enumerate(order)}
    return picked.select(
        *[F.col(k) for k in keys],
        *[F.col(f"__pick.{src}").alias(dst) for src, dst in chosen.items()],
        *[F.col(f"__pick.{c}").alias(c) for c in rest],
    ).select(*df.columns)


def number_rows(df: DataFrame, keys: list[str], order_by: list[Column], name: str = "rn") -> DataFrame:
    """Number rows within each key in the given order (1, 2, ...)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
