"""Top and bottom rows with stated tie-breaking and NULL placement.

``orderBy(...).limit(k)`` plans as a distributed top-k
(``TakeOrderedAndProject``): each task keeps its own k best rows and only
those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int, ties: list[Column] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULL last), ties broken by
    ``ties`` in order."""
    return df.orderBy(F.desc_nulls_last(by), *(ties or [])).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, ties: list[Column] | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``by`` (NULL last)."""
    return df.orderBy(F.asc_nulls_last(by), *(ties or [])).limit(k)


def sort_by(df: DataFrame, *order: Column) -> DataFrame:
    """A full sort of a (small, aggregated) result."""
    return df.orderBy(*order)
