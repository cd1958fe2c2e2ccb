"""Declared checks, evaluated after a load.

Row-level checks (not NULL, non-negative, positive, accepted values, not
empty) are conditional counts and are computed together in one aggregation
per table; a uniqueness check is one grouped count.  The result has one row
per check: ``(table_name, check, column, violations, passed)``.
``run_checks`` raises ``CheckFailed`` when any check fails, so a bad load
fails its run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a declared check has violations."""


@dataclass(frozen=True)
class Check:
    name: str
    column: str
    # Either a per-row violation predicate (counted), built when the check
    # is evaluated, or a key list (unique).
    violation: Callable[[], Column] | None = None
    keys: tuple[str, ...] = ()
    empty_table: bool = False


def not_null(column: str) -> Check:
    return Check("not_null", column, violation=lambda: F.col(column).isNull())


def non_negative(column: str) -> Check:
    return Check("non_negative", column, violation=lambda: F.col(column) < 0)


def positive(column: str) -> Check:
    """Every value above zero; NULL is not a violation."""
    return Check("positive", column, violation=lambda: F.col(column) <= 0)


def accepted_values(column: str, values: list) -> Check:
    """Value among ``values``; NULL is not a violation."""
    return Check("accepted_values", column,
                 violation=lambda: F.col(column).isNotNull() & ~F.col(column).isin(values))


def not_empty() -> Check:
    """The table has at least one row (a violation of 1 when it is empty)."""
    return Check("row_count_greater_than_zero", "*", empty_table=True)


def unique(*columns: str) -> Check:
    """No key value (NULLs equal) occurs more than once; violations count
    the key values that repeat."""
    return Check("unique", ",".join(columns), keys=tuple(columns))


def evaluate(spark: SparkSession, table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check with its violation count and verdict."""
    row_checks = [c for c in checks if not c.keys]
    parts: list[DataFrame] = []
    if row_checks:
        aggs = []
        for i, c in enumerate(row_checks):
            if c.empty_table:
                aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
                            .alias(f"c{i}"))
            else:
                aggs.append(F.count_if(F.coalesce(c.violation(), F.lit(False))).cast("bigint").alias(f"c{i}"))
        counts = df.agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("check"), F.lit(c.column).alias("column"),
                     F.col(f"c{i}").alias("violations"))
            for i, c in enumerate(row_checks)
        ])).alias("r")).select("r.*")
        parts.append(stacked)
    for c in checks:
        if c.keys:
            repeated = df.groupBy(*c.keys).count().where(F.col("count") > 1)
            parts.append(repeated.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
                         .select(F.lit(c.name).alias("check"), F.lit(c.column).alias("column"), "violations"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.lit(table_name).alias("table_name"), "check", "column", "violations",
                      (F.col("violations") == 0).alias("passed"))


def run_checks(spark: SparkSession, table_name: str, df: DataFrame, checks: list[Check],
               raise_on_failure: bool = True) -> list[tuple]:
    """Evaluate checks and fail the run when any has violations.  Returns the
    check rows (a handful of values, one per check)."""
    rows = [tuple(r) for r in evaluate(spark, table_name, df, checks).collect()]
    failed = [r for r in rows if not r[4]]
    if failed and raise_on_failure:
        raise CheckFailed(f"{table_name}: failed checks {failed}")
    return rows


def sql_check(spark: SparkSession, table_name: str, name: str, sql: str, expected, **tables: DataFrame) -> DataFrame:
    """A custom check: the scalar result of ``sql`` must equal ``expected``
    (NULL-safe).  ``{name}`` in the statement stands for the table given under
    that name.  One row in the same shape as the other checks; violations
    is 1 when the value differs."""
    result = spark.sql(sql, **tables)
    value = result.select(F.col(result.columns[0]).alias("value"))
    return value.select(
        F.lit(table_name).alias("table_name"), F.lit(name).alias("check"), F.lit("*").alias("column"),
        F.when(F.col("value").eqNullSafe(F.lit(expected)), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
        .alias("violations")).withColumn("passed", F.col("violations") == 0)


def run_sql_checks(df: DataFrame, table_name: str, declared: dict[str, tuple[str, object]]) -> list[tuple]:
    """Run ``sql_check`` for statements that name the rows of ``df`` as
    ``{table}``, and fail the run when a value differs."""
    rows = [tuple(sql_check(df.sparkSession, table_name, name, sql, expected, table=df).first())
            for name, (sql, expected) in declared.items()]
    failed = [r for r in rows if not r[4]]
    if failed:
        raise CheckFailed(f"{table_name}: failed checks {failed}")
    return rows
