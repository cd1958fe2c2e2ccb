"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are split by their leading bytes, each group again by the bytes that
follow, and so on.  A text leaves as soon as it is alone in its group; a group
is finished when its texts have ended.  What remains together has been
compared byte by byte, so equality rests on no digest.

A digit is a run of bytes that grows from level to level, which keeps the
number of levels logarithmic in the text length.  Only texts that still share
their prefix with another one are carried to the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import read_table, written

#: Bytes in the first digit, and how many times longer each next one is.
FIRST_DIGIT, WIDER = 128, 16
WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space.

    Takes ``doc_id`` and ``text`` and returns, for every row, ``doc_id``,
    ``keep_id`` (the row of the group that stays: the longest original text,
    then the smallest ``doc_id``), ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the compared text.

    Null counts as an empty text; all empty texts are one group.  Repeated
    rows count one by one in ``group_size`` and share ``kept``.  Rows without
    ``doc_id`` stay only when no row of their group has one.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, WHITE_SPACE, "")
    rows = docs.select("doc_id", F.length(text).alias("chars"), F.sha2(plain, 256).alias("text_sha256"),
                       F.lit(0).cast("long").alias("branch"), plain.cast("binary").alias("rest"))
    finished, width = [], FIRST_DIGIT
    while True:
        rows = written(_split(rows, width, len(finished)), "radix")
        finished.append(rows.where("rest IS NULL").drop("rest"))
        rows = rows.where("rest IS NOT NULL")
        if rows.isEmpty():
            return _keep_one(reduce(DataFrame.union, finished))
        width *= WIDER


def exact_duplicate_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Which of the ``documents`` are equal but for white space, and which one of each group stays."""
    return exact_duplicates(read_table(spark, data_folder, "documents"))


def _split(rows: DataFrame, width: int, level: int) -> DataFrame:
    """Divide each branch by the next ``width`` bytes.

    ``rest`` is null in the result for finished rows; their ``branch`` then
    numbers a group of equal texts, or is null for a text without an equal.
    """
    digit = F.substring("rest", 1, width).alias("digit")
    shared = rows.select("branch", digit).groupBy("branch", "digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written before use, as the numbers must not change when a lost task runs again.
    numbered = written(shared.select("branch", "digit", (F.monotonically_increasing_id() + (level << 56)).alias("next")),
                       "branches")
    ended = F.length("digit") < width
    return (rows.withColumn("digit", digit).join(numbered.hint("merge"), ["branch", "digit"], "left")
            .select("doc_id", "chars", "text_sha256", F.col("next").alias("branch"),
                    F.when(F.col("next").isNotNull() & ~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest")))


def _keep_one(rows: DataFrame) -> DataFrame:
    """Choose the row that stays in each group of equal texts."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), (-F.col("chars")).alias("chars"), "doc_id")
    groups = (rows.where("branch IS NOT NULL").groupBy("branch")
              .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size")))
    equal = rows.join(groups, "branch").select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "text_sha256")
    alone = rows.where("branch IS NULL").select("doc_id", F.col("doc_id").alias("keep_id"),
                                                F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return equal.union(alone).select("doc_id", "keep_id", "group_size",
                                     F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
