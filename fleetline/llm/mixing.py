"""Mixing sources to target weights.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as found) and normalised.  The exponent is found by
bisection: the flattest mixture that repeats no source too often, or the one
that reaches a target entropy.

The weights become whole epochs of each source and a part of one more.  In
every epoch the documents of a source stand in blocks, whose order is a
permutation of its own; the last epoch stops at the block where the source's
token budget is spent.  One small row per source decides all this, so the
documents themselves are never moved or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetline.llm.tables import read_table, written

#: Blocks of each source; a budget is met to within one of them.
BLOCKS = 4096
WORD = r"[^\x20\x09-\x0D]+"
BISECTIONS = 50


def mix(docs: DataFrame, repeats: float = 2.0, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """The rows of ``docs`` as struct ``doc`` with ``weight``, ``epoch`` and ``position``, one per use.

    Takes ``doc_id``, ``source`` and ``text``.  ``repeats`` bounds the epochs
    of any source; ``entropy`` (bits) asks for the mixture nearest to the
    sources' own shares that still has so much.  ``budget`` is the mixture's
    size in tokens (words); without it no source is cut, and the one that is
    repeated least is used once.  In the order of ``position``, from 0 to 1,
    any stretch has the sources in their target weights.

    A null source is a source of its own.  Null and blank texts have no tokens
    and are used like the rest of their block.  Repeated rows are used equally.
    """
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    blocks = written(docs.select(F.col("source").alias("mix_source"), _block("doc_id", "text").alias("block"), tokens.alias("tokens"))
                     .groupBy("mix_source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    plan = written(_plan(blocks, repeats, entropy, budget), "mixture")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       _block("doc_id", "text").alias("block"))
    rows = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("mix_source")))
    last = _rank(F.col("block"), F.col("whole")) < F.col("part")
    uses = F.col("whole") + last.cast("int")
    rows = rows.where(uses > 0).select("doc", "weight", "block", "epochs", F.explode(F.sequence(F.lit(0), uses - 1)).alias("epoch"))
    position = (F.col("epoch") + _rank(F.col("block"), F.col("epoch")) / BLOCKS) / F.greatest("epochs", F.lit(1.0) / BLOCKS)
    return rows.select("doc", "weight", "epoch", F.least(position, F.lit(1.0)).alias("position"))


def mixed_documents(docs: DataFrame, repeats: float = 2.0) -> DataFrame:
    """``docs`` with the rows of smaller sources repeated to reach the mixture; columns stay as they are."""
    return mix(docs, repeats).select("doc.*")


def source_mixture(spark: SparkSession, data_folder: str) -> DataFrame:
    """Every use of each of the ``documents`` in a mixture that repeats no source more than twice."""
    docs = read_table(spark, data_folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc.doc_id", "doc.source", "weight", "epoch", "position")


def _block(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BLOCKS)).cast("int")


def _rank(block: Column, epoch: Column) -> Column:
    """Place of a block in an epoch; an odd factor makes it a permutation."""
    factor = F.pmod(F.xxhash64(epoch.cast("int")), F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(block * factor + F.pmod(F.xxhash64(epoch.cast("int"), F.lit(1)), F.lit(BLOCKS)), F.lit(BLOCKS)).cast("int")


def _exponent(sizes: DataFrame, repeats: float, entropy: float | None) -> float:
    """Bisect the exponent over the token counts of all sources."""
    def total(exponent: Column) -> Column:
        return F.aggregate("shares", F.lit(0.0), lambda sum_, x: sum_ + F.pow(x, exponent))

    def enough(exponent: Column) -> Column:
        if entropy is None:  # the smallest source is repeated most, the largest one least
            return F.pow(F.array_min("shares") / F.array_max("shares"), exponent - 1) > repeats
        bits = F.aggregate("shares", F.lit(0.0), lambda sum_, x: sum_ - F.pow(x, exponent) * F.log2(F.pow(x, exponent) / total(exponent)))
        return bits / total(exponent) >= entropy

    def halve(at: Column, _: Column) -> Column:
        middle = (at.low + at.high) / 2
        return F.when(enough(middle), F.struct(middle.alias("low"), at.high.alias("high"))).otherwise(
            F.struct(at.low.alias("low"), middle.alias("high")))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    shares = sizes.where("tokens > 0").agg(F.collect_list(F.col("tokens").cast("double")).alias("sizes"))
    shares = shares.select(F.transform("sizes", lambda x: x / F.array_max("sizes")).alias("shares"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halve, lambda at: at.high)
    return shares.select(F.when(F.size("shares") > 0, found).otherwise(1.0)).first()[0]


def _plan(blocks: DataFrame, repeats: float, entropy: float | None, budget: int | None) -> DataFrame:
    """Per source its weight, its epochs, how many are whole, and the blocks of the last one."""
    sizes = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens"))
    exponent = _exponent(sizes, repeats, entropy)
    most, scale = sizes.agg(F.max("tokens"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / (scale or 1.0)).otherwise(0.0)
    size = float(budget) if budget is not None else (most or 0) / (float(most or 1) ** exponent / (scale or 1.0))
    # A tiny excess keeps rounding from taking a source below its whole epochs.
    epochs = F.when(F.col("tokens") > 0, weight * size / F.col("tokens") + 1e-9).otherwise(1.0)
    plan = sizes.select("mix_source", "tokens", weight.alias("weight"), epochs.alias("epochs")).withColumn("whole", F.floor("epochs").cast("int"))
    ordered = (blocks.withColumnRenamed("mix_source", "of").withColumnRenamed("tokens", "in_block")
               .join(plan, F.col("of").eqNullSafe(F.col("mix_source")))
               .withColumn("rank", _rank(F.col("block"), F.col("whole"))))
    spent = F.sum("in_block").over(Window.partitionBy("mix_source").orderBy("rank"))  # at most BLOCKS rows each
    part = F.max(F.when(F.col("spent") <= (F.col("epochs") - F.col("whole")) * F.col("tokens"), F.col("rank") + 1))
    return (ordered.withColumn("spent", spent).groupBy("mix_source", "weight", "epochs", "whole")
            .agg(F.coalesce(part, F.lit(0)).alias("part")))
