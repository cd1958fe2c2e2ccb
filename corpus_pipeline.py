"""From raw documents to packed training sequences.

Each stage takes the session, the documents left by the stage before and the
data folder, and returns the rows for the next one.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetline.llm.line_duplicates import drop_duplicate_lines
from fleetline.llm.mixing import mixed_documents
from fleetline.llm.near_duplicates import drop_near_duplicates
from fleetline.llm.packing import pack_with_bpe
from fleetline.llm.quality_rules import apply_quality_rules
from fleetline.llm.tables import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Drop documents that fail the rules of their language and source."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Keep each line, or one of several near-equal ones, in one place only."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Repeat documents of smaller sources until the sources have their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_with_bpe(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is written before the next stage reads it."""
    docs = read_table(spark, data_folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_folder)
