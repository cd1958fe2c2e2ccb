"""Replay-safe sinks for ``foreachBatch``.

A micro-batch may be delivered again after a failure (at-least-once), so
every sink writes batch ``b`` to its own folder ``batch_id=b``, replacing that
folder: a replayed batch rewrites the same rows instead of adding them.
Readers then interpret the folders:

* **append**: every row of every batch (a keyless table),
* **upsert**: per key, the row of the latest batch (update-mode results).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetline.sources.files import path_exists


@dataclass(frozen=True)
class BatchSink:
    path: str
    kind: str  # append or upsert
    keys: tuple[str, ...] = ()

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        columns = [f.name for f in schema.fields]
        rows = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType(), True)])).parquet(self.path)
        if self.kind == "append":
            return rows.select(*columns)
        if self.kind == "upsert":
            values = [c for c in columns if c not in self.keys]
            picked = rows.groupBy(*self.keys).agg(
                F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
            return picked.select(*self.keys, *[F.col(f"__row.{v}").alias(v) for v in values]).select(*columns)
        raise ValueError(f"unknown sink kind {self.kind!r}")
