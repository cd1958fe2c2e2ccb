"""A run's own folder and catalog database.

Every job that materialises tables gets a fresh ``Workspace``: a folder under
the shared directory and a database located inside it, so managed tables,
staging copies and stream checkpoints of one run never collide with another
run's and never land on a machine-local default warehouse.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetline.session import ensure_utc, shared_dir


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, label: str, root: str | None = None, token: str | None = None) -> "Workspace":
        """A fresh workspace, or, with a ``token``, the one that was created with it."""
        ensure_utc(spark)
        token = token or uuid.uuid4().hex[:12]
        safe = re.sub(r"[^a-z0-9_]", "_", label.lower())
        base = (root or shared_dir(spark)).rstrip("/")
        path = f"{base}/fleetline/{safe}-{token}"
        database = f"fl_{safe}_{token}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/warehouse'")
        return cls(spark, path, database)

    def table(self, name: str) -> str:
        """Qualified name of a table in this run's database."""
        return f"`{self.database}`.`{name}`"

    def path(self, *parts: str) -> str:
        """A folder inside this run's root."""
        return "/".join([self.root, *parts])

    def scratch(self, name: str) -> str:
        """A fresh folder for one staging step."""
        return self.path("_staging", f"{name}-{uuid.uuid4().hex[:8]}")
