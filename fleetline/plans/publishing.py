"""Publishing staged trips that pass their checks.

Every row is judged on its own.  Rows and verdicts are written once, into a
table of this run; ``published_trips`` and ``rejected_trips`` are catalog views
that then switch over to it.  A reader of the published trips therefore sees
the earlier state or the new one, never an unchecked row, and a run that breaks
off has switched nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.plans.models import ACCEPTED_PAYMENT_CODES, UNION_GREEN_YELLOW_SQL, unioned_frame
from fleetline.plans.workspace import Workspace
from fleetline.quality import checks as qc
from fleetline.sinks.tables import permanent_view

log = logging.getLogger(__name__)

ROW_CHECKS = [qc.accepted_values("payment_type", ACCEPTED_PAYMENT_CODES), qc.positive("fare_amount")]
VIEWS = {"published": "published_trips", "rejected": "rejected_trips"}


def publish_checked(ws: Workspace, rows: DataFrame, checks: list[qc.Check]) -> DataFrame:
    """Publish the rows that pass all ``checks`` and set the others aside with
    the names of those they fail; returns the rows of both per service."""
    failed = F.array_compact(F.array(*[F.when(check.violation(), F.lit(check.name)) for check in checks]))
    judged = rows.withColumn("failed_checks", F.when(F.size(failed) > 0, F.array_join(failed, ",")))
    judged = judged.withColumn("outcome", F.when(F.col("failed_checks").isNull(), "published").otherwise("rejected"))
    table = ws.table(f"checked_trips_{uuid.uuid4().hex[:12]}")
    # By outcome, so that readers of one view don't open the other's files.
    judged.write.partitionBy("outcome").saveAsTable(table)
    for outcome, view in VIEWS.items():
        columns = ", ".join(rows.columns + ["failed_checks"] * (outcome == "rejected"))
        permanent_view(ws.spark, ws.table(view), f"SELECT {columns} FROM {table} WHERE outcome = '{outcome}'")
    return ws.spark.table(table).groupBy("service_type", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def publish_checked_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips, published or rejected; returns both tables as read back."""
    ws = Workspace.create(spark, "publishing")
    report = publish_checked(ws, unioned_frame(spark, root), ROW_CHECKS)
    log.info("rows per service: %s", [tuple(r) for r in report.collect()])
    tables = [spark.table(ws.table(view)).withColumn("table_name", F.lit(outcome)) for outcome, view in VIEWS.items()]
    both = tables[0].unionByName(tables[1], allowMissingColumns=True)
    return both.select(*[c for c in both.columns if c not in ("table_name", "failed_checks")], "table_name", "failed_checks")


# Expected-result SQL (DuckDB).
PUBLISH_CHECKED_TRIPS_SQL = f"""
SELECT * EXCLUDE (wrong_code, wrong_fare), CASE WHEN wrong_code OR wrong_fare THEN 'rejected' ELSE 'published' END AS table_name,
       nullif(concat_ws(',', CASE WHEN wrong_code THEN 'accepted_values' END, CASE WHEN wrong_fare THEN 'positive' END), '')
       AS failed_checks
FROM (SELECT *, coalesce(payment_type NOT IN (1, 2, 3, 4, 5), FALSE) AS wrong_code, coalesce(fare_amount <= 0, FALSE) AS wrong_fare
      FROM ({UNION_GREEN_YELLOW_SQL}))
"""
