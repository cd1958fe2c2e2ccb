"""Report models: the daily trip report and the monthly zone revenue mart.

Both are single aggregations; Spark aggregates partially on every mapper
before the shuffle, so a hot pickup zone or a busy day costs no more than any
other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.functions.time import day_of, month_start
from fleetline.operators.lookups import join_zone


def daily_report(staged: DataFrame) -> DataFrame:
    """Trip count, total fare and mean fare per pickup date, service and
    payment name (NULL name a group of its own).  Fares are summed in
    decimal, so the totals do not depend on how rows are partitioned."""
    fare = F.col("fare_amount").cast("decimal(38,9)")
    return staged.groupBy(
        day_of("pickup_datetime").alias("trip_date"),
        F.col("taxi_type"),
        F.col("payment_type_name").alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(fare).cast("double").alias("total_fare"),
        # Mean of the non-NULL fares: the exact total over their count.
        F.try_divide(F.sum(fare).cast("double"), F.count("fare_amount").cast("double")).alias("avg_fare"),
    )


def monthly_zone_revenue(unioned: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue and trips per pickup zone name, pickup month and service.

    Trips keep their row when no zone matches (NULL name); zones that share a
    name form one row.
    """
    named = join_zone(unioned.select("pickup_location_id", "pickup_datetime", "service_type", "total_amount"),
                      zones, F.col("pickup_location_id"), "pickup_zone", how="left")
    return named.groupBy(
        F.col("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.sum("total_amount").cast("decimal(38,9)").alias("revenue_monthly_total_amount"),
        F.count(F.lit(1)).alias("total_monthly_trips"),
    )


def share_pct(df: DataFrame, condition: Column, name: str = "pct", places: int = 2) -> DataFrame:
    """Percentage of all rows matching ``condition`` (rows where it is NULL
    stay in the denominator), rounded half away from zero; NULL on empty
    input."""
    hits = F.count_if(F.coalesce(condition, F.lit(False))).cast("decimal(38,0)")
    total = F.count(F.lit(1)).cast("decimal(38,0)")
    pct = F.try_divide(hits * F.lit(100), total)
    return df.agg(F.round(pct, places).cast("double").alias(name))
