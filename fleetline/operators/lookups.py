"""Lookup joins against dimensions.

The joins carry no hint.  Spark broadcasts a dimension whose files are below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def zone_names(zones: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    """The two zone columns a lookup needs, renamed for one role."""
    return zones.select(F.col("LocationID").alias(id_alias), F.col("Zone").alias(name_alias))


def join_zone(trips: DataFrame, zones: DataFrame, key: Column, name_alias: str,
              how: str = "inner") -> DataFrame:
    """Attach a zone name by ``key`` = LocationID.  Inner drops unmatched and
    NULL keys; left keeps them with a NULL name."""
    id_alias = f"__{name_alias}_id"
    dim = zone_names(zones, id_alias, name_alias)
    return trips.join(dim, key == F.col(id_alias), how).drop(id_alias)


def join_pickup_dropoff(trips: DataFrame, zones: DataFrame, pickup_key: Column, dropoff_key: Column,
                        how: str = "inner") -> DataFrame:
    """Attach pickup and drop-off zone names: one dimension in two roles."""
    pu = zone_names(zones, "__pu_id", "pickup_zone")
    do = zone_names(zones, "__do_id", "dropoff_zone")
    out = trips.join(pu, pickup_key == F.col("__pu_id"), how)
    out = out.join(do, dropoff_key == F.col("__do_id"), how)
    return out.drop("__pu_id", "__do_id")


def join_payment(trips: DataFrame, lookup: DataFrame, code: str = "payment_type") -> DataFrame:
    """Left lookup of the payment name; unknown and NULL codes get NULL."""
    dim = lookup.select(F.col("payment_type_id").alias("__pay_id"), "payment_type_name")
    return trips.join(dim, F.col(code) == F.col("__pay_id"), "left").drop("__pay_id")
