"""Layered models kept apart by target."""

import os

from fleetline.plans.models import build_models
from fleetline.plans.workspace import Workspace
from fleetline.sources.tables import TripSources


def test_targets_are_kept_apart_and_outlast_the_session(spark, data_dir):
    src = TripSources.at(spark, os.path.join(data_dir, "sf0.001"))
    dev, prod = Workspace.create(spark, "dev"), Workspace.create(spark, "prod")
    build_models(dev, src, "dev")
    build_models(prod, src, "prod")

    def stored(ws):
        mart = spark.newSession().table(ws.table("fct_monthly_zone_revenue"))
        return mart.inputFiles(), sorted(map(tuple, mart.collect()), key=repr)

    before = stored(prod)
    build_models(dev, src, "dev")
    assert stored(prod) == before and {r[1].isoformat() for r in stored(dev)[1]} == {"2024-01-01"}
    other = spark.newSession()
    pickups = other.table(dev.table("stg_green_tripdata")).selectExpr("min(pickup_datetime)", "max(pickup_datetime)").first()
    assert {p.strftime("%Y-%m") for p in pickups} == {"2024-01"}
    assert other.table(prod.table("stg_green_tripdata")).count() > other.table(dev.table("stg_green_tripdata")).count() > 0
