"""Partitioned unloads, exact medians, late incidents, failed deliveries and stored bad records."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest
from dockwatch.config import DetectionConfig
from dockwatch.operators.stats import exact_medians
from dockwatch.plans.alert_run import alert_delivery_retry_job, fresh_store, late_incident_catchup
from dockwatch.schemas import LEDGER_KEY
from dockwatch.sources.tables import Tables

def test_medians_are_exact(spark):
    draw = random.Random(5)
    groups = {None: [3.0], "two": [1.0, 9.0], "same": [4.0] * 50, "many": [draw.gauss(0, 9) for _ in range(20_001)]}
    groups |= {f"g{n}": [float(draw.randrange(40)) for _ in range(n)] for n in range(3, 40)}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("none", None)]
    found = exact_medians(spark.createDataFrame(rows, "name string, value double"), "name", "value").collect()
    assert {r["name"]: r["median"] for r in found} == {name: statistics.median(values) for name, values in groups.items()}


def test_late_incidents_are_recorded_once(spark, sf001):
    t, cfg = Tables(spark, sf001), DetectionConfig()
    store = fresh_store(spark, t, "late", cfg)
    before = store.recorded().count()
    found = late_incident_catchup(t, store, cfg, "first")
    n = found.count()
    assert n and found.select(*LEDGER_KEY).distinct().count() == n
    assert store.recorded().count() == before + n
    assert store.appended("first").where("email_notified").count() == 0
    assert late_incident_catchup(t, store, cfg, "second").count() == 0


def test_rows_of_a_failed_delivery_come_again(spark, sf0001):
    rows = alert_delivery_retry_job(spark, sf0001)
    columns = [c for c in rows.columns if c not in ("run_as_of", "delivered")]
    failed, sent = (rows.where(f"delivered = {flag}").select(*columns) for flag in ("false", "true"))
    assert failed.count() and failed.exceptAll(sent).count() == 0
    assert {r[0] for r in rows.where("not delivered").select("run_as_of").distinct().collect()} == {dt.datetime(2025, 6, 30)}
