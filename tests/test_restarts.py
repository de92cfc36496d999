"""Loads and alert runs that stop, fail or get further input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from dockwatch.config import DetectionConfig
from dockwatch.operators.stats import sample_tran_log
from dockwatch.plans.alert_run import damage_alert_run, fresh_store
from dockwatch.schemas import LEDGER_KEY
from dockwatch.sources.ledger_store import LedgerStore
from dockwatch.sources.tables import Tables
from pyspark.sql import functions as F


def test_failed_and_resumed_alert_run(spark, sf0001):
    t, cfg = Tables(spark, sf0001), DetectionConfig()
    store = fresh_store(spark, t, "resumed", cfg)

    def broken(message):
        raise ConnectionError("made up for the test")

    failed = damage_alert_run(spark, t, store, cfg, run_id="one", deliver=broken)
    assert failed.status == "FAILED" and failed.pending > 0
    assert [r.status for r in store.run_audit().collect()] == ["FAILED"]
    noticed = store.notices("one").select(*LEDGER_KEY).distinct()
    # a row that arrives between the attempts is not in the stored message
    late = t.damage_ledger.limit(1).withColumns({"po_number": F.lit("LATE"), "email_notified": F.lit(False), "total_damage_cost": F.lit(5000.0)})
    store.append_rows(late, "other")
    done = damage_alert_run(spark, t, store, cfg, run_id="one", deliver=lambda message: True)
    assert (done.status, done.inserted) == ("SUCCESS", failed.inserted)
    sent = store.acknowledgements().select(*LEDGER_KEY)
    assert sent.exceptAll(noticed).count() == 0 and noticed.exceptAll(sent).count() == 0
    assert [(r.status, r.inserted) for r in store.run_audit().collect()] == [("SUCCESS", failed.inserted)]


def test_sample_does_not_depend_on_partitions(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "tran_log.parquet"))
    first, again = (sample_tran_log(r, 0.05).select("tran_id", "load_ts") for r in (rows, rows.repartition(13)))
    assert first.count() > 0 and first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    one = rows.limit(1)
    copies = one.crossJoin(spark.range(400)).withColumn("tran_id", F.col("id") % 200).drop("id")
    drawn = sample_tran_log(copies, 0.5).groupBy("tran_id").count()
    # of two equal rows both, one or none are drawn
    assert {r[0] for r in drawn.select("count").distinct().collect()} == {1, 2} and drawn.count() < 200


def test_a_half_written_batch_is_written_again(spark, sf0001, scratch_dir):
    rows = Tables(spark, sf0001).damage_ledger
    store = LedgerStore(spark, f"{scratch_dir}/store")
    store.append_rows(rows, "run")
    folder = os.path.join(scratch_dir, "store", "ledger", "batch=run")
    os.remove(os.path.join(folder, "_SUCCESS"))  # as if the writer had died between two files
    assert not store.has_ledger_batch("run")
    for _ in range(2):
        store.append_rows(rows, "run")
        assert store.recorded().count() == rows.count()
