"""Laws of the ledger store, table versions, file loads and views on the small table folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dockwatch.config import DetectionConfig
from dockwatch.operators import ledger as ops
from dockwatch.plans.alert_run import (
    Routing,
    damage_alert_run,
    fresh_store,
    ledger_backfill_daily,
    notify_pending,
)
from dockwatch.operators.damage import damage_incidents, fan_out_lookups
from dockwatch.schemas import LEDGER_KEY
from dockwatch.session import new_run_dir
from dockwatch.sources.tables import Tables


def test_outbox_keeps_one_message_per_run_id(spark, sf0001):
    t = Tables(spark, sf0001)
    store = fresh_store(spark, t, "outbox-law")
    cfg = DetectionConfig()
    notify_pending(store, cfg, "same", Routing(), deliver=lambda m: False)
    notify_pending(store, cfg, "same", Routing(), deliver=lambda m: False)
    assert store.outbox().where("run_id = 'same'").count() == 1


def test_failed_delivery_keeps_rows_pending(spark, sf0001):
    t = Tables(spark, sf0001)
    store = fresh_store(spark, t, "fail-law")
    cfg = DetectionConfig()
    before = ops.pending_alerts(store.current()).count()
    result = damage_alert_run(spark, t, store, cfg, run_id="f1", deliver=lambda m: False)
    assert result.status == "FAILED"
    assert ops.pending_alerts(store.current()).count() == before + result.inserted
    assert store.acknowledgements().count() == 0
    ok = damage_alert_run(spark, t, store, cfg, run_id="f2", deliver=lambda m: True)
    assert ok.inserted == 0 and ok.pending == before + result.inserted
    assert ops.pending_alerts(store.current()).count() == 0


def test_acknowledgements_apply_idempotently(spark, sf0001):
    led = Tables(spark, sf0001).damage_ledger
    acks = ops.mark_notified(ops.pending_alerts(led), dt.datetime(2025, 7, 1))
    once = ops.apply_acknowledgements(led, acks)
    twice = ops.apply_acknowledgements(once, acks.unionByName(acks))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert ops.pending_alerts(once).count() == 0
    unchanged = led.where(~ops.is_pending(1000.0) | F.col("email_notified").isNull())
    assert unchanged.exceptAll(once).count() == 0


def test_append_new_never_repeats_a_recorded_key(spark, sf0001):
    t = Tables(spark, sf0001)
    cfg = DetectionConfig()
    new = ops.ledger_append_new(damage_incidents(t, cfg), t.damage_ledger, cfg.as_of)
    assert new.join(t.damage_ledger, LEDGER_KEY, "left_semi").count() == 0
    again = ops.ledger_append_new(damage_incidents(t, cfg), t.damage_ledger.unionByName(new), cfg.as_of)
    assert again.count() == 0


def test_backfill_records_each_key_once(spark, sf0001):
    t = Tables(spark, sf0001)
    store = fresh_store(spark, t, "backfill-law")
    first, last = dt.datetime(2025, 6, 26), dt.datetime(2025, 7, 1)
    out = ledger_backfill_daily(spark, t, store, first, last)
    keys = out.groupBy(*LEDGER_KEY).agg(F.countDistinct("inserted_ts").alias("steps"))
    assert keys.where("steps > 1").count() == 0
    assert out.join(t.damage_ledger, LEDGER_KEY, "left_semi").count() == 0
    resumed = ledger_backfill_daily(spark, t, store, first, last)
    assert sorted(resumed.collect()) == sorted(out.collect())
    # Each step's rows are incidents of that step's as_of.
    for day in range(26, 31):
        as_of = dt.datetime(2025, 6, day)
        step = out.where(F.col("inserted_ts") == F.lit(as_of).cast("timestamp_ntz"))
        detected = damage_incidents(t, DetectionConfig(as_of=as_of))
        assert step.select(*LEDGER_KEY).exceptAll(detected.select(*LEDGER_KEY)).count() == 0


def test_write_version_never_touches_input(spark, sf0001):
    led = Tables(spark, sf0001).damage_ledger
    before = sorted(led.collect())
    ops.ledger_purge_job(spark, sf0001)
    ops.ledger_flag_update_job(spark, sf0001)
    assert sorted(Tables(spark, sf0001).damage_ledger.collect()) == before
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_outbox_message_carries_the_digest(spark, sf0001):
    from dockwatch.operators.alerts import alert_digest_html
    from dockwatch.plans.alert_run import alert_outbox_job

    message = alert_outbox_job(spark, sf0001).collect()
    digest = alert_digest_html(ops.pending_alerts(Tables(spark, sf0001).damage_ledger)).collect()
    assert len(message) == len(digest) == 1
    assert (message[0].row_count, message[0].total_text, message[0].body) == (
        digest[0].row_count,
        digest[0].total_text,
        digest[0].html,
    )
    assert message[0].recipients and message[0].sender and message[0].subject


def test_growing_lookups_of_a_backfill_are_not_broadcast(spark, sf0001, capsys):
    t = Tables(spark, sf0001)
    t.tran_log.join(fan_out_lookups(t, DetectionConfig()).staged().costs, "item_number").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
