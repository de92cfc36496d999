"""Detection on hand-built rows: fan-out, ties, bounds, filters, and the run laws on the ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from handcases import A, AS_OF, CFG, base_transactions, tables, tran, ts
from support import multiset

from dockwatch.config import DEDUP
from dockwatch.operators.damage import damage_incidents, damage_lines
from dockwatch.plans.alert_run import damage_alert_run, fresh_store


def _incidents(spark, cfg=CFG, transactions=None):
    t = tables(spark, transactions)
    rows = damage_incidents(t, cfg).collect()
    return {(r.item_number, r.start_tran_date_time): (r.total_units, round(r.total_damage_cost, 5)) for r in rows}


def test_faithful_cases(spark):
    got = _incidents(spark)
    assert got == {
        (A, ts(26, 1)): (51, 1020.0),
        (A, ts(26, 3)): (60, 1200.0),
        ("1002", ts(26, 5)): (100, 1100.0),
        ("1003", ts(26, 6)): (60, 1200.0),
        (A, ts(25, 12)): (60, 1200.0),
        (A, ts(27, 0)): (60, 1200.0),
    }


def test_dedup_cases(spark):
    got = _incidents(spark, CFG.with_(mode=DEDUP))
    assert got == {
        (A, ts(26, 1)): (51, 1020.0),
        (A, ts(26, 3)): (60, 1200.0),
        (A, ts(25, 12)): (60, 1200.0),
        (A, ts(27, 0)): (60, 1200.0),
    }


def test_lines_keep_reasons_apart_and_null_fiscal_fields(spark):
    t = tables(spark)
    lines = damage_lines(t, CFG).where("start_tran_date_time = '2025-05-26 03:00:00'").collect()
    assert sorted(r.routing_code for r in lines) == ["11", "12"]
    assert all(r.financial_calendar_reporting_year is None for r in lines)


def test_no_cost_sums_to_null(spark):
    t = tables(spark)
    row = damage_lines(t, CFG).where("item_number = '1004'").collect()
    assert len(row) == 1 and row[0].total_units == 999 and row[0].damage_cost is None


def test_raising_the_threshold_only_removes_rows(spark):
    low = set(_incidents(spark))
    high = set(_incidents(spark, CFG.with_(threshold=1150.0)))
    assert high <= low and len(high) < len(low)


def test_input_order_and_partitioning_do_not_matter(spark):
    t = tables(spark)
    t.tran_log = t.tran_log.repartition(7).orderBy("tran_qty")
    again = {
        (r.item_number, r.start_tran_date_time): (r.total_units, round(r.total_damage_cost, 5))
        for r in damage_incidents(t, CFG).collect()
    }
    assert again == _incidents(spark)


def test_faithful_equals_dedup_without_duplicate_lookups(spark):
    rows = [r for r in base_transactions() if r[3] == A]
    faithful = _incidents(spark, CFG, rows)
    dedup = _incidents(spark, CFG.with_(mode=DEDUP), rows)
    assert faithful == dedup


def _run(spark, t, store, run_id, deliver):
    return damage_alert_run(spark, t, store, CFG, run_id=run_id, deliver=deliver)


def test_ledger_run_sequence(spark):
    t = tables(spark)
    store = fresh_store(spark, t, "hand-ledger")

    first = _run(spark, t, store, "r1", deliver=lambda message: False)
    assert (first.inserted, first.pending, round(first.pending_total, 2), first.status) == (6, 6, 6920.0, "FAILED")
    assert first.undelivered.count() == 6

    second = _run(spark, t, store, "r2", deliver=lambda message: True)
    assert (second.inserted, second.pending, second.status) == (0, 6, "SUCCESS")
    assert store.current().where("email_notified = false").count() == 0

    more = base_transactions() + [tran(100, A, 10, ts(26, 1))]
    t3 = tables(spark, more)
    third = _run(spark, t3, store, "r3", deliver=lambda message: True)
    assert third.inserted == 0
    kept = store.current().where(f"item_number = '{A}' AND start_tran_date_time = '2025-05-26 01:00:00'").collect()
    assert [(r.total_units, r.total_damage_cost) for r in kept] == [(51, 1020.0)]

    more.append(tran(101, A, 1, ts(26, 2)))
    t4 = tables(spark, more)
    fourth = _run(spark, t4, store, "r4", deliver=lambda message: True)
    assert fourth.inserted == 1
    added = store.appended("r4").collect()
    assert [(r.total_units, r.total_damage_cost) for r in added] == [(51, 1020.0)]
    assert store.outbox().count() == 3


def test_unsent_row_of_exactly_the_threshold_is_pending(spark):
    ledger = [
        ("FC01", "RS1", A, None, None, dt.date(2025, 5, 1), dt.datetime(2025, 5, 1, 9), 50, 1000.0, False, AS_OF)
    ]
    t = tables(spark, ledger=ledger)
    store = fresh_store(spark, t, "hand-pending")
    result = _run(spark, t, store, "p1", deliver=lambda message: True)
    assert result.pending == 7
    assert store.current().where("total_damage_cost = 1000 AND email_notified").count() == 1


@pytest.mark.parametrize("delivered", [True, False])
def test_rerun_appends_nothing(spark, delivered):
    t = tables(spark)
    store = fresh_store(spark, t, "hand-rerun")
    _run(spark, t, store, "a", deliver=lambda message: delivered)
    again = _run(spark, t, store, "b", deliver=lambda message: delivered)
    assert again.inserted == 0
    assert store.recorded().count() == 6


def test_active_rebate_vendors_use_a_half_open_interval(spark):
    from dockwatch.operators.damage import active_rebate_vendors
    from dockwatch.schemas import DEALS

    # Made-up deals around the run date.
    day = dt.date(2025, 5, 26)
    deals = spark.createDataFrame(
        [
            (1, "S1", day, day + dt.timedelta(days=1), "ACCEPTED", None),
            (2, "S2", day - dt.timedelta(days=5), day, "ACCEPTED", None),
            (3, "S3", day - dt.timedelta(days=5), day + dt.timedelta(days=5), "REJECTED", None),
            (4, "S4", day - dt.timedelta(days=5), day + dt.timedelta(days=5), "ACCEPTED", None),
            (5, "S4", day - dt.timedelta(days=2), day + dt.timedelta(days=9), "ACCEPTED", None),
        ],
        DEALS,
    )
    got = sorted(r.supplier_site_number for r in active_rebate_vendors(deals, AS_OF).collect())
    assert got == ["S1", "S4"]


def test_two_runs_at_the_same_time_both_record_their_rows(spark):
    t = tables(spark)
    store = fresh_store(spark, t, "hand-same-time")
    first = damage_alert_run(spark, t, store, CFG, deliver=lambda message: True)
    more = base_transactions() + [tran(200, A, 1, ts(26, 2))]
    second = damage_alert_run(spark, tables(spark, more), store, CFG, deliver=lambda message: True)
    assert first.run_id != second.run_id
    assert (first.inserted, second.inserted) == (6, 1)
    assert store.recorded().count() == 7


@pytest.mark.parametrize("day", [28, 30])
def test_staged_lookups_give_the_same_incidents(spark, sf001, day):
    from dockwatch.operators.damage import fan_out_lookups
    from dockwatch.sources.tables import Tables

    t = Tables(spark, sf001)
    cfg = CFG.with_(as_of=dt.datetime(2025, 6, day))
    lookups = fan_out_lookups(t, cfg).staged()
    staged = multiset(tuple(r) for r in damage_incidents(t, cfg, lookups).collect())
    fresh = multiset(tuple(r) for r in damage_incidents(t, cfg).collect())
    assert staged == fresh and staged
