"""Plan shape of the detection, and the operators whose results are random or approximate."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dockwatch.operators import alerts, damage, ledger, stats, windows
from dockwatch.sources.tables import Tables


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_fact_filters_reach_the_scan(spark, sf0001):
    plan = _plan(damage.damage_incidents_job(spark, sf0001))
    assert "EqualTo(tran_type,183)" in plan
    assert "StringContains(control_number,RS)" in plan
    assert "GreaterThanOrEqual(start_tran_date_time," in plan


def test_detection_has_no_python_or_cartesian_steps(spark, sf0001):
    for job in (damage.damage_incidents_job, damage.damage_incidents_dedup_job, damage.damage_lines_job):
        plan = _plan(job(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_ordered_operators_spread_rows_by_day_bucket(spark, sf0001):
    for job in (windows.cumulative_damage_cost_job, windows.site_running_count_job, windows.damage_gap_lag_job):
        plan = _plan(job(spark, sf0001))
        assert "hashpartitioning(_bucket" in plan or "_bucket#" in plan.split("hashpartitioning(")[1], job.__name__


def test_sample_size_within_bounds_and_reproducible(spark, sf001):
    t = Tables(spark, sf001)
    n = t.tran_log.count()
    for fraction in (0.01, 0.2):
        got = stats.sample_tran_log(t.tran_log, fraction, seed=7)
        k = got.count()
        assert abs(k - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert sorted(got.collect()) == sorted(stats.sample_tran_log(t.tran_log, fraction, seed=7).collect())
    assert stats.sample_tran_log(t.tran_log, 1.0).count() == n


def test_sample_rows_are_input_rows(spark, sf001):
    t = Tables(spark, sf001)
    sample = stats.sample_tran_log(t.tran_log, 0.05, seed=3)
    assert sample.exceptAll(t.tran_log).count() == 0


def test_stratified_sample_per_site(spark, sf001):
    t = Tables(spark, sf001)
    fractions = {"FC01": 0.1, "FC02": 0.5, "DC01": 1.0}
    got = stats.stratified_sample_by_site(t.tran_log, fractions, seed=11)
    sizes = {r.wh_id: r["count"] for r in got.groupBy("wh_id").count().collect()}
    totals = {r.wh_id: r["count"] for r in t.tran_log.groupBy("wh_id").count().collect()}
    assert set(sizes) <= set(fractions)
    for site, f in fractions.items():
        n = totals.get(site, 0)
        assert abs(sizes.get(site, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sizes.get("DC01", 0) == totals.get("DC01", 0)


def test_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.wh_id: r for r in stats.damage_qty_quantiles(t.tran_log).collect()}
    values = (
        t.tran_log.where("tran_type = '183' AND tran_qty IS NOT NULL")
        .groupBy("wh_id")
        .agg(F.sort_array(F.collect_list("tran_qty")).alias("v"))
        .collect()
    )
    for row in values:
        v = row.v
        n = len(v)
        q = got[row.wh_id]
        assert q.n == n
        for target, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            assert value in v
            lo, hi = v.index(value), n - 1 - v[::-1].index(value)
            allowed = max(1, 0.01 * n)
            goal = target * n
            miss = 0 if lo <= goal <= hi + 1 else min(abs(lo - goal), abs(hi + 1 - goal))
            assert miss <= allowed


def test_digest_counts_escapes_and_orders(spark, sf001):
    led = Tables(spark, sf001).damage_ledger
    pending = ledger.pending_alerts(led)
    rows = alerts.alert_digest_html(pending).collect()
    assert len(rows) == 1
    digest = rows[0]
    expected = pending.agg(F.count(F.lit(1)), F.sum("total_damage_cost")).first()
    assert digest.row_count == expected[0]
    assert digest.total_text == "$" + f"{expected[1]:,.2f}"
    assert digest.html.count("<tr>") == expected[0] + 1
    assert digest.html.count("<th>") == len(pending.columns)
    stamps = [r.start_tran_date_time for r in pending.collect()]
    newest = max(stamps).strftime("%Y-%m-%d %H:%M:%S")
    oldest = min(stamps).strftime("%Y-%m-%d %H:%M:%S")
    assert digest.html.index(newest) < digest.html.index(oldest)


def test_digest_escapes_cells_and_prints_null_as_empty(spark):
    # Made-up row with markup in a text cell.
    df = spark.createDataFrame(
        [("FC<1>", "RS&1", None, 5, 1337.42)],
        "wh_id string, po_number string, item_number string, total_units long, total_damage_cost double",
    ).withColumn("start_tran_date_time", F.lit("2025-05-26 11:30:00").cast("timestamp_ntz"))
    html = alerts.alert_digest_html(df, ["wh_id", "po_number", "item_number", "total_units", "total_damage_cost"]).first()
    assert "<td>FC&lt;1&gt;</td><td>RS&amp;1</td><td></td>" in html.html
    assert html.total_text == "$1,337.42"


def test_no_digest_when_nothing_pending(spark, sf001):
    led = Tables(spark, sf001).damage_ledger.where("false")
    assert alerts.alert_digest_html(ledger.pending_alerts(led)).count() == 0
