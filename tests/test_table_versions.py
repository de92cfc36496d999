"""Merges, histories, alignments, exact samples and stored sketches against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest
from dockwatch.config import DetectionConfig
from dockwatch.operators.changes import PACK_SIZES, pack_size_history, vendor_listing_alignment
from dockwatch.operators.stats import merged_quantiles, recount_sample, sample_tran_log, site_day_sketches
from dockwatch.plans.alert_run import late_totals
from dockwatch.plans.reports import period_damage_quantiles_job
from dockwatch.plans.restatement import PARTITION, ledger_restatement
from dockwatch.schemas import LEDGER_COLUMNS, LEDGER_KEY
from dockwatch.sources.merge import REMOVE, Clause, SeveralMatches, merge_into
from dockwatch.sources.tables import Tables
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from support import multiset

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType()), StructField("day", DateType())])
DAYS = [dt.date(2025, 1, d) for d in range(1, 6)]


def files(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_partitions_that_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = [(1, "a", DAYS[0]), (2, "b", DAYS[0]), (2, "b", DAYS[0]), (3, "c", DAYS[1]), (4, "d", DAYS[2]), (5, "e", DAYS[3]), (6, "f", None)]
    spark.createDataFrame(rows, SCHEMA).repartition("day").write.partitionBy("day").parquet(path)
    before = files(path)
    source = spark.createDataFrame([(2, "B", DAYS[0]), (4, None, DAYS[2]), (5, "e", DAYS[3]), (8, "h", DAYS[4]), (9, None, DAYS[4])], SCHEMA)
    value = F.col("source.v")
    clauses = {
        "matched": [Clause(value.isNull(), REMOVE), Clause(F.lit(True), {"v": value})],
        "only_source": [Clause(value.isNotNull(), {c: F.col(f"source.{c}") for c in SCHEMA.names})],
    }
    expected = Counter([(1, "a", DAYS[0]), (2, "B", DAYS[0]), (2, "B", DAYS[0]), (3, "c", DAYS[1]), (5, "e", DAYS[3]), (6, "f", None), (8, "h", DAYS[4])])
    for _ in range(2):
        found = merge_into(spark, path, SCHEMA, "day", source, ["k"], **clauses)
        assert Counter(map(tuple, found.collect())) == expected
        kept = {f for f in before if "01-02" in f or "01-04" in f or "HIVE" in f}
        assert len(kept) == 3 and {f: before[f] for f in kept}.items() <= files(path).items()
    after = files(path)
    with pytest.raises(SeveralMatches):
        merge_into(spark, path, SCHEMA, "day", source.union(source), ["k"], **clauses)
    assert files(path) == after


def test_restated_ledger(spark, sf001, scratch_dir):
    t, cfg, path = Tables(spark, sf001), DetectionConfig(), os.path.join(scratch_dir, "ledger")
    t.damage_ledger.repartition(PARTITION).write.partitionBy(PARTITION).parquet(path)
    fresh = {tuple(r[c] for c in LEDGER_KEY): r for r in late_totals(t, cfg.with_(lookback=dt.timedelta(days=7))).collect()}
    expected, recorded = [], set()
    for row in t.damage_ledger.collect():
        key = tuple(row[c] for c in LEDGER_KEY)
        recorded.add(key)
        new = row.asDict()
        if key in fresh and row.email_notified is False:
            if fresh[key].cost is None or fresh[key].cost <= 1000:
                continue
            new |= {"total_units": fresh[key].total_units, "total_damage_cost": float(fresh[key].cost)}
        expected.append(tuple(new[c] for c in LEDGER_COLUMNS))
    added = {k for k, r in fresh.items() if r.cost is not None and r.cost > 1000} - recorded
    found = [tuple(r) for r in ledger_restatement(t, path, cfg).collect()]
    is_added = lambda row: tuple(dict(zip(LEDGER_COLUMNS, row))[c] for c in LEDGER_KEY) in added
    assert multiset(r for r in found if not is_added(r)) == multiset(expected) and sum(map(is_added, found)) == len(added)
    assert added
    before = files(path)
    ledger_restatement(t, path, cfg)
    assert files(path) == before


def test_pack_size_periods(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 9)]
    sizes = [(None, 1.0, 2.0), (4.0, 1.0, 2.0), (None, 1.0, 2.0), (4.0, 1.0, 3.0), (4.0, None, None), (4.0, 1.0, 2.0)]
    rows = [("A", "L", f"V{i}", d, *s) for i, (d, s) in enumerate(zip(days, sizes))] + [("B", "L", "V", days[0], None, None, None)]
    df = spark.createDataFrame(rows, f"item string, location string, supplier string, snapshot_dt date, {', '.join(f'{c} double' for c in PACK_SIZES)}")
    assert sorted(map(tuple, pack_size_history(df).collect())) == [
        ("A", "L", days[0], days[1], None, 1.0, 2.0), ("A", "L", days[1], days[3], 4.0, 1.0, 2.0), ("A", "L", days[3], days[5], 4.0, 1.0, 3.0),
        ("A", "L", days[5], None, 4.0, 1.0, 2.0), ("B", "L", days[0], None, None, None, None),
    ]


def test_vendor_listings_side_by_side(spark, sf001, odd):
    for folder in (sf001, odd):
        table = Tables(spark, folder).item_location_vendor
        listings = defaultdict(lambda: ([], []))
        for r in table.collect():
            if r.snapshot_date in (dt.date(2025, 6, 30), dt.date(2025, 7, 1)):
                listings[r.product_part_number, r.location_code][r.snapshot_date.day == 1].append((r.vendor_number, r.product_vendor_location_disabled_flag))
        expected = Counter()
        for key, sides in listings.items():
            old, new = (sorted(s, key=lambda v: tuple((x is not None, x or "") for x in v)) for s in sides)
            for k, (a, b) in enumerate(zip_longest(old, new), 1):
                (va, fa), (vb, fb) = a or (None, None), b or (None, None)
                expected[(*key, k, a is not None, b is not None, va, vb, fa, fb)] += 1
        assert Counter(map(tuple, vendor_listing_alignment(table).collect())) == expected


def test_exact_sample_size(spark, sf0001):
    log = Tables(spark, sf0001).tran_log
    first = {}
    for r in log.collect():
        if r.tran_id not in first or r.load_ts < first[r.tran_id].load_ts:
            first[r.tran_id] = r
    damage = {i: r for i, r in first.items() if r.tran_type == "183"}
    for n in (0, 1, 57, len(damage), 10**6):
        found = {r.tran_id: r for r in recount_sample(log, n, seed=3).collect()}
        assert len(found) == min(n, len(damage)) and all(damage[i] == r for i, r in found.items())
    again = recount_sample(log.repartition(5), 57, seed=3).collect()
    assert {r.tran_id for r in again} == {r.tran_id for r in recount_sample(log, 57, seed=3).collect()} != {r.tran_id for r in recount_sample(log, 57, seed=4).collect()}


def test_every_copy_has_a_draw_of_its_own(spark, sf0001):
    row = Tables(spark, sf0001).tran_log.limit(40)
    copies = row.crossJoin(spark.range(50)).drop("id")
    drawn = Counter(r.tran_id for r in sample_tran_log(copies, 0.3).collect())
    assert 500 < sum(drawn.values()) < 700 and len(set(drawn.values())) > 5


def test_quantiles_from_stored_sketches(spark, sf001):
    t = Tables(spark, sf001)
    calendar = {r.common_date_dttm: (r.financial_calendar_reporting_year, r.financial_calendar_reporting_period) for r in t.fiscal_calendar.collect()}
    groups = defaultdict(list)
    rows = t.tran_log.where("tran_type = '183' and tran_qty is not null").collect()
    for r in rows:
        groups[r.wh_id, *calendar.get(r.start_tran_date_time.date(), (None, None))].append(r.tran_qty)
        groups[r.wh_id].append(r.tran_qty)

    def in_bounds(values: list[int], found: int, q: float) -> bool:
        places = [i + 1 for i, v in enumerate(sorted(values)) if v == found]
        return bool(places) and min(abs(i - q * len(values)) for i in places) <= max(0.01 * len(values), 1)

    whole = merged_quantiles(site_day_sketches(t.tran_log), "wh_id").collect()
    periods = period_damage_quantiles_job(spark, sf001).collect()
    assert len(whole) + len(periods) == len(groups)
    for key, r in [(r.wh_id, r) for r in whole] + [(tuple(r)[:3], r) for r in periods]:
        assert r.n == len(groups[key]) and all(in_bounds(groups[key], r[name], q) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))
