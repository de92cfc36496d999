"""Text rules on odd input made up for these tests: tabs, line ends, loose JSON, times without seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockwatch.functions.temporal import parse_offset_time_to_utc
from dockwatch.operators.lookups import tran_props_normalize
from dockwatch.operators.quality import items_damaged_fc_and_dc, parse_long_strict, tran_row_checks
from dockwatch.operators.reshape import site_tran_type_crosstab
from dockwatch.schemas import TRAN_LOG


def _applied(spark, rule, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r[0] for r in rows.orderBy("n").select(rule(F.col("text"))).collect()]


def _tran_log(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in TRAN_LOG.names) for r in rows], TRAN_LOG)


def test_whole_numbers_have_no_line_end(spark):
    assert _applied(spark, parse_long_strict, "123", "+7", "123\n", "", None, "9" * 30) == [123, 7, None, None, None, None]


def test_scan_times_may_lack_seconds(spark):
    got = _applied(spark, parse_offset_time_to_utc, "2025-01-01T10:00+02:00", "2025-01-01T10:00:01.5Z", "soon", None)
    assert got == [dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 10, 0, 1, 500_000), None, None]


def test_any_white_space_around_a_site_is_unclean(spark):
    rows = _tran_log(spark, *({"tran_id": i, "wh_id": w} for i, w in enumerate(["FC01", "FC01\t", " FC01", "fc01"])))
    assert [r["site_unclean"] for r in tran_row_checks(rows).orderBy("tran_id").collect()] == [False, True, True, True]


def test_only_whole_json_objects_have_photos(spark):
    good = '{"device": "D1", "photos": [{"id": "p", "kb": 3}]}'
    texts = [good, f" {good} ", good + " x", good + "}", good + "] x", good + "," + good, good.replace('"', "'"), good[:-1], "[1]", None]
    rows = _tran_log(spark, *({"tran_id": i, "tran_props": t} for i, t in enumerate(texts)))
    assert sorted((r["tran_id"], r["photo_id"], r["photo_kb"]) for r in tran_props_normalize(rows).collect()) == [(0, "p", 3), (1, "p", 3)]


def test_items_of_both_site_types_and_counts_by_type(spark):
    made = [("FC01", "A", "183"), ("DC01", "A", "183"), ("FC01", "B", "183"), ("DC01", "B", "151"), ("DC01", "C", None)]
    rows = _tran_log(spark, *({"wh_id": w, "item_number": i, "tran_type": t} for w, i, t in made))
    sites = spark.createDataFrame([("FC01", "FC"), ("DC01", "DC"), ("DC01", "DC")], "wh_id string, type string")
    assert [r[0] for r in items_damaged_fc_and_dc(rows, sites).collect()] == ["A"]
    counts = {r["wh_id"]: (r["t183"], r["other"]) for r in site_tran_type_crosstab(rows, ["183"]).collect()}
    assert counts == {"FC01": (2, 0), "DC01": (1, 2)}
