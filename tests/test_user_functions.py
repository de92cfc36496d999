"""Table functions, mergeable summaries and vectorised functions against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY
from dockwatch.operators.damage import damaged_receipts, highest_latest_cost, of_counted_orders
from dockwatch.operators.episodes import damage_episodes
from dockwatch.operators.heavy_items import heavy_values, site_damage_heavy_items
from dockwatch.operators.json_paths import json_paths
from dockwatch.operators.names import clean, product_name_matches
from dockwatch.sources.tables import Tables

CFG = DetectionConfig()


def episodes_by_hand(rows: list, gap: dt.timedelta) -> list[tuple]:
    """Episodes of (site, item, order, time, units, cost) rows, one row at a time."""
    out = []
    for key in sorted({r[:2] for r in rows}):
        own, current = sorted((r for r in rows if r[:2] == key), key=lambda r: r[3]), []
        for row in [*own, None]:
            if current and (row is None or row[3] - current[-1][3] > gap):
                incidents = defaultdict(list)
                for r in current:
                    if r[5] is not None:
                        incidents[r[2:4]].append(r[5])
                total = lambda values: sum(values) if values else None
                out.append((
                    *key, current[0][3], current[-1][3], len(current), total([r[4] for r in current if r[4] is not None]),
                    total([c for i in incidents.values() for c in i]), max((sum(i) for i in incidents.values()), default=None),
                ))
                current = []
            current.append(row)
    return out


@pytest.mark.parametrize("hours", [0, 1, 8, 100])
def test_episodes_match_a_row_by_row_search(spark, sf001, odd, hours):
    for folder in (sf001, odd):
        t, gap = Tables(spark, folder), dt.timedelta(hours=hours)
        costs = {r.product_part_number: r.unit_cost for r in highest_latest_cost(t.po_lines).collect()}
        rows = [
            (r.wh_id, r.item_number, r.control_number, r.start_tran_date_time, r.tran_qty, None if None in (r.tran_qty, costs.get(r.item_number)) else r.tran_qty * costs[r.item_number])
            for r in of_counted_orders(damaged_receipts(t.tran_log, CFG), t, CFG).collect()
        ]
        money = lambda value: None if value is None else round(float(value), 5)
        found = sorted((*r[:6], money(r[6]), money(r[7])) for r in damage_episodes(t, CFG, gap).collect())
        assert found == [(*r[:6], money(r[6]), money(r[7])) for r in episodes_by_hand(rows, gap)]


@pytest.mark.parametrize("error", [0.3, 0.02])
def test_heavy_values_keep_their_bounds(spark, error):
    draw = random.Random(9)
    rows = [(draw.choice(["a", "b", None]), str(int(draw.paretovariate(0.7))), draw.randrange(-2, 9)) for _ in range(6000)]
    rows += [("c", None, 5)]
    true, totals = Counter(), Counter()
    for site, item, units in rows:
        true[site, item] += max(units, 0)
        totals[site] += max(units, 0)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "site string, item string, units long").repartition(parts)
        found = {(r.site, r.item): r.units for r in heavy_values(df, "site", "item", "units", error).collect()}
        assert all(true[k] - error * totals[k[0]] <= n <= true[k] for k, n in found.items())
        assert {k for k, n in true.items() if n > error * totals[k[0]]} <= set(found)


def test_heavy_items_of_sites(spark, sf001):
    log = Tables(spark, sf001).tran_log
    true, totals = Counter(), Counter()
    for r in log.where("tran_type = '183' and tran_qty > 0").select("wh_id", "item_number", "tran_qty").collect():
        true[r.wh_id, r.item_number] += r.tran_qty
        totals[r.wh_id] += r.tran_qty
    found = {(r.wh_id, r.item_number): r for r in site_damage_heavy_items(log, 0.05, 0.01).collect()}
    assert all(r.site_units == totals[r.wh_id] and abs(r.units - true[k]) <= 0.01 * r.site_units for k, r in found.items())
    assert {k for k, n in true.items() if n >= 0.05 * totals[k[0]]} <= set(found)
    assert all(true[k] >= 0.04 * totals[k[0]] for k in found)


def test_clean_names(spark):
    # made-up names
    same = ["Bré Mug", "bré  mug", " BRÉ　MUG ", "ｂｒé mug"]
    assert {clean(n) for n in same} == {"bré mug"}
    assert clean("Straße\x1cA") == "strasse\x1ca" and clean(" \n") == "" and clean("bre mug") != clean(same[0])
    rows = [(str(i), n) for i, n in enumerate([*same, same[0], "bre mug", " ", "", None])]
    found = {r[0]: tuple(r[1:]) for r in product_name_matches(spark.createDataFrame(rows, "product_part_number string, product_name string")).collect()}
    assert found == {**{str(i): ("bré mug", 5, 4) for i in range(5)}, "5": ("bre mug", 1, 1), "6": ("", 2, 2), "7": ("", 2, 2)}


def test_json_paths(spark):
    # made-up scanner texts
    text = '{"a": {"b": [1.50, -2e3, {"c": null}], "é.x": "q\\"\\u00e9\\ud800"}, "ab": true, "n": 12345678901234567890123, "e": []}'
    rows = [(1, text), (2, None), (3, "{} {}"), (4, "{'a': 1}"), (5, "7"), (6, "NaN"), (7, "[" * 100_000), (8, json.dumps([[0] * 3] * 2))]
    df = spark.createDataFrame(rows, "id long, props string")
    found = defaultdict(list)
    for r in json_paths(df, "props").collect():
        found[r.id].append(tuple(r)[1:])
    assert found[1] == [
        ("a", "object", None), ("a.b", "array", None), ("a.b[0]", "number", "1.5"), ("a.b[1]", "number", "-2000"), ("a.b[2]", "object", None),
        ("a.b[2].c", "null", None), ("a.é.x", "string", 'q"é�'), ("ab", "boolean", "true"), ("n", "number", "12345678901234567890123"), ("e", "array", None),
    ]
    assert set(found) == {1, 8} and len(found[8]) == 8
    below = [r.path for r in json_paths(df.where("id = 1"), "props", below="a.b").collect()]
    assert below == ["a.b[0]", "a.b[1]", "a.b[2]", "a.b[2].c"]
    outer = Counter(r.id for r in json_paths(df, "props", below="a", outer=True).where("path is null").collect())
    assert outer == Counter(range(2, 9))
