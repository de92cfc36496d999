"""The distributed window helpers against brute force on random rows with a hot group, ties and nulls."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockwatch.operators.windows import day_bucket, neighbours, positions, trailing_window

SCHEMA = "g string, ts timestamp_ntz, k long, v long"


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 6)}"
        at = start + dt.timedelta(seconds=rnd.randint(0, 10 * 86400))
        if rnd.random() < 0.1 and rows:
            at = rows[-1][1]  # a tie on time
        value = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((group, at, i, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_positions_and_running_sums(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    placed = positions(df, ["g"], [F.col("ts").asc(), F.col("k").asc()], day_bucket("ts"), sum_cols=["v"], max_cols=["v"])
    got = placed.select("g", "k", "_pos", "_group_rows", "_cum_v", "_max_v").toPandas()
    ref = pd.DataFrame(rows, columns=["g", "ts", "k", "v"]).sort_values(["g", "ts", "k"])
    ref["_pos"] = ref.groupby("g").cumcount()
    ref["_group_rows"] = ref.groupby("g")["k"].transform("size")
    ref["_cum_v"] = ref.groupby("g")["v"].transform(lambda s: s.cumsum().where(s.notna().cumsum() > 0))
    ref["_cum_v"] = ref.groupby("g")["_cum_v"].ffill()
    ref["_max_v"] = ref.groupby("g")["v"].transform(lambda s: s.cummax())
    ref["_max_v"] = ref.groupby("g")["_max_v"].ffill()
    merged = got.merge(ref, on=["g", "k"], suffixes=("", "_ref"))
    assert len(merged) == len(rows)
    for col in ("_pos", "_group_rows", "_cum_v", "_max_v"):
        left, right = merged[col], merged[f"{col}_ref"]
        same = (left.isna() & right.isna()) | (left == right)
        assert same.all(), col


@pytest.mark.parametrize("seed", [4, 5])
def test_row_frames_match_rolling(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    near = neighbours(df, ["g"], [F.col("ts").asc(), F.col("k").asc()], day_bucket("ts"), ["k", "v"], before=3, after=1)
    got = near.select("k", F.concat("_before", F.array(F.struct("k", "v")), "_after").alias("frame")).collect()
    ref = pd.DataFrame(rows, columns=["g", "ts", "k", "v"]).sort_values(["g", "ts", "k"]).reset_index(drop=True)
    out = {}
    for _, part in ref.groupby("g"):
        part = part.reset_index(drop=True)
        for i in range(len(part)):
            window = part.iloc[max(0, i - 3) : i + 2]
            out[part.loc[i, "k"]] = [(k, None if pd.isna(v) else v) for k, v in zip(window["k"], window["v"])]
    assert {r.k: [tuple(f) for f in r.frame] for r in got} == out and len(got) == len(rows)


@pytest.mark.parametrize("seed", [6, 7])
def test_trailing_time_frame_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = trailing_window(df, ["g"], "ts", 86400, "v").select("k", "_sum", "_rows").toPandas().set_index("k")
    ref = pd.DataFrame(rows, columns=["g", "ts", "k", "v"])
    for _, r in ref.iterrows():
        frame = ref[(ref.g == r.g) & (ref.ts <= r.ts) & (ref.ts >= r.ts - pd.Timedelta(days=1))]
        vals = frame["v"].dropna()
        expected = vals.sum() if len(vals) else None
        row = got.loc[r.k]
        assert row["_rows"] == len(frame)
        assert (expected is None and pd.isna(row["_sum"])) or expected == row["_sum"]
