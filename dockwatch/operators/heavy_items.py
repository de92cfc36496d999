"""Values that make up a notable share of each group, from summaries of bounded size.

Each task keeps a Misra-Gries summary per group: at most ``1 / error`` values with a
counter each. When more come up, all counters give up as much as the largest surplus
one has, and empty ones are dropped. A counter is thereby too small by ``error`` times the
group's total at most. Summaries merge by adding their counters, whatever the order, so
Spark's own aggregation does that, value by value. No task sees all rows of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dockwatch.operators.windows import _null_safe_join


class Summary:
    """The heaviest values of one group, with counters that are too small by total / (size + 1) at most."""

    def __init__(self, size: int):
        self.size = size
        self.counters: dict[str | None, int] = {}

    def add(self, value: str | None, weight: int) -> None:
        self.counters[value] = self.counters.get(value, 0) + weight
        if len(self.counters) > 2 * self.size:
            self.shrink()

    def shrink(self) -> None:
        """Keep ``size`` values at most."""
        if len(self.counters) > self.size:
            given_up = sorted(self.counters.values(), reverse=True)[self.size]
            self.counters = {v: n - given_up for v, n in self.counters.items() if n > given_up}


def heavy_values(rows: DataFrame, group: str, value: str, weight: str, error: float) -> DataFrame:
    """(group, value, weight): about the summed positive weights of the heaviest values of each group.

    A sum is never too large, and too small by ``error`` times the group's total at
    most. Every value with a larger share than ``error`` is there. Nulls are a group and a value like any other.
    """
    size = ceil(1 / error)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[str | None, Summary] = {}
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["g", "v"]).aggregate([("w", "sum")])
            for g, v, w in zip(*(sums[c].to_pylist() for c in ("g", "v", "w_sum"))):
                summaries.setdefault(g, Summary(size)).add(v, w)
        for g, summary in summaries.items():
            summary.shrink()
            values, counters = pa.array(summary.counters.keys(), pa.string()), pa.array(summary.counters.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(values), pa.string()), values, counters], ["g", "v", "w"])

    weighed = rows.where(F.col(weight) > 0).select(
        F.col(group).cast("string").alias("g"), F.col(value).cast("string").alias("v"), F.col(weight).cast("long").alias("w")
    )
    partial = weighed.mapInArrow(summarise, "g string, v string, w long")
    return partial.groupBy(F.col("g").alias(group), F.col("v").alias(value)).agg(F.sum("w").alias(weight))


def site_damage_heavy_items(tran_log: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items with at least ``share`` of their site's damaged units, give or take ``error`` of them.

    ``site_units`` is exact. Items below ``share - error`` are never listed.
    """
    rows = tran_log.where((F.col("tran_type") == "183") & (F.col("tran_qty") > 0))
    totals = rows.groupBy("wh_id").agg(F.sum("tran_qty").alias("site_units"))
    found = _null_safe_join(heavy_values(rows, "wh_id", "item_number", "tran_qty", error), totals, ["wh_id"])
    return found.where(F.col("tran_qty") >= (F.lit(share) - F.lit(error)) * F.col("site_units")).select(
        "wh_id", "item_number", F.col("tran_qty").cast(LongType()).alias("units"), F.col("site_units").cast(LongType())
    )


def site_damage_heavy_items_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return site_damage_heavy_items(read_table(spark, base_dir, "tran_log"))
