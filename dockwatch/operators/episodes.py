"""Damage scans at a site that closely follow each other, joined to episodes per item.

The scans of a site and item are cut into episodes by a table function over their rows in
time order. It is called for each day by itself, so that an item that
is damaged all the time doesn't end up in one task. Episodes that go on at
midnight are joined again afterwards, from one row for each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY, epoch_micros
from dockwatch.operators.damage import damaged_receipts, highest_latest_cost, of_counted_orders
from dockwatch.sources.tables import Tables

PART = (
    "wh_id string, item_number string, first timestamp_ntz, last timestamp_ntz, damage_rows long, units decimal(38,0),"
    " damage_cost decimal(38,5), largest_incident_cost decimal(38,5)"
)


@F.arrow_udtf(returnType=PART)
class EpisodeParts:
    """Episodes within rows in time order, each at most ``gap`` microseconds after the one before.

    Reads a table with the columns of its result and ``gap``. Rows come in batches, and an
    episode that goes on in the next one is given in two parts.
    """

    def eval(self, incidents: pa.RecordBatch) -> Iterator[pa.Table]:
        rows = pa.Table.from_batches([incidents])
        if not len(rows):
            return
        times = rows["first"].cast(pa.int64())
        starts = pc.greater(pc.subtract(times[1:], times[:-1]), rows["gap"][1:]).cast(pa.int64())
        number = pc.cumulative_sum(pa.chunked_array([pa.array([0], pa.int64()), *starts.chunks]))
        found = rows.append_column("episode", number).group_by(["wh_id", "item_number", "episode"]).aggregate([
            ("first", "min"), ("last", "max"), ("damage_rows", "sum"), ("units", "sum"), ("damage_cost", "sum"), ("largest_incident_cost", "max"),
        ])
        names = ["first_min", "last_max", "damage_rows_sum", "units_sum", "damage_cost_sum", "largest_incident_cost_max"]
        types = [pa.string(), pa.string(), pa.timestamp("us"), pa.timestamp("us"), pa.int64(), pa.decimal128(38), pa.decimal128(38, 5), pa.decimal128(38, 5)]
        columns = [found[name].cast(kind) for name, kind in zip(["wh_id", "item_number", *names], types)]
        yield pa.table(columns, [field.split()[0] for field in PART.split(", ")])


def priced_incidents(t: Tables, cfg: DetectionConfig) -> DataFrame:
    """Counted damage over the whole history per site, order, item and second: rows, units and exact cost, each row once."""
    costs = highest_latest_cost(t.po_lines).select(F.col("product_part_number").alias("item_number"), "unit_cost")
    return (
        of_counted_orders(damaged_receipts(t.tran_log, cfg), t, cfg)
        .groupBy("wh_id", "item_number", "control_number", "start_tran_date_time")
        .agg(F.count(F.lit(1)).alias("damage_rows"), F.sum("tran_qty").alias("units"))
        .join(costs, "item_number", "left")
        .withColumn("cost", (F.col("units") * F.col("unit_cost")).cast(EXACT_MONEY))
        .drop("unit_cost")
    )


def damage_episodes(t: Tables, cfg: DetectionConfig, gap: dt.timedelta = dt.timedelta(hours=8)) -> DataFrame:
    """Episodes of counted damage per site and item over the whole history.

    A scan more than ``gap`` after the one before starts a new episode. Each has its first and last
    time, its rows, units and cost, and the highest cost of one order at one second in it.
    """
    at = F.col("start_tran_date_time")
    micros = gap // dt.timedelta(microseconds=1)
    incidents = priced_incidents(t, cfg).select(
        "wh_id", "item_number", at.alias("first"), at.alias("last"), "damage_rows", F.col("units").cast("decimal(38,0)").alias("units"),
        F.col("cost").alias("damage_cost"), F.col("cost").alias("largest_incident_cost"), F.lit(micros).alias("gap"), F.to_date(at).alias("day"),
    )
    parts = EpisodeParts(incidents.asTable().partitionBy("wh_id", "item_number", "day").orderBy("first"))
    in_time = Window.partitionBy("wh_id", "item_number").orderBy("first")
    new = F.coalesce(epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(in_time)) > micros, F.lit(True))
    joined = parts.withColumn("_new", new.cast("int")).withColumn("_episode", F.sum("_new").over(in_time))
    return (
        joined.groupBy("wh_id", "item_number", "_episode")
        .agg(
            F.min("first").alias("episode_start"),
            F.max("last").alias("episode_end"),
            F.sum("damage_rows").cast(LongType()).alias("damage_rows"),
            F.sum("units").cast(LongType()).alias("units"),
            F.sum("damage_cost").cast(DoubleType()).alias("damage_cost"),
            F.max("largest_incident_cost").cast(DoubleType()).alias("largest_incident_cost"),
        )
        .drop("_episode")
    )


def damage_episodes_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return damage_episodes(Tables(spark, base_dir), cfg)
