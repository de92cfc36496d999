"""Table changes without in-place updates: snapshot differences and merges into a new version."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.scalars import date_literal, ts_literal

SNAPSHOT_VALUES = ["supplier", "quantity_per_cs", "quantity_per_la", "quantity_per_pa"]


def snapshot_diff(item_location_snapshot: DataFrame, old_date: dt.date, new_date: dt.date) -> DataFrame:
    """Added, removed and changed (item, location) rows between two daily snapshots."""
    key = ["item", "location"]

    def side(day: dt.date, prefix: str) -> DataFrame:
        return item_location_snapshot.where(F.col("snapshot_dt") == date_literal(day)).select(
            *key, F.lit(True).alias(f"_{prefix}"), *[F.col(c).alias(f"{prefix}_{c}") for c in SNAPSHOT_VALUES]
        )

    both = side(old_date, "old").join(side(new_date, "new"), key, "full_outer")
    differs = None
    for c in SNAPSHOT_VALUES:
        term = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = term if differs is None else differs | term
    status = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    cols = [f"{side}_{c}" for c in SNAPSHOT_VALUES for side in ("old", "new")]
    return out.select(*key, "status", *cols)


PACK_SIZES = ["quantity_per_cs", "quantity_per_la", "quantity_per_pa"]


def pack_size_history(item_location_snapshot: DataFrame) -> DataFrame:
    """Periods in which the pack sizes of an item at a location stayed the same.

    A missing size takes the latest earlier one. ``valid_to`` is the first day on which a period
    no longer holds, null for the current one.
    """
    key = ["item", "location"]
    in_time = Window.partitionBy(*key).orderBy("snapshot_dt")
    filled = item_location_snapshot.select(*key, "snapshot_dt", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in PACK_SIZES))
    same = reduce(and_, (F.col(c).eqNullSafe(F.lag(c).over(in_time)) for c in PACK_SIZES))
    first = filled.withColumn("_new", (F.row_number().over(in_time) == 1) | ~same).where("_new")
    return first.select(*key, F.col("snapshot_dt").alias("valid_from"), F.lead("snapshot_dt").over(in_time).alias("valid_to"), *PACK_SIZES)


def align(old: DataFrame, new: DataFrame, key: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """Rows of two tables side by side where keys repeat: the k-th row of a key with the k-th one.

    Rows of a key are numbered from 1 in ``order``. The result has the key, ``occurrence``,
    ``in_old``, ``in_new``, and ``old_`` and ``new_`` columns of each value, null where a side has no such row.
    """
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(*order)).alias("occurrence")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, nth, F.lit(True).alias(f"in_{name}"), *(F.col(c).alias(f"{name}_{c}") for c in values))

    both = side(old, "old").join(side(new, "new"), [*key, "occurrence"], "full_outer")
    found = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_old", "in_new")]
    return both.select(*key, F.col("occurrence").cast("long"), *found, *(f"{name}_{c}" for c in values for name in ("old", "new")))


def vendor_listing_alignment(
    item_location_vendor: DataFrame, old_date: dt.date = dt.date(2025, 6, 30), new_date: dt.date = dt.date(2025, 7, 1)
) -> DataFrame:
    """The vendors of each item and location on two days side by side, without multiplying rows."""
    flag = "product_vendor_location_disabled_flag"
    rows = item_location_vendor.withColumnRenamed(flag, "disabled_flag")
    old, new = (rows.where(F.col("snapshot_date") == date_literal(day)) for day in (old_date, new_date))
    order = [F.col("vendor_number").asc_nulls_first(), F.col("disabled_flag").asc_nulls_first()]
    return align(old, new, ["product_part_number", "location_code"], order, ["vendor_number", "disabled_flag"])


def current_costs(po_lines: DataFrame) -> DataFrame:
    """One row per item: latest order time with a non-null cost, and the highest cost at that time."""
    return (
        po_lines.where(F.col("unit_cost").isNotNull())
        .groupBy("product_part_number")
        .agg(F.max(F.struct("document_order_dttm", "unit_cost")).alias("_c"))
        .select("product_part_number", F.col("_c.unit_cost").alias("unit_cost"), F.col("_c.document_order_dttm").alias("cost_date"))
    )


def merge_costs(target: DataFrame, source: DataFrame, products: DataFrame, delete_status: str = "DISCONTINUED") -> DataFrame:
    """Merge ``source`` into ``target`` by item.

    Matched items whose product has ``delete_status`` are deleted, other
    matches take the source row, unmatched source rows are inserted and
    unmatched target rows stay.  The result is a new table, not an update.
    """
    status = products.select("product_part_number", F.col("product_status").alias("_status"))
    t = target.select("product_part_number", F.lit(True).alias("_in_t"), F.col("unit_cost").alias("_t_cost"), F.col("cost_date").alias("_t_date"))
    s = source.select("product_part_number", F.lit(True).alias("_in_s"), F.col("unit_cost").alias("_s_cost"), F.col("cost_date").alias("_s_date"))
    both = t.join(s, "product_part_number", "full_outer").join(status, "product_part_number", "left")
    in_t, in_s = F.coalesce(F.col("_in_t"), F.lit(False)), F.coalesce(F.col("_in_s"), F.lit(False))
    matched = in_t & in_s
    deleted = matched & F.coalesce(F.col("_status") == delete_status, F.lit(False))
    take_source = in_s
    return both.where(~deleted).select(
        "product_part_number",
        F.when(take_source, F.col("_s_cost")).otherwise(F.col("_t_cost")).alias("unit_cost"),
        F.when(take_source, F.col("_s_date")).otherwise(F.col("_t_date")).alias("cost_date"),
    )


def unit_cost_merge(po_lines: DataFrame, products: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Current-cost table from lines before ``cutoff`` merged with the costs from lines at or after it."""
    target = current_costs(po_lines.where(F.col("document_order_dttm") < ts_literal(cutoff)))
    source = current_costs(po_lines.where(F.col("document_order_dttm") >= ts_literal(cutoff)))
    return merge_costs(target, source, products)


# --------------------------------------------------------------------------- jobs


def pack_size_history_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return pack_size_history(read_table(spark, base_dir, "item_location_snapshot"))


def vendor_listing_alignment_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return vendor_listing_alignment(read_table(spark, base_dir, "item_location_vendor"))


def snapshot_diff_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return snapshot_diff(read_table(spark, base_dir, "item_location_snapshot"), dt.date(2025, 6, 30), dt.date(2025, 7, 1))


def unit_cost_merge_job(spark, base_dir: str, cutoff: dt.datetime = dt.datetime(2025, 6, 1)) -> DataFrame:
    """The merged cost table, written as a new table version and read back."""
    from dockwatch.schemas import COST
    from dockwatch.session import new_run_dir
    from dockwatch.sources.ledger_store import write_version
    from dockwatch.sources.tables import Tables
    from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

    t = Tables(spark, base_dir)
    schema = StructType(
        [
            StructField("product_part_number", StringType()),
            StructField("unit_cost", COST),
            StructField("cost_date", TimestampNTZType()),
        ]
    )
    merged = unit_cost_merge(t.po_lines, t.products, cutoff)
    return write_version(merged, new_run_dir(spark, "unit-costs"), schema)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT * FROM item_location_snapshot WHERE snapshot_dt = DATE '2025-06-30'),
n AS (SELECT * FROM item_location_snapshot WHERE snapshot_dt = DATE '2025-07-01'),
j AS (
    SELECT coalesce(o.item, n.item) AS item, coalesce(o.location, n.location) AS location,
        CASE WHEN o.item IS NULL THEN 'added' WHEN n.item IS NULL THEN 'removed'
             WHEN o.supplier IS DISTINCT FROM n.supplier OR o.quantity_per_cs IS DISTINCT FROM n.quantity_per_cs
               OR o.quantity_per_la IS DISTINCT FROM n.quantity_per_la OR o.quantity_per_pa IS DISTINCT FROM n.quantity_per_pa
             THEN 'changed' END AS status,
        o.supplier AS old_supplier, n.supplier AS new_supplier,
        o.quantity_per_cs AS old_quantity_per_cs, n.quantity_per_cs AS new_quantity_per_cs,
        o.quantity_per_la AS old_quantity_per_la, n.quantity_per_la AS new_quantity_per_la,
        o.quantity_per_pa AS old_quantity_per_pa, n.quantity_per_pa AS new_quantity_per_pa
    FROM o FULL OUTER JOIN n ON o.item = n.item AND o.location = n.location
)
SELECT * FROM j WHERE status IS NOT NULL
"""

UNIT_COST_MERGE_SQL = """
WITH costs AS (
    SELECT product_part_number, document_order_dttm, max(unit_cost) AS unit_cost,
        document_order_dttm < TIMESTAMP '2025-06-01 00:00:00' AS before_cutoff
    FROM po_lines WHERE unit_cost IS NOT NULL GROUP BY ALL
),
latest AS (
    SELECT product_part_number, before_cutoff, max(document_order_dttm) AS cost_date FROM costs GROUP BY ALL
),
cur AS (
    SELECT l.product_part_number, c.unit_cost, l.cost_date, l.before_cutoff
    FROM latest l JOIN costs c ON c.product_part_number = l.product_part_number
     AND c.document_order_dttm = l.cost_date AND c.before_cutoff = l.before_cutoff
),
t AS (SELECT * FROM cur WHERE before_cutoff),
s AS (SELECT * FROM cur WHERE NOT before_cutoff)
SELECT coalesce(s.product_part_number, t.product_part_number) AS product_part_number,
    CASE WHEN s.product_part_number IS NOT NULL THEN s.unit_cost ELSE t.unit_cost END AS unit_cost,
    CASE WHEN s.product_part_number IS NOT NULL THEN s.cost_date ELSE t.cost_date END AS cost_date
FROM t FULL OUTER JOIN s ON t.product_part_number = s.product_part_number
LEFT JOIN products p ON p.product_part_number = coalesce(s.product_part_number, t.product_part_number)
WHERE NOT (t.product_part_number IS NOT NULL AND s.product_part_number IS NOT NULL
           AND coalesce(p.product_status = 'DISCONTINUED', false))
"""
