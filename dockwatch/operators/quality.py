"""Data-quality and diagnosis reports on the raw extracts.

They explain why the detection counts what it counts: dirty keys, repeated
deliveries, late arrivals, tied costs, profile fan-out and unpriceable items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from dockwatch.functions.scalars import seconds_between
from dockwatch.schemas import TRAN_LOG_COLUMNS

WHITE_SPACE = " \t\n\x0b\f\r"
KNOWN_ORDER_PREFIXES = ["RS", "TR", "CR"]


def _damage_rows(tran_log: DataFrame) -> DataFrame:
    return tran_log.where(F.col("tran_type") == "183")


def tran_row_checks(tran_log: DataFrame) -> DataFrame:
    """Per-transaction quality flags and a bit mask combining them."""
    qty_missing = F.col("tran_qty").isNull()
    qty_nonpositive = F.coalesce(F.col("tran_qty") <= 0, F.lit(False))
    site_unclean = F.col("wh_id") != F.upper(F.btrim("wh_id", F.lit(WHITE_SPACE)))
    prefix = F.substring(F.col("control_number"), 1, 2)
    order_prefix_known = F.when(F.col("control_number").isNotNull(), prefix.isin(KNOWN_ORDER_PREFIXES))
    date_mismatch = F.col("start_tran_date").isNull() | (
        F.col("start_tran_date") != F.to_date(F.col("start_tran_date_time"))
    )
    flags = tran_log.select(
        "tran_id",
        "load_ts",
        qty_missing.alias("qty_missing"),
        qty_nonpositive.alias("qty_nonpositive"),
        site_unclean.alias("site_unclean"),
        order_prefix_known.alias("order_prefix_known"),
        date_mismatch.alias("date_mismatch"),
    )
    mask = (
        F.col("qty_missing").cast(IntegerType())
        + 2 * F.col("qty_nonpositive").cast(IntegerType())
        + 4 * F.col("site_unclean").cast(IntegerType())
        + 8 * F.col("date_mismatch").cast(IntegerType())
    )
    return flags.withColumn("check_mask", mask.cast(IntegerType()))


def parse_long_strict(text: F.Column) -> F.Column:
    """Text as a 64-bit integer: an optional sign and ASCII digits only, null otherwise or on overflow."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(LongType()))


def attribute_key_cast_check(products: DataFrame, product_attributes: DataFrame) -> DataFrame:
    """Per product: its part number as an integer and attribute matches by integer and by text."""
    by_number = product_attributes.groupBy(F.col("partnumber").alias("part_as_long")).agg(
        F.count(F.lit(1)).alias("attribute_rows")
    )
    by_text = product_attributes.groupBy(F.col("partnumber").cast("string").alias("product_part_number")).agg(
        F.count(F.lit(1)).alias("text_match_rows")
    )
    parts = products.select("product_part_number", parse_long_strict(F.col("product_part_number")).alias("part_as_long"))
    return (
        parts.join(by_number, "part_as_long", "left")
        .join(by_text, "product_part_number", "left")
        .select(
            "product_part_number",
            "part_as_long",
            F.coalesce(F.col("attribute_rows"), F.lit(0)).cast(LongType()).alias("attribute_rows"),
            F.coalesce(F.col("text_match_rows"), F.lit(0)).cast(LongType()).alias("text_match_rows"),
        )
    )


def duplicate_tran_rows(tran_log: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, exact copies and landing times.

    The ids with several rows are found first from the id column alone; only
    their rows (a small share) are then grouped on all thirteen columns
    (lists and nulls compare as values) and regrouped per id.
    """
    repeated = tran_log.groupBy("tran_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("tran_id")
    candidates = tran_log.join(repeated, "tran_id", "left_semi")
    distinct_rows = candidates.groupBy(*TRAN_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("tran_id")
        .agg(
            F.sum("_copies").cast(LongType()).alias("rows"),
            F.count(F.lit(1)).cast(LongType()).alias("distinct_rows"),
            F.min("load_ts").alias("first_load"),
            F.max("load_ts").alias("last_load"),
        )
        .where(F.col("rows") > 1)
    )


def late_damage_rows(tran_log: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Damage rows that landed more than ``lateness`` after they happened."""
    late = seconds_between(F.col("load_ts"), F.col("start_tran_date_time"))
    return (
        _damage_rows(tran_log)
        .where(late > F.lit(int(lateness.total_seconds())))
        .select(
            "tran_id", "load_ts", "wh_id", "item_number", "start_tran_date_time", late.cast(LongType()).alias("late_seconds")
        )
    )


def latest_cost_ties(po_lines: DataFrame) -> DataFrame:
    """Items whose latest order time carries more than one cost (a null counts as one more)."""
    per_time = po_lines.groupBy("product_part_number", "document_order_dttm").agg(
        F.collect_set("unit_cost").alias("costs"),
        F.bool_or(F.col("unit_cost").isNull()).alias("has_null"),
    )
    latest = per_time.groupBy("product_part_number").agg(
        F.max_by(F.struct("costs", "has_null"), "document_order_dttm").alias("at"),
        F.max("document_order_dttm").alias("max_date"),
    )
    n = F.size(F.col("at.costs"))
    return latest.where(n + F.col("at.has_null").cast(IntegerType()) > 1).select(
        "product_part_number",
        "max_date",
        n.cast(LongType()).alias("distinct_costs"),
        F.col("at.has_null").alias("has_null_cost"),
        F.array_min(F.col("at.costs")).alias("min_cost"),
        F.array_max(F.col("at.costs")).alias("max_cost"),
    )


def profile_fanout_report(profile_counts: DataFrame, tran_log: DataFrame) -> DataFrame:
    """Site and item pairs with several profile rows, and how many damage rows they multiply.

    ``profile_counts`` has one row per (wh_id, item_number) with ``n_profile``.
    """
    multi = profile_counts.select("wh_id", "item_number", F.col("n_profile").alias("profile_rows")).where(
        F.col("profile_rows") > 1
    )
    damage = _damage_rows(tran_log).groupBy("wh_id", "item_number").agg(F.count(F.lit(1)).alias("damage_rows"))
    return multi.join(damage, ["wh_id", "item_number"], "left").select(
        "wh_id",
        "item_number",
        F.col("profile_rows").cast(LongType()),
        F.coalesce(F.col("damage_rows"), F.lit(0)).cast(LongType()).alias("damage_rows"),
    )


def damaged_items_without_cost(tran_log: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Damaged items that no purchase line with a cost can ever price."""
    priced = po_lines.where(F.col("unit_cost").isNotNull()).select(F.col("product_part_number").alias("item_number"))
    return _damage_rows(tran_log).select("item_number").distinct().join(priced, "item_number", "left_anti")


def items_damaged_fc_and_dc(tran_log: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Items damaged on receipt at some fulfilment centre and at some distribution centre (a set intersection)."""
    sites = warehouses.groupBy("wh_id").agg(*(F.bool_or(F.col("type") == kind).alias(kind) for kind in ("FC", "DC")))
    damaged = _damage_rows(tran_log).select("wh_id", "item_number").join(sites, "wh_id")
    at = damaged.groupBy("item_number").agg(F.bool_or("FC").alias("FC"), F.bool_or("DC").alias("DC"))
    return at.where("FC and DC").select("item_number")


# --------------------------------------------------------------------------- jobs


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def tran_row_checks_job(spark, base_dir: str) -> DataFrame:
    return tran_row_checks(_tables(spark, base_dir).tran_log)


def attribute_key_cast_check_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return attribute_key_cast_check(t.products, t.product_attributes)


def duplicate_tran_rows_job(spark, base_dir: str) -> DataFrame:
    return duplicate_tran_rows(_tables(spark, base_dir).tran_log)


def late_damage_rows_job(spark, base_dir: str) -> DataFrame:
    return late_damage_rows(_tables(spark, base_dir).tran_log)


def latest_cost_ties_job(spark, base_dir: str) -> DataFrame:
    return latest_cost_ties(_tables(spark, base_dir).po_lines)


def profile_fanout_report_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.config import DetectionConfig
    from dockwatch.operators.damage import profile_row_counts

    t = _tables(spark, base_dir)
    return profile_fanout_report(profile_row_counts(t, DetectionConfig()), t.tran_log)


def damaged_items_without_cost_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return damaged_items_without_cost(t.tran_log, t.po_lines)


def items_damaged_fc_and_dc_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return items_damaged_fc_and_dc(t.tran_log, t.warehouses)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

TRAN_ROW_CHECKS_SQL = """
WITH f AS (
    SELECT tran_id, load_ts,
        tran_qty IS NULL AS qty_missing,
        coalesce(tran_qty <= 0, false) AS qty_nonpositive,
        wh_id <> upper(trim(wh_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS site_unclean,
        CASE WHEN control_number IS NOT NULL THEN substr(control_number, 1, 2) IN ('RS', 'TR', 'CR') END AS order_prefix_known,
        start_tran_date IS NULL OR start_tran_date <> CAST(start_tran_date_time AS DATE) AS date_mismatch
    FROM tran_log
)
SELECT *, CAST(qty_missing AS INTEGER) + 2 * CAST(qty_nonpositive AS INTEGER)
    + 4 * CAST(site_unclean AS INTEGER) + 8 * CAST(date_mismatch AS INTEGER) AS check_mask
FROM f
"""

ATTRIBUTE_KEY_CAST_CHECK_SQL = """
WITH p AS (
    SELECT product_part_number,
        CASE WHEN regexp_full_match(product_part_number, '[+-]?[0-9]+') THEN TRY_CAST(product_part_number AS BIGINT) END AS part_as_long
    FROM products
)
SELECT p.product_part_number, p.part_as_long,
    CAST((SELECT count(*) FROM product_attributes a WHERE a.partnumber = p.part_as_long) AS BIGINT) AS attribute_rows,
    CAST((SELECT count(*) FROM product_attributes a WHERE CAST(a.partnumber AS VARCHAR) = p.product_part_number) AS BIGINT) AS text_match_rows
FROM p
"""

DUPLICATE_TRAN_ROWS_SQL = """
WITH d AS (SELECT tran_id, load_ts, count(*) AS copies FROM tran_log GROUP BY ALL),
x AS (SELECT * FROM (SELECT DISTINCT * FROM tran_log))
SELECT tran_id, CAST(count(*) AS BIGINT) AS rows,
    CAST((SELECT count(*) FROM x WHERE x.tran_id = t.tran_id) AS BIGINT) AS distinct_rows,
    min(load_ts) AS first_load, max(load_ts) AS last_load
FROM tran_log t GROUP BY tran_id HAVING count(*) > 1
"""

LATE_DAMAGE_ROWS_SQL = """
SELECT tran_id, load_ts, wh_id, item_number, start_tran_date_time,
    CAST(epoch(load_ts) - epoch(start_tran_date_time) AS BIGINT) AS late_seconds
FROM tran_log
WHERE tran_type = '183' AND epoch(load_ts) - epoch(start_tran_date_time) > 86400
"""

LATEST_COST_TIES_SQL = """
WITH m AS (SELECT product_part_number, max(document_order_dttm) AS max_date FROM po_lines GROUP BY ALL),
at_latest AS (
    SELECT l.product_part_number, m.max_date, l.unit_cost
    FROM po_lines l JOIN m ON m.product_part_number = l.product_part_number AND m.max_date = l.document_order_dttm
)
SELECT product_part_number, max_date, CAST(count(DISTINCT unit_cost) AS BIGINT) AS distinct_costs,
    bool_or(unit_cost IS NULL) AS has_null_cost, min(unit_cost) AS min_cost, max(unit_cost) AS max_cost
FROM at_latest GROUP BY product_part_number, max_date
HAVING count(DISTINCT unit_cost) + CAST(bool_or(unit_cost IS NULL) AS INTEGER) > 1
"""

DAMAGED_ITEMS_WITHOUT_COST_SQL = """
SELECT DISTINCT item_number FROM tran_log t
WHERE tran_type = '183'
  AND NOT EXISTS (SELECT 1 FROM po_lines l WHERE l.product_part_number = t.item_number AND l.unit_cost IS NOT NULL)
"""

ITEMS_DAMAGED_FC_AND_DC_SQL = """
SELECT DISTINCT t.item_number FROM tran_log t JOIN warehouses w ON w.wh_id = t.wh_id AND w.type = 'FC'
WHERE t.tran_type = '183'
INTERSECT
SELECT DISTINCT t.item_number FROM tran_log t JOIN warehouses w ON w.wh_id = t.wh_id AND w.type = 'DC'
WHERE t.tran_type = '183'
"""
