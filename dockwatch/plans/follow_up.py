"""What to do about damage once it is recorded: back up claims, find what nobody was told, change packaging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY, STRICT_JSON, date_literal, is_one_json_value
from dockwatch.operators.episodes import priced_incidents
from dockwatch.schemas import LEDGER_KEY
from dockwatch.sources.tables import Tables

EVIDENCE = "photos array<struct<id: string>>, note string"


def incident_evidence(ledger: DataFrame, tran_log: DataFrame) -> DataFrame:
    """Photos, notes, license plates and employees behind every recorded incident."""
    props = F.when(is_one_json_value(F.col("tran_props")), F.from_json("tran_props", EVIDENCE, STRICT_JSON))
    scans = tran_log.where(F.col("tran_type") == "183").withColumnRenamed("control_number", "po_number").select(
        *LEDGER_KEY, "tran_id", "employee_id", "lpn_ids", props["photos"]["id"].alias("photo_ids"), props["note"].alias("note")
    )
    incidents = ledger.select(*LEDGER_KEY).distinct()

    def listed(values: Column) -> Column:
        return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(values))), F.array().cast("array<string>"))

    return (
        incidents.join(scans, LEDGER_KEY, "left")
        .groupBy(*LEDGER_KEY)
        .agg(
            F.size(F.collect_set("tran_id")).cast(LongType()).alias("transactions"),
            listed(F.flatten(F.collect_set("photo_ids"))).alias("photo_ids"),
            listed(F.collect_set(F.when(F.col("note").rlike(r"(?U)\S"), F.col("note")))).alias("notes"),
            listed(F.flatten(F.collect_set("lpn_ids"))).alias("lpns"),
            listed(F.collect_set("employee_id")).alias("employee_ids"),
        )
    )


def packaging_damage_rate(tran_log: DataFrame, products: DataFrame, product_attributes: DataFrame) -> DataFrame:
    """Share of received units that arrive damaged, per product category and packaging type.

    A transaction counts as it landed first. Units are summed per item before the lookups.
    """
    units = lambda kind: F.coalesce(F.sum(F.when(F.col("row.tran_type") == kind, F.col("row.tran_qty"))), F.lit(0))
    items = (
        tran_log.groupBy("tran_id")
        .agg(F.min_by(F.struct("tran_type", "item_number", "tran_qty"), "load_ts").alias("row"))
        .where(F.col("row.tran_type").isin("151", "183"))
        .groupBy(F.col("row.item_number").alias("item_number"))
        .agg(units("151").alias("received"), units("183").alias("damaged"))
    )
    categories = products.select(F.col("product_part_number").alias("item_number"), F.col("product_category_level3").alias("category"))
    packaging = product_attributes.groupBy(F.col("partnumber").cast("string").alias("item_number")).agg(
        F.max(F.struct("last_modified", "packagingtype"))["packagingtype"].alias("packaging")
    )
    sums = (
        items.join(categories, "item_number", "left")
        .join(packaging, "item_number", "left")
        .groupBy("category", "packaging")
        .agg(F.sum("received").cast(LongType()).alias("received_units"), F.sum("damaged").cast(LongType()).alias("damaged_units"))
    )
    rate = F.when(F.col("received_units") > 0, F.col("damaged_units") / F.col("received_units"))
    return sums.withColumn("damage_rate", rate)


def business_days_until(day: Column) -> Column:
    """How many Mondays to Fridays lie between 1970-01-05 and ``day``, both included."""
    since = F.datediff(day, F.lit(dt.date(1970, 1, 5)))
    return 5 * F.floor(since / 7) + F.least(F.pmod(since, F.lit(7)) + 1, F.lit(5))


def reconcile_backlog_daily(
    po_headers: DataFrame, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 7, 1), limit: int = 5
) -> DataFrame:
    """Orders waiting for reconciliation on each business day, and those waiting for over ``limit`` business days.

    An order waits from the business day after its creation to the one on which it is ready. Each adds one where it
    starts and takes one off where it ends, and the days add these up.
    """
    orders = po_headers.groupBy("document_number").agg(
        business_days_until(F.to_date(F.min("document_created_dttm"))).alias("start"),
        business_days_until(F.to_date(F.min("document_ready_to_reconcile_dttm"))).alias("end"),
    )

    def change(at: Column, waiting: int, overdue: int) -> Column:
        return F.struct(at.alias("at"), F.lit(waiting).alias("waiting"), F.lit(overdue).alias("overdue"))

    start, end, late = F.col("start"), F.col("end"), F.col("start") + limit
    until = lambda since: F.when(end.isNotNull(), F.greatest(since, end))
    changes = orders.select(F.inline(F.array(change(start, 1, 0), change(until(start), -1, 0), change(late, 0, 1), change(until(late), 0, -1))))
    sums = changes.where("at is not null").groupBy("at").agg(F.sum("waiting").alias("waiting"), F.sum("overdue").alias("overdue"))
    days = po_headers.sparkSession.range(1).select(F.explode(F.sequence(date_literal(first), date_literal(last))).alias("business_day"))
    days = days.where(F.weekday("business_day") < 5).withColumn("at", business_days_until(F.col("business_day")) - 1)
    both = sums.join(days, "at", "full_outer")
    so_far = Window.orderBy("at")  # a row for each day
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(LongType())
    counted = both.select("business_day", total("waiting").alias("waiting_orders"), total("overdue").alias("overdue_orders"))
    return counted.where(F.col("business_day").isNotNull())


def unalerted_order_damage(t: Tables, cfg: DetectionConfig) -> DataFrame:
    """Orders whose damage adds up to more than the threshold although none of their incidents does."""
    threshold = F.lit(cfg.threshold).cast(EXACT_MONEY)
    orders = priced_incidents(t, cfg).groupBy(F.col("control_number").alias("po_number")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("item_number").alias("items"),
        F.count_distinct("wh_id").alias("sites"),
        F.min("start_tran_date_time").alias("first_damage"),
        F.max("start_tran_date_time").alias("last_damage"),
        F.sum("units").cast(LongType()).alias("units"),
        F.sum("cost").alias("damage_cost"),
        F.max("cost").alias("_highest"),
    )
    found = orders.where((F.col("damage_cost") > threshold) & (F.col("_highest") <= threshold))
    return found.drop("_highest").withColumn("damage_cost", F.col("damage_cost").cast(DoubleType()))


# --------------------------------------------------------------------------- jobs


def incident_evidence_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return incident_evidence(t.damage_ledger, t.tran_log)


def packaging_damage_rate_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return packaging_damage_rate(t.tran_log, t.products, t.product_attributes)


def reconcile_backlog_daily_job(spark, base_dir: str) -> DataFrame:
    return reconcile_backlog_daily(Tables(spark, base_dir).po_headers)


def unalerted_order_damage_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return unalerted_order_damage(Tables(spark, base_dir), cfg)


# --------------------------------------------------------------------------- the same rules as DuckDB statements

INCIDENT_EVIDENCE_SQL = r"""
WITH k AS (SELECT DISTINCT wh_id, po_number, item_number, start_tran_date_time FROM damage_ledger),
s AS (
    SELECT k.*, t.tran_id, t.employee_id, t.lpn_ids,
        CASE WHEN json_valid(t.tran_props) AND json_type(t.tran_props) = 'OBJECT' THEN t.tran_props END AS props
    FROM k LEFT JOIN tran_log t ON t.tran_type = '183' AND t.wh_id = k.wh_id AND t.control_number = k.po_number
        AND t.item_number = k.item_number AND t.start_tran_date_time = k.start_tran_date_time
), e AS (
    SELECT *, json_extract_string(props, '$.photos[*].id') AS photos, json_extract_string(props, '$.note') AS note FROM s
)
SELECT wh_id, po_number, item_number, start_tran_date_time, count(DISTINCT tran_id) AS transactions,
    coalesce(list_sort(list_distinct(flatten(list(photos) FILTER (photos IS NOT NULL)))), []) AS photo_ids,
    coalesce(list_sort(list_distinct(list(note) FILTER (regexp_matches(note, '\S')))), []) AS notes,
    coalesce(list_sort(list_distinct(flatten(list(lpn_ids) FILTER (lpn_ids IS NOT NULL)))), []) AS lpns,
    coalesce(list_sort(list_distinct(list(employee_id) FILTER (employee_id IS NOT NULL))), []) AS employee_ids
FROM e GROUP BY ALL
"""

PACKAGING_DAMAGE_RATE_SQL = """
WITH f AS (
    SELECT DISTINCT ON (tran_id) tran_id, tran_type, item_number, tran_qty FROM tran_log ORDER BY tran_id, load_ts
), a AS (
    SELECT DISTINCT ON (partnumber) partnumber, packagingtype FROM product_attributes
    ORDER BY partnumber, last_modified DESC, packagingtype DESC NULLS LAST
), s AS (
    SELECT product_category_level3 AS category, packagingtype AS packaging,
        CAST(coalesce(sum(tran_qty) FILTER (tran_type = '151'), 0) AS BIGINT) AS received_units,
        CAST(coalesce(sum(tran_qty) FILTER (tran_type = '183'), 0) AS BIGINT) AS damaged_units
    FROM f LEFT JOIN products ON product_part_number = item_number LEFT JOIN a ON CAST(partnumber AS VARCHAR) = item_number
    WHERE tran_type IN ('151', '183') GROUP BY ALL
)
SELECT *, CASE WHEN received_units > 0 THEN damaged_units / received_units END AS damage_rate FROM s
"""

RECONCILE_BACKLOG_DAILY_SQL = """
WITH o AS (
    SELECT min(document_created_dttm) AS created, min(document_ready_to_reconcile_dttm) AS ready FROM po_headers GROUP BY document_number
), d AS (
    SELECT CAST(d AS DATE) AS business_day, lag(d, 5) OVER (ORDER BY d) AS due
    FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) g(d) WHERE isodow(d) < 6
)
SELECT business_day, count(created) AS waiting_orders, count(created) FILTER (created < due) AS overdue_orders
FROM d LEFT JOIN o ON created < business_day AND (ready IS NULL OR ready >= business_day)
WHERE business_day >= DATE '2024-01-01' GROUP BY business_day
"""

UNALERTED_ORDER_DAMAGE_SQL = """
WITH c AS (
    SELECT DISTINCT ON (product_part_number) product_part_number, unit_cost FROM po_lines
    ORDER BY product_part_number, document_order_dttm DESC, unit_cost DESC NULLS LAST
), i AS (
    SELECT control_number AS po_number, wh_id, item_number, start_tran_date_time AS scanned, sum(tran_qty) AS units, sum(tran_qty * unit_cost) AS cost
    FROM tran_log LEFT JOIN c ON product_part_number = item_number
    WHERE tran_type = '183' AND control_number LIKE '%RS%' AND wh_id IN (SELECT wh_id FROM warehouses WHERE type = 'FC')
        AND routing_code IN (SELECT reason_id FROM reasons WHERE type = 'RECEIPT DAMAGED')
        AND control_number IN (SELECT document_number FROM po_headers WHERE document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01')
    GROUP BY ALL
)
SELECT po_number, count(*) AS incidents, count(DISTINCT item_number) AS items, count(DISTINCT wh_id) AS sites, min(scanned) AS first_damage,
    max(scanned) AS last_damage, CAST(sum(units) AS BIGINT) AS units, CAST(sum(cost) AS DOUBLE) AS damage_cost
FROM i GROUP BY po_number HAVING sum(cost) > 1000 AND max(cost) <= 1000
"""
