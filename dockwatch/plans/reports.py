"""Whole-history damage reports per vendor, site and fiscal period: costs, incidents, damage rates and reason mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from dockwatch.config import DEDUP, DetectionConfig
from dockwatch.operators.damage import damaged_receipts, header_match_counts, highest_latest_cost, incident_candidates, of_counted_orders, reason_match_counts, sites_of_type, with_fiscal_period
from dockwatch.functions.scalars import EXACT_MONEY, seconds_between
from dockwatch.operators.stats import period_damage_quantiles, site_day_sketches
from dockwatch.session import new_run_dir
from dockwatch.sources import fs
from dockwatch.sources.tables import Tables


def vendor_damage_scorecard(t: Tables, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per vendor and fiscal period: damaged rows, units, priced cost and distinct items.

    Rows are summed per order, item and day before the vendor join, so the
    join carries one row per group rather than one per transaction.
    """
    rows = of_counted_orders(damaged_receipts(t.tran_log, cfg), t, cfg)
    cost = highest_latest_cost(t.po_lines).select(F.col("product_part_number").alias("item_number"), "unit_cost")
    per_group = (
        rows.groupBy("control_number", "item_number", F.to_date("start_tran_date_time").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("tran_qty").alias("_qty"))
        .join(cost, "item_number", "left")
        .withColumn("_cost", (F.col("_qty") * F.col("unit_cost")).cast(EXACT_MONEY))
    )
    vendors = t.po_headers.select(F.col("document_number").alias("control_number"), "vendor_key").distinct()
    cal = t.fiscal_calendar.select(
        F.col("common_date_dttm").alias("_day"),
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
    )
    return (
        per_group.join(vendors, "control_number")
        .join(cal, "_day", "left")
        .groupBy("vendor_key", "fiscal_year", "fiscal_period")
        .agg(
            F.sum("_rows").cast(LongType()).alias("damage_rows"),
            F.sum("_qty").cast(LongType()).alias("units"),
            F.sum("_cost").cast(DoubleType()).alias("damage_cost"),
            F.count_distinct("item_number").cast(LongType()).alias("distinct_items"),
        )
    )


def alert_exclusions(t: Tables, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per site, what became of its damage transactions: the first test that each one failed, or ``alert``.

    Transactions with the same outcome up to the size test are summed before
    the lookups join, and again per incident for the size test itself.
    """

    def known(keys: DataFrame, name: str) -> DataFrame:
        return keys.distinct().withColumn(name, F.lit(True))

    late = seconds_between(F.col("load_ts"), F.col("start_tran_date_time")) > int(cfg.lookback.total_seconds())
    incident = ["wh_id", "control_number", "item_number", "start_tran_date_time"]
    orders = header_match_counts(t.po_headers, cfg.reconcile_floor).select(F.col("po_number").alias("control_number"))
    costs = highest_latest_cost(t.po_lines).select(F.col("product_part_number").alias("item_number"), "unit_cost")
    tested = (
        t.tran_log.where(F.col("tran_type") == cfg.tran_type)
        .groupBy(*incident, "routing_code", late.alias("late"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("tran_qty").alias("qty"))
        .join(known(sites_of_type(t.warehouses, cfg.site_type), "site"), "wh_id", "left")
        .join(known(reason_match_counts(t.reasons, cfg.reason_type).select("routing_code"), "reason"), "routing_code", "left")
        .join(known(orders, "order"), "control_number", "left")
        .join(costs, "item_number", "left")
    )
    failed = (
        F.when(~F.coalesce(F.col("control_number").contains(cfg.order_marker), F.lit(False)), "order_type")
        .when(F.col("site").isNull(), "site")
        .when(F.col("reason").isNull(), "reason")
        .when(F.col("order").isNull(), "order")
        .when(F.col("unit_cost").isNull(), "no_cost")
        .when(F.col("late"), "late")
    )
    incidents = tested.groupBy(*incident, failed.alias("failed")).agg(
        F.sum("n").alias("n"), F.sum("qty").alias("qty"), F.sum((F.col("qty") * F.col("unit_cost")).cast(EXACT_MONEY)).alias("cost")
    )
    large = F.col("cost") > F.lit(cfg.threshold).cast(EXACT_MONEY)
    outcome = F.coalesce("failed", F.when(large, "alert").otherwise("small"))
    return incidents.groupBy("wh_id", outcome.alias("outcome")).agg(
        F.sum("n").alias("damage_rows"), F.sum("qty").alias("units"), F.sum("cost").cast(DoubleType()).alias("damage_cost")
    )


def alert_exclusions_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return alert_exclusions(Tables(spark, base_dir), cfg)


def fiscal_period_site_report(t: Tables, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per site and fiscal period over the whole history: candidates, incidents, their cost, units."""
    candidates = with_fiscal_period(incident_candidates(t, cfg.with_(mode=DEDUP)), t.fiscal_calendar)
    over = F.col("total_damage_cost") > F.lit(cfg.threshold).cast(EXACT_MONEY)
    return candidates.groupBy(
        "wh_id",
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
    ).agg(
        F.count(F.lit(1)).cast(LongType()).alias("candidates"),
        F.count(F.when(over, F.lit(1))).cast(LongType()).alias("incidents"),
        F.coalesce(F.sum(F.when(over, F.col("total_damage_cost"))), F.lit(0)).cast(DoubleType()).alias("incident_cost"),
        F.sum("total_units").cast(LongType()).alias("units"),
    )


RECEIPT_TYPE = "151"


def site_damage_rate(tran_log: DataFrame, fiscal_calendar: DataFrame, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per site and fiscal period: received units, units damaged on receipt, and their ratio.

    One pass over the fact with conditional sums; the calendar join happens
    on the per-site, per-day totals.
    """
    rows = tran_log.where(F.col("tran_type").isin(RECEIPT_TYPE, cfg.tran_type))
    daily = rows.groupBy("wh_id", F.to_date("start_tran_date_time").alias("_day")).agg(
        F.sum(F.when(F.col("tran_type") == RECEIPT_TYPE, F.col("tran_qty"))).alias("_received"),
        F.sum(F.when(F.col("tran_type") == cfg.tran_type, F.col("tran_qty"))).alias("_damaged"),
    )
    cal = fiscal_calendar.select(
        F.col("common_date_dttm").alias("_day"),
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
    )
    per_period = daily.join(cal, "_day", "left").groupBy("wh_id", "fiscal_year", "fiscal_period").agg(
        F.coalesce(F.sum("_received"), F.lit(0)).cast(LongType()).alias("received_units"),
        F.coalesce(F.sum("_damaged"), F.lit(0)).cast(LongType()).alias("damaged_units"),
    )
    return per_period.withColumn(
        "damage_rate",
        F.when(F.col("received_units") > 0, F.col("damaged_units") / F.col("received_units")).cast(DoubleType()),
    )


def damage_reason_mix(t: Tables, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per FC site and damage reason: damaged units and their share of the site's damaged units.

    The share uses a per-site total computed by aggregation and joined back,
    not a window over the site, so a busy site is not gathered in one task.
    """
    reasons = t.reasons.where(F.col("type") == cfg.reason_type).select(
        F.col("reason_id").alias("routing_code"), "description"
    )
    rows = (
        t.tran_log.where(F.col("tran_type") == cfg.tran_type)
        .join(sites_of_type(t.warehouses, cfg.site_type), "wh_id", "left_semi")
        .join(reasons, "routing_code")
    )
    per_reason = rows.groupBy("wh_id", "routing_code", "description").agg(
        F.coalesce(F.sum("tran_qty"), F.lit(0)).cast(LongType()).alias("units")
    )
    per_site = per_reason.groupBy("wh_id").agg(F.sum("units").alias("_site_units"))
    return per_reason.join(per_site, "wh_id").select(
        "wh_id",
        "routing_code",
        "description",
        "units",
        F.when(F.col("_site_units") != 0, F.col("units") / F.col("_site_units")).cast(DoubleType()).alias("share"),
    )


def vendor_daily_incidents(t: Tables, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per vendor and event day over the whole history: incidents above the threshold and their cost.

    Incidents are those of the detection rule without the look-back; an
    order's vendors are the distinct vendor keys of its headers, so an order
    with two vendors counts for both.
    """
    candidates = incident_candidates(t, cfg)
    over = candidates.where(F.col("total_damage_cost") > F.lit(cfg.threshold).cast(EXACT_MONEY))
    vendors = t.po_headers.select(F.col("document_number").alias("po_number"), "vendor_key").distinct()
    return (
        over.join(vendors, "po_number")
        .groupBy("vendor_key", F.to_date("start_tran_date_time").alias("day"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("incidents"),
            F.sum("total_damage_cost").cast(DoubleType()).alias("incident_cost"),
            F.sum("total_units").cast(LongType()).alias("units"),
        )
    )


def vendor_daily_incidents_job(spark, base_dir: str) -> DataFrame:
    return vendor_daily_incidents(Tables(spark, base_dir))


def site_damage_rate_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return site_damage_rate(t.tran_log, t.fiscal_calendar)


def damage_reason_mix_job(spark, base_dir: str) -> DataFrame:
    return damage_reason_mix(Tables(spark, base_dir))


def vendor_damage_scorecard_job(spark, base_dir: str) -> DataFrame:
    return vendor_damage_scorecard(Tables(spark, base_dir))


def fiscal_period_site_report_job(spark, base_dir: str) -> DataFrame:
    return fiscal_period_site_report(Tables(spark, base_dir))


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

_DEDUP_ROWS_SQL = """
latest_time AS (
    SELECT product_part_number, max(document_order_dttm) AS max_date FROM po_lines GROUP BY product_part_number
),
top_cost AS (
    SELECT l.product_part_number, max(l.unit_cost) AS unit_cost
    FROM po_lines l JOIN latest_time m
      ON m.product_part_number = l.product_part_number AND m.max_date = l.document_order_dttm
    GROUP BY l.product_part_number
),
kept AS (
    SELECT t.*, tc.unit_cost FROM tran_log t LEFT JOIN top_cost tc ON tc.product_part_number = t.item_number
    WHERE t.tran_type = '183' AND t.control_number LIKE '%RS%'
      AND EXISTS (SELECT 1 FROM warehouses w WHERE w.wh_id = t.wh_id AND w.type = 'FC')
      AND EXISTS (SELECT 1 FROM reasons r WHERE r.reason_id = t.routing_code AND r.type = 'RECEIPT DAMAGED')
      AND EXISTS (SELECT 1 FROM po_headers h WHERE h.document_number = t.control_number
                  AND h.document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01 00:00:00')
)
"""

VENDOR_DAMAGE_SCORECARD_SQL = (
    "WITH "
    + _DEDUP_ROWS_SQL
    + """,
v AS (SELECT DISTINCT document_number, vendor_key FROM po_headers)
SELECT v.vendor_key, c.financial_calendar_reporting_year AS fiscal_year,
    c.financial_calendar_reporting_period AS fiscal_period,
    CAST(count(*) AS BIGINT) AS damage_rows, CAST(sum(k.tran_qty) AS BIGINT) AS units,
    CAST(sum(k.tran_qty * k.unit_cost) AS DOUBLE) AS damage_cost,
    CAST(count(DISTINCT k.item_number) AS BIGINT) AS distinct_items
FROM kept k JOIN v ON v.document_number = k.control_number
LEFT JOIN fiscal_calendar c ON c.common_date_dttm = CAST(k.start_tran_date_time AS DATE)
GROUP BY ALL
"""
)

FISCAL_PERIOD_SITE_REPORT_SQL = (
    "WITH "
    + _DEDUP_ROWS_SQL
    + """,
cand AS (
    SELECT wh_id, control_number, item_number, start_tran_date, start_tran_date_time,
        sum(tran_qty) AS total_units, sum(tran_qty * unit_cost) AS total_damage_cost
    FROM kept GROUP BY ALL
)
SELECT wh_id, c.financial_calendar_reporting_year AS fiscal_year, c.financial_calendar_reporting_period AS fiscal_period,
    CAST(count(*) AS BIGINT) AS candidates,
    CAST(count(*) FILTER (WHERE total_damage_cost > 1000) AS BIGINT) AS incidents,
    CAST(coalesce(sum(total_damage_cost) FILTER (WHERE total_damage_cost > 1000), 0) AS DOUBLE) AS incident_cost,
    CAST(sum(total_units) AS BIGINT) AS units
FROM cand LEFT JOIN fiscal_calendar c ON c.common_date_dttm = CAST(cand.start_tran_date_time AS DATE)
GROUP BY ALL
"""
)

SITE_DAMAGE_RATE_SQL = """
WITH r AS (
    SELECT t.wh_id, c.financial_calendar_reporting_year AS fiscal_year,
        c.financial_calendar_reporting_period AS fiscal_period,
        CAST(coalesce(sum(t.tran_qty) FILTER (WHERE t.tran_type = '151'), 0) AS BIGINT) AS received_units,
        CAST(coalesce(sum(t.tran_qty) FILTER (WHERE t.tran_type = '183'), 0) AS BIGINT) AS damaged_units
    FROM tran_log t LEFT JOIN fiscal_calendar c ON c.common_date_dttm = CAST(t.start_tran_date_time AS DATE)
    WHERE t.tran_type IN ('151', '183')
    GROUP BY ALL
)
SELECT *, CASE WHEN received_units > 0 THEN damaged_units / received_units END AS damage_rate FROM r
"""

DAMAGE_REASON_MIX_SQL = """
WITH u AS (
    SELECT t.wh_id, t.routing_code, r.description, CAST(coalesce(sum(t.tran_qty), 0) AS BIGINT) AS units
    FROM tran_log t JOIN reasons r ON r.reason_id = t.routing_code AND r.type = 'RECEIPT DAMAGED'
    WHERE t.tran_type = '183' AND t.wh_id IN (SELECT wh_id FROM warehouses WHERE type = 'FC')
    GROUP BY ALL
)
SELECT wh_id, routing_code, description, units,
    CASE WHEN sum(units) OVER (PARTITION BY wh_id) <> 0 THEN units / sum(units) OVER (PARTITION BY wh_id) END AS share
FROM u
"""

ALERT_EXCLUSIONS_SQL = """
WITH cost AS (
    SELECT product_part_number, max(unit_cost) AS unit_cost
    FROM (SELECT * FROM po_lines QUALIFY rank() OVER (PARTITION BY product_part_number ORDER BY document_order_dttm DESC) = 1)
    GROUP BY ALL
), d AS (
    SELECT t.*, tran_qty * unit_cost AS amount, CASE
        WHEN control_number IS NULL OR control_number NOT LIKE '%RS%' THEN 'order_type'
        WHEN NOT EXISTS (FROM warehouses w WHERE w.wh_id = t.wh_id AND type = 'FC') THEN 'site'
        WHEN NOT EXISTS (FROM reasons WHERE reason_id = routing_code AND type = 'RECEIPT DAMAGED') THEN 'reason'
        WHEN NOT EXISTS (FROM po_headers WHERE document_number = control_number
            AND document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01') THEN 'order'
        WHEN unit_cost IS NULL THEN 'no_cost'
        WHEN load_ts > start_tran_date_time + INTERVAL 24 HOUR THEN 'late' END AS failed
    FROM tran_log t LEFT JOIN cost ON product_part_number = item_number WHERE tran_type = '183'
), s AS (
    SELECT *, sum(amount) OVER (PARTITION BY failed, wh_id, control_number, item_number, start_tran_date_time) AS total FROM d
)
SELECT wh_id, coalesce(failed, CASE WHEN total > 1000 THEN 'alert' ELSE 'small' END) AS outcome, count(*) AS damage_rows,
    sum(tran_qty)::BIGINT AS units, sum(amount)::DOUBLE AS damage_cost
FROM s GROUP BY ALL
"""


def period_damage_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles per site and fiscal period from stored sketches, with those of the newest day added last."""
    t = Tables(spark, base_dir)
    folder = new_run_dir(spark, "damage-sketches")
    newest = t.tran_log.agg(F.date_trunc("day", F.max("load_ts"))).first()[0]
    newest_day = F.col("load_ts") >= F.lit(newest).cast("timestamp_ntz")
    for name, landed in (("before", ~newest_day), ("newest", newest_day)):
        fs.write_once(site_day_sketches(t.tran_log.where(landed)), f"{folder}/landed={name}")
    return period_damage_quantiles(spark.read.parquet(folder), t.fiscal_calendar)
