"""Purchasing reports: orders against receipts, damage claims and rebate deals against damage.

The transaction table is reduced to totals per order and item before it meets
any other table. A transaction that was delivered again counts once where the
report says so (``first_deliveries``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY, ts_literal
from dockwatch.operators.damage import active_deals, damaged_receipts, highest_latest_cost, of_counted_orders
from dockwatch.sources.tables import Tables

RECEIVED, DAMAGED = "151", "183"

# Money of one deal, narrow enough that its product with a rate stays exact.
DEAL_MONEY, RATE, DEAL_PRODUCT = "decimal(24,5)", "decimal(13,5)", "decimal(34,10)"


def first_deliveries(tran_log: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each transaction as it landed first.

    The earliest copy decides what kind of transaction it is, so filters on
    type or order belong after this step.
    """
    first = tran_log.groupBy("tran_id").agg(F.min_by(F.struct(*columns), "load_ts").alias("first"))
    return first.select("tran_id", "first.*")


def order_receipt_match(po_lines: DataFrame, tran_log: DataFrame) -> DataFrame:
    """Ordered, received and damaged units per order and item, and how the receipt compares with the order.

    Lines and transactions are stacked and summed together, so one grouping
    finds the pairs that only one of the tables has.
    """
    ordered = po_lines.distinct().select(
        F.col("document_number").alias("po_number"),
        F.col("product_part_number").alias("item_number"),
        F.lit("ordered").alias("kind"),
        F.col("ordered_qty").alias("units"),
    )
    moved = (
        first_deliveries(tran_log, ["control_number", "item_number", "tran_type", "tran_qty"])
        .where(F.col("tran_type").isin(RECEIVED, DAMAGED) & F.col("control_number").isNotNull())
        .select(F.col("control_number").alias("po_number"), "item_number", F.col("tran_type").alias("kind"), F.col("tran_qty").alias("units"))
    )

    def units(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("units"))), F.lit(0))

    totals = ordered.unionByName(moved).groupBy("po_number", "item_number").agg(
        units("ordered").alias("ordered_units"),
        units(RECEIVED).alias("received_units"),
        units(DAMAGED).alias("damaged_units"),
        F.bool_or(F.col("kind") == "ordered").alias("has_order"),
        F.bool_or(F.col("kind") == RECEIVED).alias("has_receipt"),
    )
    status = (
        F.when(~F.col("has_order"), "not_ordered")
        .when(~F.col("has_receipt"), "not_received")
        .when(F.col("received_units") < F.col("ordered_units"), "short")
        .when(F.col("received_units") > F.col("ordered_units"), "over")
        .otherwise("full")
    )
    return totals.select("po_number", "item_number", "ordered_units", "received_units", "damaged_units", status.alias("status"))


def vendor_damage_claims(t: Tables, cfg: DetectionConfig) -> DataFrame:
    """What to claim from each vendor per order and item, at the highest price on the order itself.

    Rows without a price or a quantity stay, with an empty claim, to be priced by hand.
    """
    columns = ["wh_id", "control_number", "item_number", "tran_type", "routing_code", "tran_qty"]
    damaged = (
        of_counted_orders(damaged_receipts(first_deliveries(t.tran_log, columns), cfg), t, cfg)
        .groupBy(F.col("control_number").alias("po_number"), "item_number")
        .agg(F.sum("tran_qty").alias("damaged_units"))
    )
    prices = t.po_lines.groupBy(
        F.col("document_number").alias("po_number"), F.col("product_part_number").alias("item_number")
    ).agg(F.max("unit_cost").alias("unit_cost"))
    vendors = t.po_headers.select(F.col("document_number").alias("po_number"), "vendor_key").distinct()
    names = t.vendor_master.select("vendor_key", "vendor_name")
    claims = damaged.join(vendors, "po_number").join(prices, ["po_number", "item_number"], "left").join(names, "vendor_key", "left")
    amount = (F.col("damaged_units") * F.col("unit_cost")).cast(EXACT_MONEY).cast(DoubleType())
    return claims.select(
        "vendor_key", "vendor_name", "po_number", "item_number", "damaged_units", "unit_cost", amount.alias("claim_amount")
    )


def rebate_damage_balance(t: Tables, cfg: DetectionConfig) -> DataFrame:
    """Each rebate deal in force: the rebate earned since it began, less the damage on the same site's orders.

    Orders and damage are first summed per supplier site and day; a deal then
    adds up the days since its start, so overlapping deals don't read the
    orders again.
    """
    deals = active_deals(t.deals, cfg.as_of).select(
        "deal_id", "supplier_site_number", "dh_deal_start_date", F.col("rebate_rate").cast(RATE).alias("rate")
    ).distinct()
    sites = deals.select("supplier_site_number").distinct()
    vendors = t.vendor_master.join(sites, "supplier_site_number", "left_semi").select("vendor_key", "supplier_site_number")
    orders = (
        t.po_headers.join(vendors, "vendor_key").select(F.col("document_number").alias("po_number"), "supplier_site_number").distinct()
    )
    until = ts_literal(cfg.as_of)
    ordered = (
        t.po_lines.where(F.col("document_order_dttm") < until)
        .groupBy(F.col("document_number").alias("po_number"), F.to_date("document_order_dttm").alias("day"))
        .agg(F.sum((F.col("ordered_qty") * F.col("unit_cost")).cast(EXACT_MONEY)).alias("ordered"))
        .withColumn("damage", F.lit(None).cast(EXACT_MONEY))
    )
    costs = highest_latest_cost(t.po_lines).select(F.col("product_part_number").alias("item_number"), "unit_cost")
    damaged = (
        of_counted_orders(damaged_receipts(t.tran_log, cfg).where(F.col("start_tran_date_time") < until), t, cfg)
        .groupBy(F.col("control_number").alias("po_number"), "item_number", F.to_date("start_tran_date_time").alias("day"))
        .agg(F.sum("tran_qty").alias("qty"))
        .join(costs, "item_number")
        .select("po_number", "day", F.lit(None).cast(EXACT_MONEY).alias("ordered"), (F.col("qty") * F.col("unit_cost")).cast(EXACT_MONEY).alias("damage"))
    )
    daily = (
        ordered.unionByName(damaged)
        .join(orders, "po_number")
        .groupBy("supplier_site_number", "day")
        .agg(F.sum("ordered").alias("ordered"), F.sum("damage").alias("damage"))
    )
    in_period = (F.col("supplier_site_number") == F.col("site")) & (F.col("day") >= F.col("dh_deal_start_date"))

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(DEAL_MONEY).alias(name)

    weighed = (
        deals.join(daily.withColumnRenamed("supplier_site_number", "site"), in_period, "left")
        .groupBy("deal_id", "supplier_site_number", "rate")
        .agg(total("ordered"), total("damage"))
        .withColumn("rebate", (F.col("ordered") * F.col("rate")).cast(DEAL_PRODUCT))
    )
    return weighed.select(
        "deal_id",
        "supplier_site_number",
        F.col("ordered").cast(DoubleType()).alias("ordered_value"),
        F.col("rebate").cast(DoubleType()).alias("rebate_value"),
        F.col("damage").cast(DoubleType()).alias("damage_cost"),
        (F.col("rebate") - F.col("damage")).cast(DoubleType()).alias("balance"),
    )


# --------------------------------------------------------------------------- jobs


def order_receipt_match_job(spark, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return order_receipt_match(t.po_lines, t.tran_log)


def vendor_damage_claims_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return vendor_damage_claims(Tables(spark, base_dir), cfg)


def rebate_damage_balance_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return rebate_damage_balance(Tables(spark, base_dir), cfg)


# --------------------------------------------------------------------------- DuckDB statements of the same rules, for tests

ORDER_RECEIPT_MATCH_SQL = """
WITH o AS (
    SELECT document_number AS po, product_part_number AS item, sum(ordered_qty) AS ordered
    FROM (SELECT DISTINCT * FROM po_lines) GROUP BY ALL
), m AS (
    SELECT control_number AS po, item_number AS item,
        coalesce(sum(tran_qty) FILTER (tran_type = '151'), 0) AS received,
        coalesce(sum(tran_qty) FILTER (tran_type = '183'), 0) AS damaged,
        count(*) FILTER (tran_type = '151') AS receipts
    FROM (SELECT * FROM tran_log QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY load_ts) = 1)
    WHERE tran_type IN ('151', '183') AND control_number IS NOT NULL GROUP BY ALL
)
SELECT po AS po_number, item AS item_number, coalesce(ordered, 0)::BIGINT AS ordered_units,
    coalesce(received, 0)::BIGINT AS received_units, coalesce(damaged, 0)::BIGINT AS damaged_units,
    CASE WHEN o.item IS NULL THEN 'not_ordered' WHEN coalesce(receipts, 0) = 0 THEN 'not_received'
        WHEN received < ordered THEN 'short' WHEN received = ordered THEN 'full' ELSE 'over' END AS status
FROM o FULL JOIN m USING (po, item)
"""

VENDOR_DAMAGE_CLAIMS_SQL = """
WITH d AS (
    SELECT control_number AS po, item_number AS item, sum(tran_qty) AS units
    FROM (SELECT * FROM tran_log QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY load_ts) = 1)
    WHERE tran_type = '183' AND control_number LIKE '%RS%'
        AND wh_id IN (SELECT wh_id FROM warehouses WHERE type = 'FC')
        AND routing_code IN (SELECT reason_id FROM reasons WHERE type = 'RECEIPT DAMAGED')
        AND control_number IN (
            SELECT document_number FROM po_headers WHERE document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01')
    GROUP BY ALL
)
SELECT v.vendor_key, n.vendor_name, d.po AS po_number, d.item AS item_number, d.units::BIGINT AS damaged_units,
    p.cost AS unit_cost, (d.units * p.cost)::DOUBLE AS claim_amount
FROM d JOIN (SELECT DISTINCT document_number, vendor_key FROM po_headers) v ON v.document_number = d.po
LEFT JOIN (
    SELECT document_number, product_part_number, max(unit_cost) AS cost FROM po_lines GROUP BY ALL
) p ON p.document_number = d.po AND p.product_part_number = d.item
LEFT JOIN vendor_master n ON n.vendor_key = v.vendor_key
"""

REBATE_DAMAGE_BALANCE_SQL = """
WITH deal AS (
    SELECT DISTINCT deal_id, supplier_site_number, dh_deal_start_date, rebate_rate FROM deals
    WHERE dh_deal_start_date <= DATE '2025-07-01' AND dh_deal_end_date > DATE '2025-07-01' AND dh_deal_status = 'ACCEPTED'
), orders AS (
    SELECT DISTINCT deal_id, dh_deal_start_date, document_number
    FROM deal JOIN vendor_master USING (supplier_site_number) JOIN po_headers USING (vendor_key)
), cost AS (
    SELECT product_part_number, max(unit_cost) AS unit_cost
    FROM (SELECT * FROM po_lines QUALIFY rank() OVER (PARTITION BY product_part_number ORDER BY document_order_dttm DESC) = 1)
    GROUP BY ALL
), ordered AS (
    SELECT deal_id, sum(ordered_qty * unit_cost) AS total FROM orders JOIN po_lines USING (document_number)
    WHERE document_order_dttm >= dh_deal_start_date AND document_order_dttm < TIMESTAMP '2025-07-01' GROUP BY ALL
), damaged AS (
    SELECT deal_id, sum(tran_qty * unit_cost) AS total
    FROM orders JOIN tran_log ON control_number = document_number JOIN cost ON product_part_number = item_number
    WHERE start_tran_date_time >= dh_deal_start_date AND start_tran_date_time < TIMESTAMP '2025-07-01'
        AND tran_type = '183' AND control_number LIKE '%RS%'
        AND wh_id IN (SELECT wh_id FROM warehouses WHERE type = 'FC')
        AND routing_code IN (SELECT reason_id FROM reasons WHERE type = 'RECEIPT DAMAGED')
        AND control_number IN (
            SELECT document_number FROM po_headers WHERE document_ready_to_reconcile_dttm >= TIMESTAMP '2024-01-01')
    GROUP BY ALL
)
SELECT deal_id, supplier_site_number, ordered::DOUBLE AS ordered_value, rebate::DOUBLE AS rebate_value,
    damage::DOUBLE AS damage_cost, (rebate - damage)::DOUBLE AS balance
FROM (
    SELECT *, coalesce(o.total, 0)::DECIMAL(24, 5) AS ordered, coalesce(d.total, 0)::DECIMAL(24, 5) AS damage,
        (ordered * rebate_rate::DECIMAL(13, 5))::DECIMAL(34, 10) AS rebate
    FROM deal LEFT JOIN ordered o USING (deal_id) LEFT JOIN damaged d USING (deal_id)
)
"""
