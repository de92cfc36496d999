"""Declared schemas of every source table and of the tables the job keeps.

Sources are read with these schemas, never inferred, so a column of another
type fails the load instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COST = DecimalType(18, 5)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


TRAN_LOG = _schema(
    ("tran_id", LongType()),
    ("wh_id", StringType()),
    ("control_number", StringType()),
    ("item_number", StringType()),
    ("tran_type", StringType()),
    ("routing_code", StringType()),
    ("tran_qty", LongType()),
    ("start_tran_date", DateType()),
    ("start_tran_date_time", TimestampNTZType()),
    ("employee_id", StringType()),
    ("lpn_ids", ArrayType(StringType())),
    ("tran_props", StringType()),
    ("load_ts", TimestampNTZType()),
)

PO_LINES = _schema(
    ("document_number", StringType()),
    ("document_line_number", IntegerType()),
    ("product_part_number", StringType()),
    ("document_order_dttm", TimestampNTZType()),
    ("unit_cost", COST),
    ("ordered_qty", LongType()),
)

PO_HEADERS = _schema(
    ("document_number", StringType()),
    ("vendor_key", LongType()),
    ("document_type", StringType()),
    ("document_created_dttm", TimestampNTZType()),
    ("document_ready_to_reconcile_dttm", TimestampNTZType()),
    ("document_status", StringType()),
)

WAREHOUSES = _schema(
    ("wh_id", StringType()),
    ("type", StringType()),
    ("wh_name", StringType()),
    ("state", StringType()),
    ("time_zone", StringType()),
    ("opened_date", DateType()),
)

REASONS = _schema(
    ("reason_id", StringType()),
    ("type", StringType()),
    ("description", StringType()),
    ("created_date", DateType()),
)

FISCAL_CALENDAR = _schema(
    ("common_date_dttm", DateType()),
    ("financial_calendar_reporting_year", StringType()),
    ("financial_calendar_reporting_period", StringType()),
    ("financial_calendar_reporting_week", StringType()),
    ("financial_calendar_reporting_quarter", StringType()),
    ("day_name", StringType()),
)

PRODUCTS = _schema(
    ("product_part_number", StringType()),
    ("product_key", LongType()),
    ("product_name", StringType()),
    ("product_manufacturer_name", StringType()),
    ("parent_company", StringType()),
    ("product_category_level3", StringType()),
    ("product_merch_classification3", StringType()),
    ("product_unit_cost", COST),
    ("product_status", StringType()),
)

PRODUCT_ATTRIBUTES = _schema(
    ("partnumber", LongType()),
    ("packagingtype", StringType()),
    ("last_modified", TimestampNTZType()),
)

ITEM_UOM = _schema(
    ("wh_id", StringType()),
    ("item_number", StringType()),
    ("uom_code", StringType()),
    ("length", DoubleType()),
    ("width", DoubleType()),
    ("height", DoubleType()),
    ("uom_weight", DoubleType()),
)

ITEM_LOCATION_SNAPSHOT = _schema(
    ("item", StringType()),
    ("location", StringType()),
    ("supplier", StringType()),
    ("snapshot_dt", DateType()),
    ("quantity_per_cs", DoubleType()),
    ("quantity_per_la", DoubleType()),
    ("quantity_per_pa", DoubleType()),
)

ITEM_LOCATION_VENDOR = _schema(
    ("product_part_number", StringType()),
    ("location_code", StringType()),
    ("vendor_number", StringType()),
    ("snapshot_date", DateType()),
    ("vendor_product_part_number", StringType()),
    ("product_vendor_location_disabled_flag", StringType()),
)

DAMAGE_LEDGER = _schema(
    ("wh_id", StringType()),
    ("po_number", StringType()),
    ("item_number", StringType()),
    ("financial_calendar_reporting_year", StringType()),
    ("financial_calendar_reporting_period", StringType()),
    ("start_tran_date", DateType()),
    ("start_tran_date_time", TimestampNTZType()),
    ("total_units", LongType()),
    ("total_damage_cost", DoubleType()),
    ("email_notified", BooleanType()),
    ("inserted_ts", TimestampNTZType()),
)

DEALS = _schema(
    ("deal_id", LongType()),
    ("supplier_site_number", StringType()),
    ("dh_deal_start_date", DateType()),
    ("dh_deal_end_date", DateType()),
    ("dh_deal_status", StringType()),
    ("rebate_rate", COST),
)

VENDOR_MASTER = _schema(
    ("vendor_key", LongType()),
    ("vendor_number", StringType()),
    ("vendor_name", StringType()),
    ("supplier_site_number", StringType()),
)

ACKNOWLEDGEMENTS = _schema(
    ("wh_id", StringType()),
    ("po_number", StringType()),
    ("item_number", StringType()),
    ("start_tran_date_time", TimestampNTZType()),
    ("notified_ts", TimestampNTZType()),
)

OUTBOX = _schema(
    ("run_id", StringType()),
    ("sender", StringType()),
    ("recipients", ArrayType(StringType())),
    ("subject", StringType()),
    ("row_count", LongType()),
    ("total_text", StringType()),
    ("body", StringType()),
)

RUN_AUDIT = _schema(
    ("run_as_of", TimestampNTZType()),
    ("inserted", LongType()),
    ("pending", LongType()),
    ("pending_total", DoubleType()),
    ("status", StringType()),
    ("error", StringType()),
)

SOURCES: dict[str, StructType] = {
    "tran_log": TRAN_LOG,
    "po_lines": PO_LINES,
    "po_headers": PO_HEADERS,
    "warehouses": WAREHOUSES,
    "reasons": REASONS,
    "fiscal_calendar": FISCAL_CALENDAR,
    "products": PRODUCTS,
    "product_attributes": PRODUCT_ATTRIBUTES,
    "item_uom": ITEM_UOM,
    "item_location_snapshot": ITEM_LOCATION_SNAPSHOT,
    "item_location_vendor": ITEM_LOCATION_VENDOR,
    "damage_ledger": DAMAGE_LEDGER,
    "alert_acks": ACKNOWLEDGEMENTS,
    "vendor_master": VENDOR_MASTER,
    "deals": DEALS,
}

LEDGER_KEY = ["wh_id", "po_number", "item_number", "start_tran_date_time"]
LEDGER_COLUMNS = DAMAGE_LEDGER.fieldNames()
INCIDENT_COLUMNS = [
    "wh_id",
    "financial_calendar_reporting_year",
    "financial_calendar_reporting_period",
    "start_tran_date",
    "start_tran_date_time",
    "po_number",
    "item_number",
    "total_units",
    "total_damage_cost",
]
PENDING_COLUMNS = [c for c in LEDGER_COLUMNS if c != "email_notified"]
TRAN_LOG_COLUMNS = TRAN_LOG.fieldNames()
