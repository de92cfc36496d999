"""Time-based operators on transactions, orders and the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from dockwatch.functions.scalars import STRICT_JSON, is_one_json_value, seconds_between
from dockwatch.functions.temporal import (
    ceil_to,
    day_name,
    floor_div,
    floor_to,
    is_leap_year,
    last_business_day,
    parse_offset_time_to_utc,
    round_to,
    utc_to_local,
    weekday_monday0,
)

QUARTER_HOUR = 900

SCAN_PROPS = StructType(
    [
        StructField("device", StringType()),
        StructField("scan_ts", StringType()),
        StructField("note", StringType()),
    ]
)


def _damage_rows(tran_log: DataFrame) -> DataFrame:
    return tran_log.where(F.col("tran_type") == "183")


def quarter_hour_buckets(tran_log: DataFrame) -> DataFrame:
    """Floor, ceiling and nearest quarter hour of each damage time."""
    ts = F.col("start_tran_date_time")
    return _damage_rows(tran_log).select(
        "tran_id",
        "load_ts",
        "start_tran_date_time",
        floor_to(ts, QUARTER_HOUR).alias("floor_15"),
        ceil_to(ts, QUARTER_HOUR).alias("ceil_15"),
        round_to(ts, QUARTER_HOUR).alias("round_15"),
    )


def parse_scan_timestamps(tran_log: DataFrame) -> DataFrame:
    """The scanner's local scan time, converted to UTC, and its drift from the recorded time."""
    props = F.when(is_one_json_value(F.col("tran_props")), F.from_json("tran_props", SCAN_PROPS, STRICT_JSON))
    rows = tran_log.where(F.col("tran_props").isNotNull()).select(
        "tran_id", "load_ts", "start_tran_date_time", props["scan_ts"].alias("scan_ts_text")
    )
    scan_utc = parse_offset_time_to_utc(F.col("scan_ts_text"))
    return rows.select(
        "tran_id",
        "load_ts",
        "scan_ts_text",
        scan_utc.alias("scan_utc"),
        seconds_between(scan_utc, F.col("start_tran_date_time")).cast(LongType()).alias("drift_seconds"),
    )


def site_local_time(tran_log: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Damage event times (UTC) as wall-clock time in each site's zone."""
    zones = warehouses.select("wh_id", "time_zone").distinct()
    local = utc_to_local(F.col("start_tran_date_time"), F.col("time_zone"))
    return (
        _damage_rows(tran_log)
        .join(zones, "wh_id", "left")
        .select(
            "tran_id",
            "load_ts",
            "wh_id",
            "start_tran_date_time",
            "time_zone",
            local.alias("local_time"),
            F.to_date(local).alias("local_date"),
        )
    )


def order_to_damage_duration(tran_log: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Time from order creation to each damage event, in seconds and as days plus remainder."""
    created = po_headers.groupBy(F.col("document_number").alias("control_number")).agg(
        F.min("document_created_dttm").alias("created")
    )
    seconds = seconds_between(F.col("start_tran_date_time"), F.col("created")).cast(LongType())
    days = floor_div(seconds, 86400)
    return (
        _damage_rows(tran_log)
        .join(created, "control_number")
        .select(
            "tran_id",
            "load_ts",
            "control_number",
            "created",
            seconds.alias("seconds"),
            days.alias("days"),
            (seconds - days * 86400).cast(LongType()).alias("rem_seconds"),
        )
    )


def fiscal_vs_calendar_parts(fiscal_calendar: DataFrame) -> DataFrame:
    """Calendar parts of every fiscal-calendar date next to its fiscal fields."""
    d = F.col("common_date_dttm")
    name = day_name(d)
    return fiscal_calendar.select(
        "common_date_dttm",
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
        F.year(d).cast(IntegerType()).alias("cal_year"),
        F.quarter(d).cast(IntegerType()).alias("cal_quarter"),
        F.month(d).cast(IntegerType()).alias("cal_month"),
        F.dayofyear(d).cast(IntegerType()).alias("day_of_year"),
        weekday_monday0(d).alias("weekday"),
        (F.last_day(d) == d).alias("is_month_end"),
        is_leap_year(F.year(d)).alias("is_leap_year"),
        name.alias("day_name"),
        (name == F.col("day_name")).alias("name_matches"),
    )


def fiscal_periods(fiscal_calendar: DataFrame) -> DataFrame:
    """Per fiscal year and period: first and last date and number of calendar rows."""
    return fiscal_calendar.groupBy(
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
    ).agg(
        F.min("common_date_dttm").alias("period_start"),
        F.max("common_date_dttm").alias("period_end"),
        F.count(F.lit(1)).cast(LongType()).alias("days"),
    )


def fiscal_period_ends(fiscal_calendar: DataFrame) -> DataFrame:
    """Start, end and business-day end of each fiscal period, and whether it closes its year."""
    periods = fiscal_periods(fiscal_calendar)
    year_last = periods.groupBy("fiscal_year").agg(F.max("fiscal_period").alias("_last"))
    return periods.join(year_last, "fiscal_year").select(
        "fiscal_year",
        "fiscal_period",
        "period_start",
        "period_end",
        "days",
        last_business_day(F.col("period_end")).alias("business_end"),
        (F.col("fiscal_period") == F.col("_last")).alias("is_year_end"),
    )


# --------------------------------------------------------------------------- jobs


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def quarter_hour_buckets_job(spark, base_dir: str) -> DataFrame:
    return quarter_hour_buckets(_tables(spark, base_dir).tran_log)


def parse_scan_timestamps_job(spark, base_dir: str) -> DataFrame:
    return parse_scan_timestamps(_tables(spark, base_dir).tran_log)


def site_local_time_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return site_local_time(t.tran_log, t.warehouses)


def order_to_damage_duration_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return order_to_damage_duration(t.tran_log, t.po_headers)


def fiscal_vs_calendar_parts_job(spark, base_dir: str) -> DataFrame:
    return fiscal_vs_calendar_parts(_tables(spark, base_dir).fiscal_calendar)


def fiscal_period_ends_job(spark, base_dir: str) -> DataFrame:
    return fiscal_period_ends(_tables(spark, base_dir).fiscal_calendar)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

QUARTER_HOUR_BUCKETS_SQL = """
WITH s AS (
    SELECT tran_id, load_ts, start_tran_date_time, CAST(epoch(start_tran_date_time) AS BIGINT) AS sec
    FROM tran_log WHERE tran_type = '183'
), b AS (
    SELECT *, sec - (((sec % 900) + 900) % 900) AS down FROM s
)
SELECT tran_id, load_ts, start_tran_date_time,
    make_timestamp(down * 1000000) AS floor_15,
    make_timestamp(CASE WHEN sec = down THEN sec ELSE down + 900 END * 1000000) AS ceil_15,
    make_timestamp(CASE
        WHEN (sec - down) * 2 > 900 THEN down + 900
        WHEN (sec - down) * 2 = 900 AND ((down // 900) % 2 + 2) % 2 = 1 THEN down + 900
        ELSE down END * 1000000) AS round_15
FROM b
"""

ORDER_TO_DAMAGE_DURATION_SQL = """
WITH c AS (SELECT document_number, min(document_created_dttm) AS created FROM po_headers GROUP BY ALL),
d AS (
    SELECT t.tran_id, t.load_ts, t.control_number, c.created,
        CAST(epoch(t.start_tran_date_time) - epoch(c.created) AS BIGINT) AS seconds
    FROM tran_log t JOIN c ON c.document_number = t.control_number WHERE t.tran_type = '183'
)
SELECT *, CAST(floor(seconds / 86400) AS BIGINT) AS days,
    CAST(seconds - 86400 * floor(seconds / 86400) AS BIGINT) AS rem_seconds
FROM d
"""

FISCAL_VS_CALENDAR_PARTS_SQL = """
SELECT common_date_dttm, financial_calendar_reporting_year AS fiscal_year,
    financial_calendar_reporting_period AS fiscal_period,
    CAST(year(common_date_dttm) AS INTEGER) AS cal_year, CAST(quarter(common_date_dttm) AS INTEGER) AS cal_quarter,
    CAST(month(common_date_dttm) AS INTEGER) AS cal_month, CAST(dayofyear(common_date_dttm) AS INTEGER) AS day_of_year,
    CAST((isodow(common_date_dttm) - 1) AS INTEGER) AS weekday,
    last_day(common_date_dttm) = common_date_dttm AS is_month_end,
    (year(common_date_dttm) % 4 = 0 AND year(common_date_dttm) % 100 <> 0) OR year(common_date_dttm) % 400 = 0 AS is_leap_year,
    dayname(common_date_dttm) AS day_name,
    dayname(common_date_dttm) = fiscal_calendar.day_name AS name_matches
FROM fiscal_calendar
"""

FISCAL_PERIOD_ENDS_SQL = """
WITH p AS (
    SELECT financial_calendar_reporting_year AS fiscal_year, financial_calendar_reporting_period AS fiscal_period,
        min(common_date_dttm) AS period_start, max(common_date_dttm) AS period_end, CAST(count(*) AS BIGINT) AS days
    FROM fiscal_calendar GROUP BY ALL
)
SELECT fiscal_year, fiscal_period, period_start, period_end, days,
    CAST(period_end - CASE isodow(period_end) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS DATE) AS business_end,
    fiscal_period = max(fiscal_period) OVER (PARTITION BY fiscal_year) AS is_year_end
FROM p
"""

PARSE_SCAN_TIMESTAMPS_SQL = """
WITH p AS (
    SELECT tran_id, load_ts, start_tran_date_time,
        CASE WHEN json_valid(tran_props) THEN json_extract_string(tran_props, '$.scan_ts') END AS scan_ts_text
    FROM tran_log WHERE tran_props IS NOT NULL
), u AS (
    SELECT *, timezone('UTC', try_strptime(scan_ts_text, '%Y-%m-%dT%H:%M:%S.%f%z')) AS scan_utc FROM p
)
SELECT tran_id, load_ts, scan_ts_text, scan_utc,
    CAST(epoch(scan_utc) - epoch(start_tran_date_time) AS BIGINT) AS drift_seconds
FROM u
"""

SITE_LOCAL_TIME_SQL = """
WITH z AS (SELECT DISTINCT wh_id, time_zone FROM warehouses),
l AS (
    SELECT t.tran_id, t.load_ts, t.wh_id, t.start_tran_date_time, z.time_zone,
        CASE WHEN z.time_zone IS NOT NULL
             THEN timezone(z.time_zone, timezone('UTC', t.start_tran_date_time)) END AS local_time
    FROM tran_log t LEFT JOIN z ON z.wh_id = t.wh_id
    WHERE t.tran_type = '183'
)
SELECT *, CAST(local_time AS DATE) AS local_date FROM l
"""
