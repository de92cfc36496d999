"""Reshaping: rollups, pivots, unpivots, cross tables, indicator columns, transposition.

Pivots use an explicit value list, so Spark plans a single aggregation with
one conditional aggregate per output column and no extra pass to discover
the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from dockwatch.operators.damage import with_fiscal_period

DAMAGE_TYPE = "183"
REASON_CODES = [str(c) for c in range(11, 20)]
TRAN_TYPES = ["183", "151", "152", "184", "201", "301"]
SITE_TYPES = ["FC", "DC", "RC", "XD"]
PACK_COLUMNS = {"quantity_per_cs": "CS", "quantity_per_la": "LA", "quantity_per_pa": "PA"}


def _damage_rows(tran_log: DataFrame) -> DataFrame:
    return tran_log.where(F.col("tran_type") == DAMAGE_TYPE)


def damage_rollup(tran_log: DataFrame, fiscal_calendar: DataFrame) -> DataFrame:
    """Damaged units by site and fiscal period, with site subtotals and a grand total.

    ``level`` tells the grouping sets apart, so a real null fiscal period at
    level 0 is never confused with a subtotal.
    """
    rows = with_fiscal_period(
        _damage_rows(tran_log).select("wh_id", "start_tran_date_time", "tran_qty"), fiscal_calendar
    ).select(
        "wh_id",
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
        "tran_qty",
    )
    keys = ["wh_id", "fiscal_year", "fiscal_period"]
    grouped = rows.groupingSets([keys, ["wh_id"], []], *keys).agg(
        F.grouping_id().alias("_gid"),
        F.sum("tran_qty").cast(LongType()).alias("units"),
        F.count(F.lit(1)).cast(LongType()).alias("damage_rows"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 3, 1).otherwise(2).cast(IntegerType())
    return grouped.select(level.alias("level"), *keys, "units", "damage_rows")


def damage_pivot_by_reason(tran_log: DataFrame, codes: list[str] = REASON_CODES) -> DataFrame:
    """Damaged units per site with one column per reason code (0 where none)."""
    pivoted = _damage_rows(tran_log).groupBy("wh_id").pivot("routing_code", codes).agg(F.sum("tran_qty"))
    return pivoted.select(
        "wh_id", *[F.coalesce(F.col(c), F.lit(0)).cast(LongType()).alias(f"r{c}") for c in codes]
    )


def pack_unpivot(item_location_snapshot: DataFrame) -> DataFrame:
    """One row per snapshot row and non-null pack quantity."""
    long = item_location_snapshot.unpivot(
        ["item", "location", "snapshot_dt"], list(PACK_COLUMNS), "pack_column", "quantity"
    )
    level = F.create_map(*[F.lit(x) for pair in PACK_COLUMNS.items() for x in pair])[F.col("pack_column")]
    return long.where(F.col("quantity").isNotNull()).select(
        "item", "location", "snapshot_dt", level.alias("pack_level"), "quantity"
    )


def site_tran_type_crosstab(tran_log: DataFrame, types: list[str] = TRAN_TYPES) -> DataFrame:
    """Transaction counts per site and type, zeros where a pair is absent; ``other`` takes the rest."""
    listed = F.coalesce(F.col("tran_type").isin(types), F.lit(False))
    return tran_log.groupBy("wh_id").agg(
        *(F.count_if(F.col("tran_type") == t).alias(f"t{t}") for t in types), F.count_if(~listed).alias("other")
    )


def damaged_reason_ids(reasons: DataFrame, reason_type: str = "RECEIPT DAMAGED") -> list[str]:
    """Reason ids of the damage type, in order.

    The reason table is a small fixed dimension; its ids name the output
    columns, so they are read once on the driver.
    """
    rows = reasons.where(F.col("type") == reason_type).select("reason_id").distinct().collect()
    return sorted(r["reason_id"] for r in rows)


def reason_one_hot(tran_log: DataFrame, reason_ids: list[str]) -> DataFrame:
    """Indicator columns routing_code_<id> (1/0) for each damage transaction."""
    return _damage_rows(tran_log).select(
        "tran_id",
        "load_ts",
        *[
            F.coalesce(F.col("routing_code") == F.lit(rid), F.lit(False)).cast(IntegerType()).alias(f"routing_code_{rid}")
            for rid in reason_ids
        ],
    )


def site_summary_transpose(tran_log: DataFrame, warehouses: DataFrame, types: list[str] = SITE_TYPES) -> DataFrame:
    """Damage metrics per site type, transposed: one row per metric, one column per type."""
    site_types = warehouses.where(F.col("type").isNotNull()).select("wh_id", "type").distinct()
    per_type = (
        _damage_rows(tran_log)
        .join(site_types, "wh_id")
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("damage_rows"),
            F.coalesce(F.sum("tran_qty"), F.lit(0)).cast(LongType()).alias("damage_units"),
            F.count_distinct("item_number").cast(LongType()).alias("distinct_items"),
        )
    )
    long = per_type.unpivot(["type"], ["damage_rows", "damage_units", "distinct_items"], "metric", "value")
    wide = long.groupBy("metric").pivot("type", types).agg(F.first("value"))
    metrics = per_type.sparkSession.createDataFrame(
        [("damage_rows",), ("damage_units",), ("distinct_items",)], "metric string"
    )
    return metrics.join(wide, "metric", "left").select(
        "metric", *[F.coalesce(F.col(t), F.lit(0)).cast(LongType()).alias(t) for t in types]
    )


# --------------------------------------------------------------------------- jobs


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def damage_rollup_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return damage_rollup(t.tran_log, t.fiscal_calendar)


def damage_pivot_by_reason_job(spark, base_dir: str) -> DataFrame:
    return damage_pivot_by_reason(_tables(spark, base_dir).tran_log)


def pack_unpivot_job(spark, base_dir: str) -> DataFrame:
    return pack_unpivot(_tables(spark, base_dir).item_location_snapshot)


def site_tran_type_crosstab_job(spark, base_dir: str) -> DataFrame:
    return site_tran_type_crosstab(_tables(spark, base_dir).tran_log)


def reason_one_hot_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reason_one_hot(t.tran_log, damaged_reason_ids(t.reasons))


def site_summary_transpose_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return site_summary_transpose(t.tran_log, t.warehouses)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

DAMAGE_ROLLUP_SQL = """
WITH d AS (
    SELECT t.wh_id, c.financial_calendar_reporting_year AS fiscal_year,
        c.financial_calendar_reporting_period AS fiscal_period, t.tran_qty
    FROM tran_log t LEFT JOIN fiscal_calendar c ON c.common_date_dttm = CAST(t.start_tran_date_time AS DATE)
    WHERE t.tran_type = '183'
)
SELECT 0 AS level, wh_id, fiscal_year, fiscal_period, CAST(sum(tran_qty) AS BIGINT) AS units,
    CAST(count(*) AS BIGINT) AS damage_rows FROM d GROUP BY wh_id, fiscal_year, fiscal_period
UNION ALL
SELECT 1, wh_id, NULL, NULL, CAST(sum(tran_qty) AS BIGINT), CAST(count(*) AS BIGINT) FROM d GROUP BY wh_id
UNION ALL
SELECT 2, NULL, NULL, NULL, CAST(sum(tran_qty) AS BIGINT), CAST(count(*) AS BIGINT) FROM d
"""

DAMAGE_PIVOT_BY_REASON_SQL = "SELECT wh_id, " + ", ".join(
    f"CAST(coalesce(sum(CASE WHEN routing_code = '{c}' THEN tran_qty END), 0) AS BIGINT) AS r{c}" for c in REASON_CODES
) + " FROM tran_log WHERE tran_type = '183' GROUP BY wh_id"

PACK_UNPIVOT_SQL = """
SELECT item, location, snapshot_dt, 'CS' AS pack_level, quantity_per_cs AS quantity FROM item_location_snapshot WHERE quantity_per_cs IS NOT NULL
UNION ALL
SELECT item, location, snapshot_dt, 'LA', quantity_per_la FROM item_location_snapshot WHERE quantity_per_la IS NOT NULL
UNION ALL
SELECT item, location, snapshot_dt, 'PA', quantity_per_pa FROM item_location_snapshot WHERE quantity_per_pa IS NOT NULL
"""

SITE_TRAN_TYPE_CROSSTAB_SQL = (
    "SELECT wh_id, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE tran_type = '{t}') AS BIGINT) AS t{t}" for t in TRAN_TYPES)
    + ", CAST(count(*) FILTER (WHERE tran_type IS NULL OR tran_type NOT IN ("
    + ", ".join(f"'{t}'" for t in TRAN_TYPES)
    + ")) AS BIGINT) AS other FROM tran_log GROUP BY wh_id"
)

REASON_ONE_HOT_SQL = "SELECT tran_id, load_ts, " + ", ".join(
    f"CAST(coalesce(routing_code = '{c}', false) AS INTEGER) AS routing_code_{c}" for c in REASON_CODES
) + " FROM tran_log WHERE tran_type = '183'"

SITE_SUMMARY_TRANSPOSE_SQL = """
WITH s AS (SELECT DISTINCT wh_id, type FROM warehouses WHERE type IS NOT NULL),
per_type AS (
    SELECT s.type, count(*) AS damage_rows, coalesce(sum(t.tran_qty), 0) AS damage_units,
        count(DISTINCT t.item_number) AS distinct_items
    FROM tran_log t JOIN s ON s.wh_id = t.wh_id WHERE t.tran_type = '183' GROUP BY s.type
),
metrics AS (SELECT * FROM (VALUES ('damage_rows'), ('damage_units'), ('distinct_items')) m(metric))
SELECT m.metric,
""" + ",\n".join(
    f"""    CAST(coalesce((SELECT CASE m.metric WHEN 'damage_rows' THEN damage_rows WHEN 'damage_units' THEN damage_units
        ELSE distinct_items END FROM per_type WHERE type = '{t}'), 0) AS BIGINT) AS {t}"""
    for t in SITE_TYPES
) + "\nFROM metrics m"
