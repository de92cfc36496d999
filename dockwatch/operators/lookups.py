"""Lookups that are not plain equi-joins: as-of pricing, date-range periods, nested values.

* As-of pricing merges cost events and damage rows into one stream per item,
  ordered by time, and takes a running maximum of (order time, cost): the
  value at a damage row is the latest cost at or before it.  The running
  maximum is computed range by range (``windows.positions``), so a hot item
  is split across tasks and no pair of rows is ever formed.
* Date-range periods are expanded to one row per day of each period (a
  bounded calendar table) and equi-joined on the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from dockwatch.functions.scalars import STRICT_JSON, is_one_json_value
from dockwatch.operators.temporal import fiscal_periods
from dockwatch.operators.windows import day_bucket, positions


def _damage_rows(tran_log: DataFrame) -> DataFrame:
    return tran_log.where(F.col("tran_type") == "183")


def asof_unit_cost(tran_log: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Each damage row priced at its item's latest non-null cost at or before the transaction time."""
    costs = (
        po_lines.where(F.col("unit_cost").isNotNull())
        .groupBy("product_part_number", "document_order_dttm")
        .agg(F.max("unit_cost").alias("unit_cost"))
        .select(
            F.col("product_part_number").alias("item_number"),
            F.col("document_order_dttm").alias("_t"),
            F.lit(0).alias("_kind"),
            F.struct(F.col("document_order_dttm").alias("cost_time"), F.col("unit_cost")).alias("_cost"),
            F.lit(None).cast("struct<tran_id:bigint,load_ts:timestamp_ntz,tran_qty:bigint>").alias("_row"),
        )
    )
    damage = _damage_rows(tran_log).select(
        "item_number",
        F.col("start_tran_date_time").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<cost_time:timestamp_ntz,unit_cost:decimal(18,5)>").alias("_cost"),
        F.struct("tran_id", "load_ts", "tran_qty").alias("_row"),
    )
    merged = costs.unionByName(damage)
    # Cost events sort before damage rows at the same instant, so "at or before" holds.
    placed = positions(
        merged, ["item_number"], [F.col("_t").asc(), F.col("_kind").asc()], day_bucket("_t"), max_cols=["_cost"]
    )
    priced = placed.where(F.col("_kind") == 1)
    cost = F.col("_max__cost.unit_cost")
    return priced.select(
        F.col("_row.tran_id").alias("tran_id"),
        F.col("_row.load_ts").alias("load_ts"),
        "item_number",
        F.col("_t").alias("start_tran_date_time"),
        F.col("_row.tran_qty").alias("tran_qty"),
        cost.alias("unit_cost"),
        F.col("_max__cost.cost_time").alias("cost_time"),
        (F.col("_row.tran_qty") * cost).cast(DoubleType()).alias("damage_cost"),
    )


def period_days(fiscal_calendar: DataFrame) -> DataFrame:
    """One row per day of each fiscal period's [first, last] date range, missing days included."""
    periods = fiscal_periods(fiscal_calendar)
    return periods.select(
        "fiscal_year",
        "fiscal_period",
        "period_start",
        "period_end",
        F.explode(F.sequence("period_start", "period_end")).alias("_day"),
    )


def fiscal_period_range_join(lines: DataFrame, fiscal_calendar: DataFrame) -> DataFrame:
    """Damage lines with the fiscal period whose date range holds the event date."""
    days = period_days(fiscal_calendar)
    joined = lines.join(days, F.to_date(lines["start_tran_date_time"]) == days["_day"], "left")
    return joined.select(
        "wh_id",
        "po_number",
        "start_tran_date",
        "start_tran_date_time",
        "routing_code",
        "item_number",
        "damage_cost",
        "fiscal_year",
        "fiscal_period",
        "period_start",
        "period_end",
    )


def lpn_flatten(tran_log: DataFrame) -> DataFrame:
    """One row per license plate scanned with a transaction (null and empty lists give none)."""
    return tran_log.select(
        "tran_id", "load_ts", "wh_id", F.posexplode("lpn_ids").alias("position", "lpn")
    ).select("tran_id", "load_ts", "wh_id", F.col("position").cast(IntegerType()), F.col("lpn").cast(StringType()))


SCANNER_PROPS = StructType(
    [
        StructField("device", StringType()),
        StructField("scan_ts", StringType()),
        StructField("note", StringType()),
        StructField(
            "photos", ArrayType(StructType([StructField("id", StringType()), StructField("kb", LongType())]))
        ),
    ]
)


def tran_props_normalize(tran_log: DataFrame) -> DataFrame:
    """One row per photo of the scanner JSON, with the device, scan time and note."""
    parsed = tran_log.where(is_one_json_value(F.col("tran_props"))).select(
        "tran_id", "load_ts", F.from_json("tran_props", SCANNER_PROPS, STRICT_JSON).alias("p")
    )
    return parsed.select(
        "tran_id",
        "load_ts",
        F.col("p.device").alias("device"),
        F.col("p.scan_ts").alias("scan_ts"),
        F.col("p.note").alias("note"),
        F.explode("p.photos").alias("photo"),
    ).select(
        "tran_id",
        "load_ts",
        "device",
        "scan_ts",
        "note",
        F.col("photo.id").alias("photo_id"),
        F.col("photo.kb").alias("photo_kb"),
    )


def item_cube(item_uom: DataFrame) -> DataFrame:
    """Cubic volume and weight per volume of each unit of measure."""
    cube = F.col("length") * F.col("width") * F.col("height")
    density = F.when(F.col("uom_weight").isNotNull() & (cube != 0), F.try_divide(F.col("uom_weight"), cube))
    return item_uom.select(
        "wh_id", "item_number", "uom_code", cube.alias("cube"), density.cast(DoubleType()).alias("density")
    )


def split_damage_into_packs(tran_log: DataFrame, item_location_snapshot: DataFrame, as_of_date) -> DataFrame:
    """Each positive damaged quantity as pallets, layers, cases and eaches, greedily.

    Pack sizes come from the site's snapshot row of ``as_of_date``; a null or
    non-positive size, or no row, skips that level.
    """
    from dockwatch.functions.scalars import date_literal, round_half_away

    sizes = (
        item_location_snapshot.where(F.col("snapshot_dt") == date_literal(as_of_date))
        .select(
            F.col("item").alias("item_number"),
            F.col("location").alias("wh_id"),
            round_half_away("quantity_per_pa").alias("_pa"),
            round_half_away("quantity_per_la").alias("_la"),
            round_half_away("quantity_per_cs").alias("_cs"),
        )
        .distinct()
    )
    rows = _damage_rows(tran_log).where(F.col("tran_qty") > 0).join(sizes, ["item_number", "wh_id"], "left")

    def usable(size: str) -> F.Column:
        return F.when(F.col(size) > 0, F.col(size))

    rest = F.col("tran_qty")
    levels = []
    for name, size in (("PA", "_pa"), ("LA", "_la"), ("CS", "_cs")):
        n = F.coalesce(F.floor(rest / usable(size)).cast(LongType()), F.lit(0).cast(LongType()))
        levels.append(F.struct(F.lit(name).alias("level"), n.alias("count")))
        rest = rest - n * F.coalesce(usable(size), F.lit(0))
    levels.append(F.struct(F.lit("EA").alias("level"), rest.cast(LongType()).alias("count")))
    exploded = rows.select("tran_id", "load_ts", F.explode(F.array(*levels)).alias("_l"))
    return exploded.where(F.col("_l.count") > 0).select(
        "tran_id", "load_ts", F.col("_l.level").alias("level"), F.col("_l.count").alias("count")
    )


# --------------------------------------------------------------------------- jobs


def split_damage_into_packs_job(spark, base_dir: str) -> DataFrame:
    import datetime as dt

    t = _tables(spark, base_dir)
    return split_damage_into_packs(t.tran_log, t.item_location_snapshot, dt.date(2025, 7, 1))


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def asof_unit_cost_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return asof_unit_cost(t.tran_log, t.po_lines)


def fiscal_period_range_join_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.config import DetectionConfig
    from dockwatch.operators.damage import damage_lines_exact

    t = _tables(spark, base_dir)
    lines = damage_lines_exact(t, DetectionConfig()).withColumn("damage_cost", F.col("damage_cost").cast(DoubleType()))
    return fiscal_period_range_join(lines, t.fiscal_calendar)


def lpn_flatten_job(spark, base_dir: str) -> DataFrame:
    return lpn_flatten(_tables(spark, base_dir).tran_log)


def tran_props_normalize_job(spark, base_dir: str) -> DataFrame:
    return tran_props_normalize(_tables(spark, base_dir).tran_log)


def item_cube_job(spark, base_dir: str) -> DataFrame:
    return item_cube(_tables(spark, base_dir).item_uom)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

ASOF_UNIT_COST_SQL = """
WITH c AS (
    SELECT product_part_number, document_order_dttm, max(unit_cost) AS unit_cost
    FROM po_lines WHERE unit_cost IS NOT NULL GROUP BY ALL
),
d AS (SELECT tran_id, load_ts, item_number, start_tran_date_time, tran_qty FROM tran_log WHERE tran_type = '183')
SELECT d.tran_id, d.load_ts, d.item_number, d.start_tran_date_time, d.tran_qty, c.unit_cost,
    c.document_order_dttm AS cost_time, CAST(d.tran_qty * c.unit_cost AS DOUBLE) AS damage_cost
FROM d ASOF LEFT JOIN c ON c.product_part_number = d.item_number AND c.document_order_dttm <= d.start_tran_date_time
"""

LPN_FLATTEN_SQL = """
SELECT tran_id, load_ts, wh_id, CAST(generate_subscripts(lpn_ids, 1) - 1 AS INTEGER) AS position, unnest(lpn_ids) AS lpn
FROM tran_log WHERE lpn_ids IS NOT NULL AND len(lpn_ids) > 0
"""

TRAN_PROPS_NORMALIZE_SQL = """
WITH p AS (
    SELECT tran_id, load_ts, tran_props FROM tran_log
    WHERE tran_props IS NOT NULL AND json_valid(tran_props) AND json_type(tran_props) = 'OBJECT'
),
e AS (
    SELECT tran_id, load_ts,
        json_extract_string(tran_props, '$.device') AS device,
        json_extract_string(tran_props, '$.scan_ts') AS scan_ts,
        json_extract_string(tran_props, '$.note') AS note,
        unnest(json_extract(tran_props, '$.photos[*]')) AS photo
    FROM p
)
SELECT tran_id, load_ts, device, scan_ts, note,
    json_extract_string(photo, '$.id') AS photo_id, CAST(json_extract(photo, '$.kb') AS BIGINT) AS photo_kb
FROM e
"""

ITEM_CUBE_SQL = """
SELECT wh_id, item_number, uom_code, length * width * height AS cube,
    CASE WHEN uom_weight IS NOT NULL AND length * width * height <> 0 THEN uom_weight / (length * width * height) END AS density
FROM item_uom
"""

SPLIT_DAMAGE_INTO_PACKS_SQL = """
WITH s AS (
    SELECT DISTINCT item, location,
        CAST(round(quantity_per_pa) AS BIGINT) AS pa, CAST(round(quantity_per_la) AS BIGINT) AS la,
        CAST(round(quantity_per_cs) AS BIGINT) AS cs
    FROM item_location_snapshot WHERE snapshot_dt = DATE '2025-07-01'
),
r AS (
    SELECT t.tran_id, t.load_ts, t.tran_qty AS q,
        CASE WHEN s.pa > 0 THEN s.pa END AS pa, CASE WHEN s.la > 0 THEN s.la END AS la, CASE WHEN s.cs > 0 THEN s.cs END AS cs
    FROM tran_log t LEFT JOIN s ON s.item = t.item_number AND s.location = t.wh_id
    WHERE t.tran_type = '183' AND t.tran_qty > 0
),
p AS (SELECT *, coalesce(q // pa, 0) AS n_pa FROM r),
l AS (SELECT *, coalesce((q - n_pa * coalesce(pa, 0)) // la, 0) AS n_la FROM p),
c AS (SELECT *, coalesce((q - n_pa * coalesce(pa, 0) - n_la * coalesce(la, 0)) // cs, 0) AS n_cs FROM l),
e AS (SELECT *, q - n_pa * coalesce(pa, 0) - n_la * coalesce(la, 0) - n_cs * coalesce(cs, 0) AS n_ea FROM c)
SELECT tran_id, load_ts, 'PA' AS level, CAST(n_pa AS BIGINT) AS count FROM e WHERE n_pa > 0
UNION ALL SELECT tran_id, load_ts, 'LA', CAST(n_la AS BIGINT) FROM e WHERE n_la > 0
UNION ALL SELECT tran_id, load_ts, 'CS', CAST(n_cs AS BIGINT) FROM e WHERE n_cs > 0
UNION ALL SELECT tran_id, load_ts, 'EA', CAST(n_ea AS BIGINT) FROM e WHERE n_ea > 0
"""
