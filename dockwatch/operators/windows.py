"""Ordered and windowed operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(site)`` puts every row of a site in one task,
and a window without a partition puts the whole table in one task.  With a
handful of sites, or one item holding a large share of the rows, that caps
the parallelism of the job.  The operators here instead:

* ``positions``: number rows inside (group, bucket), where a bucket is a
  coarsening of the order such as the event day, and add the counts of the
  earlier buckets of the same group (a small table).  Every bucket is a
  bounded task, whatever the group sizes.
* the same pass carries running sums and running maxima (``sum_cols``,
  ``max_cols``), which also gives an as-of lookup: the latest event before
  each row is a running maximum over a merged, time-ordered stream.
* ``neighbours``: the rows just before and after each one, from its own bucket
  and from the edges of the buckets around it.
* time-range frames as differences of running totals over time slices (``trailing_window``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from dockwatch.functions.scalars import date_literal, epoch_micros, epoch_seconds, seconds_between



def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating nulls as equal, keeping one copy of each column."""
    if not cols:
        raise ValueError("at least one join column is needed")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def day_bucket(ts_col: str) -> dict[str, Column]:
    """Bucket rows by the day of ``ts_col`` (nulls form their own, first bucket)."""
    return {"_bucket": F.floor(epoch_seconds(F.col(ts_col)) / 86400)}


def positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    buckets: dict[str, Column],
    bucket_order: list[Column] | None = None,
    sum_cols: list[str] | None = None,
    max_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``_pos`` (0-based place within the group in ``order``), ``_group_rows``,
    for each column in ``sum_cols`` a running sum ``_cum_<col>`` and for each
    column in ``max_cols`` a running maximum ``_max_<col>`` (this row and all
    before it; nulls skipped).

    ``buckets`` names expressions that coarsen ``order`` (for a time order,
    the day): rows are numbered inside each (group, bucket), and each bucket
    is offset by the totals of the earlier buckets of its group, ordered by
    ``bucket_order`` (default: ascending, nulls first).  Buckets are a pure
    function of the row, so every use of them agrees.  Ties in ``order`` are
    numbered in an arbitrary but consistent way.
    """
    sum_cols = sum_cols or []
    max_cols = max_cols or []
    bucket_cols = list(buckets)
    bucket_order = bucket_order or [F.col(c).asc_nulls_first() for c in bucket_cols]
    tagged = df.withColumns(buckets)
    part = [*group_cols, *bucket_cols]
    within = Window.partitionBy(*part).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.row_number().over(within) - 1)
    for c in sum_cols:
        local = local.withColumn(f"_lcum_{c}", F.sum(c).over(running))
    for c in max_cols:
        local = local.withColumn(f"_lmax_{c}", F.max(c).over(running))

    totals = tagged.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{c}") for c in sum_cols],
        *[F.max(c).alias(f"_m_{c}") for c in max_cols],
    )
    earlier = Window.partitionBy(*group_cols).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_group_rows"),
        *[F.sum(f"_s_{c}").over(earlier).alias(f"_sb_{c}") for c in sum_cols],
        *[F.max(f"_m_{c}").over(earlier).alias(f"_mb_{c}") for c in max_cols],
    )
    joined = _null_safe_join(local, offsets, part)
    out = joined.withColumn("_pos", (F.col("_before") + F.col("_local")).cast(LongType()))
    for c in sum_cols:
        lc, bc = F.col(f"_lcum_{c}"), F.col(f"_sb_{c}")
        cum = F.when(lc.isNull(), bc).when(bc.isNull(), lc).otherwise(lc + bc)
        out = out.withColumn(f"_cum_{c}", cum)
    for c in max_cols:
        out = out.withColumn(f"_max_{c}", F.greatest(F.col(f"_lmax_{c}"), F.col(f"_mb_{c}")))
    drop = [
        *bucket_cols,
        "_local",
        "_before",
        *[f"_lcum_{c}" for c in sum_cols],
        *[f"_sb_{c}" for c in sum_cols],
        *[f"_lmax_{c}" for c in max_cols],
        *[f"_mb_{c}" for c in max_cols],
    ]
    return out.drop(*drop)


def neighbours(
    df: DataFrame, group_cols: list[str], order: list[Column], buckets: dict[str, Column], payload: list[str], before: int = 0, after: int = 0
) -> DataFrame:
    """Add ``_before`` and ``_after``: up to so many rows next to each row of its group, in order, as structs of ``payload``.

    ``buckets`` are those of ``positions``, in ascending order. Each row looks around in its own
    bucket, which costs one shuffle. Only the edges of buckets, one row for each, are
    carried over to the next and the previous ones.
    """
    bucket = F.struct(*(F.col(c) if c in df.columns else buckets[c].alias(c) for c in [*group_cols, *buckets]))
    row = F.struct(*payload)
    within = Window.partitionBy("_bucket").orderBy(*order)
    near = df.withColumn("_bucket", bucket).withColumns({
        "_before": F.collect_list(row).over(within.rowsBetween(-before, -1)) if before else F.array().cast(f"array<struct<{_ddl(df, payload)}>>"),
        "_after": F.collect_list(row).over(within.rowsBetween(1, after)) if after else F.array().cast(f"array<struct<{_ddl(df, payload)}>>"),
        "_first": F.row_number().over(within) == 1,
        "_last": F.lead(F.lit(False), 1, True).over(within),
    })
    last_rows = F.concat("_before", F.array(row))
    edges = near.where("_first or _last").groupBy("_bucket").agg(
        F.first(F.when(F.col("_first"), F.slice(F.concat(F.array(row), "_after"), 1, max(after, 1))), ignorenulls=True).alias("_head"),
        F.first(F.when(F.col("_last"), F.slice(last_rows, F.greatest(F.size(last_rows) - before + 1, F.lit(1)), max(before, 1))), ignorenulls=True).alias("_tail"),
    )
    along = Window.partitionBy(*(F.col(f"_bucket.{c}") for c in group_cols)).orderBy(*(F.col(f"_bucket.{c}").asc_nulls_first() for c in buckets))
    carried = edges.select(
        F.col("_bucket").alias("_edge"),
        F.flatten(F.collect_list("_tail").over(along.rowsBetween(-max(before, 1), -1))).alias("_earlier"),
        F.flatten(F.collect_list("_head").over(along.rowsBetween(1, max(after, 1)))).alias("_later"),
    )
    joined = near.join(carried, F.col("_bucket") == F.col("_edge"))
    rows_before, rows_after = F.concat("_earlier", "_before"), F.concat("_after", "_later")
    return joined.withColumns({
        "_before": F.slice(rows_before, F.greatest(F.size(rows_before) - before + 1, F.lit(1)), before),
        "_after": F.slice(rows_after, 1, after),
    }).select(*df.columns, "_before", "_after")


def _ddl(df: DataFrame, columns: list[str]) -> str:
    return ",".join(f"{c}:{df.schema[c].dataType.simpleString()}" for c in columns)


# --------------------------------------------------------------------------- damage rows

DAMAGE_ORDER = ["start_tran_date_time", "tran_id", "load_ts"]


def _damage_rows(tran_log: DataFrame, tran_type: str = "183") -> DataFrame:
    return tran_log.where(F.col("tran_type") == tran_type)


def damage_gap_lag(tran_log: DataFrame) -> DataFrame:
    """Time since the previous damage of the same item at the same site (and the next one)."""
    rows = _damage_rows(tran_log).select("tran_id", "load_ts", "wh_id", "item_number", "start_tran_date_time")
    order = [F.col(c).asc_nulls_first() for c in DAMAGE_ORDER]
    near = neighbours(rows, ["wh_id", "item_number"], order, day_bucket("start_tran_date_time"), ["start_tran_date_time"], before=1, after=1)
    at = lambda side: F.try_element_at(side, F.lit(1))["start_tran_date_time"]
    return near.select(
        *rows.columns,
        at("_before").alias("prev_time"),
        seconds_between(F.col("start_tran_date_time"), at("_before")).cast(LongType()).alias("gap_seconds"),
        at("_after").alias("next_time"),
    )


def rolling_item_damage_rows(tran_log: DataFrame, rows_back: int = 4) -> DataFrame:
    """Mean damaged quantity over each item's current and ``rows_back`` preceding damage rows."""
    rows = _damage_rows(tran_log).select("tran_id", "load_ts", "item_number", "start_tran_date_time", "tran_qty")
    order = [F.col(c).asc_nulls_first() for c in DAMAGE_ORDER]
    near = neighbours(rows, ["item_number"], order, day_bucket("start_tran_date_time"), ["tran_qty"], before=rows_back)
    frame = F.concat(F.col("_before")["tran_qty"], F.array("tran_qty"))
    known = F.filter(frame, lambda qty: qty.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("long"), lambda x, qty: x + qty)
    return near.select(
        "tran_id", "load_ts", "item_number", "start_tran_date_time",
        F.try_divide(total.cast(DoubleType()), F.size(known)).alias("avg_qty_5"), F.size(frame).alias("rows_in_frame"),
    )


def trailing_window(
    rows: DataFrame, group_cols: list[str], ts_col: str, seconds: int, value_col: str
) -> DataFrame:
    """Per row: sum of a whole-number ``value_col`` and row count over the group's rows with
    time in [t - seconds, t] (rows at the same instant all count).

    The rows are first summed per instant. Time is cut into slices of ``seconds``, so that a
    frame covers its own slice up to t and the rest of the slice before. Each
    instant therefore enters its own slice, and leaves the next one ``seconds`` later.
    Running totals of what entered and left give every frame in one pass,
    and a task holds one row per instant of two slices, however busy a group is.
    """
    span = seconds * 1_000_000
    timed = rows.withColumn("_t", epoch_micros(F.col(ts_col)))
    instants = timed.groupBy(*group_cols, "_t").agg(
        F.sum(value_col).alias("_v"), F.count(value_col).alias("_n"), F.count(F.lit(1)).alias("_r")
    )
    slice_start = F.col("_t") - F.pmod(F.col("_t"), F.lit(span))
    entering = instants.withColumns({"_slice": slice_start, "_leaves": F.lit(0)})
    leaving = instants.withColumn("_t", F.col("_t") + span).withColumns({"_slice": slice_start, "_leaves": F.lit(1)})
    part = Window.partitionBy(*group_cols, "_slice")
    # what leaves at an instant still counts for the rows at it, so it comes after them
    so_far = part.orderBy("_t", "_leaves").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def framed(value: str) -> Column:
        left = F.when(F.col("_leaves") == 1, F.col(value)).otherwise(0)
        entered = F.when(F.col("_leaves") == 0, F.col(value)).otherwise(0)
        return F.sum(F.coalesce(entered - left, F.lit(0))).over(so_far) + F.sum(F.coalesce(left, F.lit(0))).over(part)

    frames = (
        entering.unionByName(leaving)
        .select(*group_cols, "_t", "_leaves", framed("_v").alias("_sum"), framed("_n").alias("_n"), framed("_r").alias("_rows"))
        .where("_leaves = 0")
        .select(*group_cols, "_t", F.when(F.col("_n") > 0, F.col("_sum")).alias("_sum"), "_rows")
    )
    return _null_safe_join(timed, frames, [*group_cols, "_t"]).drop("_t")


def trailing_24h_site_damage(tran_log: DataFrame) -> DataFrame:
    """Each damage row with its site's damaged units over the preceding 24 hours, itself included."""
    rows = _damage_rows(tran_log).select("tran_id", "load_ts", "wh_id", "start_tran_date_time", "tran_qty")
    out = trailing_window(rows, ["wh_id"], "start_tran_date_time", 86400, "tran_qty")
    return out.select(
        "tran_id",
        "load_ts",
        "wh_id",
        "start_tran_date_time",
        F.col("_sum").cast(LongType()).alias("units_24h"),
        F.col("_rows").cast(LongType()).alias("rows_24h"),
    )


def rolling_7day_site_damage(tran_log: DataFrame, days: int = 7, min_days: int = 3) -> DataFrame:
    """Seven-day rolling damaged units per site and day, shown when at least ``min_days`` days have data.

    The window runs over the per-site daily totals, a table of sites x days.
    """
    daily = (
        _damage_rows(tran_log)
        .groupBy("wh_id", F.to_date("start_tran_date_time").alias("day"))
        .agg(F.coalesce(F.sum("tran_qty"), F.lit(0)).cast(LongType()).alias("units_day"))
    )
    frame = Window.partitionBy("wh_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    counted = daily.withColumn("days_in_window", F.count(F.lit(1)).over(frame).cast(IntegerType())).withColumn(
        "_sum", F.sum("units_day").over(frame)
    )
    return counted.select(
        "wh_id",
        "day",
        "units_day",
        "days_in_window",
        F.when(F.col("days_in_window") >= min_days, F.col("_sum")).cast(LongType()).alias("units_7d"),
    )


def first_last_damage_per_po(tran_log: DataFrame) -> DataFrame:
    """Per order: row count, first, second and last damaged item, first and last time.

    ``min``/``max`` of structs ordered like the rows pick the first and last
    row in one partial aggregation.  The second row is either a copy of the
    first (rows equal on the order are copies) or the smallest row after it,
    found by joining the rows to their order's first row.
    """
    rows = _damage_rows(tran_log).where(F.col("control_number").isNotNull())
    order = F.struct(*[F.col(c) for c in DAMAGE_ORDER])
    keyed = rows.select("control_number", order.alias("_o"), "item_number")
    ends = keyed.groupBy("control_number").agg(
        F.count(F.lit(1)).alias("damage_rows"),
        F.min(F.struct("_o", "item_number")).alias("first"),
        F.max(F.struct("_o", "item_number")).alias("last"),
    )
    after_first = (
        keyed.join(ends.select("control_number", F.col("first._o").alias("_first")), "control_number")
        .groupBy("control_number")
        .agg(
            F.count(F.when(F.col("_o") == F.col("_first"), F.lit(1))).alias("_copies_of_first"),
            F.min(F.when(F.col("_o") > F.col("_first"), F.struct("_o", "item_number"))).alias("_next"),
        )
    )
    second = F.when(F.col("_copies_of_first") >= 2, F.col("first.item_number")).otherwise(F.col("_next.item_number"))
    return ends.join(after_first, "control_number").select(
        "control_number",
        F.col("damage_rows").cast(LongType()),
        F.col("first._o.start_tran_date_time").alias("first_time"),
        F.col("first.item_number").alias("first_item"),
        second.alias("second_item"),
        F.col("last._o.start_tran_date_time").alias("last_time"),
        F.col("last.item_number").alias("last_item"),
    )


# --------------------------------------------------------------------------- ledger rows

LEDGER_ORDER = [
    "start_tran_date_time",
    "inserted_ts",
    "wh_id",
    "po_number",
    "item_number",
    "total_damage_cost",
    "total_units",
]


def _ledger_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in LEDGER_ORDER]


def cumulative_damage_cost(ledger: DataFrame) -> DataFrame:
    """Running totals of units and cost over the whole ledger in event-time order."""
    placed = positions(
        ledger, [], _ledger_order(), day_bucket("start_tran_date_time"), sum_cols=["total_units", "total_damage_cost"]
    )
    return placed.select(
        "wh_id",
        "po_number",
        "item_number",
        "start_tran_date_time",
        "total_damage_cost",
        F.col("_cum_total_units").cast(LongType()).alias("cum_units"),
        F.col("_cum_total_damage_cost").cast(DoubleType()).alias("cum_cost"),
    )


def site_running_count(ledger: DataFrame) -> DataFrame:
    """Each ledger row's place in its site counted from both ends, and the site's running cost."""
    placed = positions(
        ledger, ["wh_id"], _ledger_order(), day_bucket("start_tran_date_time"), sum_cols=["total_damage_cost"]
    )
    return placed.select(
        "wh_id",
        "po_number",
        "item_number",
        "start_tran_date_time",
        "total_damage_cost",
        F.col("_pos").alias("seq"),
        (F.col("_group_rows") - F.col("_pos") - 1).cast(LongType()).alias("seq_desc"),
        F.col("_cum_total_damage_cost").cast(DoubleType()).alias("site_cum_cost"),
    )


def rolling_qty_cost_corr(ledger: DataFrame, rows: int = 10) -> DataFrame:
    """Pearson correlation of units and cost over each site's last ``rows`` ledger rows.

    Null unless the frame is full and both columns vary in it; the ratio is
    a guarded division, so a constant frame gives null rather than an error.
    """
    values = ["total_units", "total_damage_cost"]
    near = neighbours(ledger, ["wh_id"], _ledger_order(), day_bucket("start_tran_date_time"), values, before=rows - 1)
    add = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)

    def centred(name: str) -> Column:
        """Distances from the mean; measured from the row's own value first, so that equal values give zeros."""
        own = F.col(name).cast(DoubleType())
        shifted = F.transform(F.concat(F.col("_before")[name], F.array(name)), lambda v: v.cast(DoubleType()) - own)
        return F.transform(shifted, lambda v: v - add(shifted) / rows)

    x, y = (centred(name) for name in values)
    product = lambda a, b: add(F.zip_with(a, b, lambda p, q: p * q))
    spread = F.sqrt(product(x, x)) * F.sqrt(product(y, y))
    full = F.size("_before") == rows - 1
    return near.select(
        "wh_id", "po_number", "item_number", "start_tran_date_time",
        F.when(full & (spread > 0), F.try_divide(product(x, y), spread)).alias("corr_10"),
    )


def ledger_listing_ordered(ledger: DataFrame) -> DataFrame:
    """The ledger in a fixed order with explicit null placement, numbered from 1."""
    order = [
        F.col("financial_calendar_reporting_year").asc_nulls_first(),
        F.col("financial_calendar_reporting_period").asc_nulls_first(),
        F.col("start_tran_date_time").desc_nulls_last(),
        F.col("wh_id").asc_nulls_first(),
        F.col("po_number").asc_nulls_first(),
        F.col("item_number").asc_nulls_first(),
        F.col("inserted_ts").asc_nulls_first(),
        F.col("total_damage_cost").asc_nulls_first(),
    ]
    buckets = {
        "_b_year": F.col("financial_calendar_reporting_year"),
        "_b_period": F.col("financial_calendar_reporting_period"),
    }
    placed = positions(ledger, [], order, buckets)
    cols = [c for c in ledger.columns]
    return placed.select((F.col("_pos") + 1).alias("position"), *cols).orderBy("position")


def top_damaged_items(tran_log: DataFrame, offset: int = 10, limit: int = 20) -> DataFrame:
    """One page of items ranked by damaged units (descending, then item number).

    The per-item totals are a partial aggregation; the page is a distributed
    top-k (each partition keeps its best ``offset + limit`` rows).
    """
    units = _damage_rows(tran_log).groupBy("item_number").agg(
        F.coalesce(F.sum("tran_qty"), F.lit(0)).cast(LongType()).alias("units")
    )
    page = units.orderBy(F.col("units").desc(), F.col("item_number").asc()).offset(offset).limit(limit)
    ranked = page.withColumn(
        "rank",
        (F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("item_number").asc())) + offset).cast(
            LongType()
        ),
    )
    return ranked.select("item_number", "units", "rank")


def date_spine_site_daily(
    tran_log: DataFrame, warehouses: DataFrame, first: dt.date, last: dt.date, site_type: str = "FC"
) -> DataFrame:
    """Daily damaged units for every site of a type and every day of a range, zeros included.

    The spine is built by expanding each site row into the requested days,
    so its size is sites x days by construction.
    """
    spine = (
        warehouses.where(F.col("type") == site_type)
        .select("wh_id")
        .distinct()
        .select("wh_id", F.explode(F.sequence(date_literal(first), date_literal(last))).alias("day"))
    )
    daily = (
        _damage_rows(tran_log)
        .where(
            (F.col("start_tran_date_time") >= F.lit(first).cast("timestamp_ntz"))
            & (F.col("start_tran_date_time") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
        )
        .groupBy("wh_id", F.to_date("start_tran_date_time").alias("day"))
        .agg(F.sum("tran_qty").alias("units"), F.count(F.lit(1)).alias("damage_rows"))
    )
    return spine.join(daily, ["wh_id", "day"], "left").select(
        "wh_id",
        "day",
        F.coalesce(F.col("units"), F.lit(0)).cast(LongType()).alias("units"),
        F.coalesce(F.col("damage_rows"), F.lit(0)).cast(LongType()).alias("damage_rows"),
    )


# --------------------------------------------------------------------------- jobs


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def damage_gap_lag_job(spark, base_dir: str) -> DataFrame:
    return damage_gap_lag(_tables(spark, base_dir).tran_log)


def rolling_item_damage_rows_job(spark, base_dir: str) -> DataFrame:
    return rolling_item_damage_rows(_tables(spark, base_dir).tran_log)


def trailing_24h_site_damage_job(spark, base_dir: str) -> DataFrame:
    return trailing_24h_site_damage(_tables(spark, base_dir).tran_log)


def rolling_7day_site_damage_job(spark, base_dir: str) -> DataFrame:
    return rolling_7day_site_damage(_tables(spark, base_dir).tran_log)


def first_last_damage_per_po_job(spark, base_dir: str) -> DataFrame:
    return first_last_damage_per_po(_tables(spark, base_dir).tran_log)


def cumulative_damage_cost_job(spark, base_dir: str) -> DataFrame:
    return cumulative_damage_cost(_tables(spark, base_dir).damage_ledger)


def site_running_count_job(spark, base_dir: str) -> DataFrame:
    return site_running_count(_tables(spark, base_dir).damage_ledger)


def rolling_qty_cost_corr_job(spark, base_dir: str) -> DataFrame:
    return rolling_qty_cost_corr(_tables(spark, base_dir).damage_ledger)


def ledger_listing_ordered_job(spark, base_dir: str) -> DataFrame:
    return ledger_listing_ordered(_tables(spark, base_dir).damage_ledger)


def top_damaged_items_job(spark, base_dir: str) -> DataFrame:
    return top_damaged_items(_tables(spark, base_dir).tran_log)


def date_spine_site_daily_job(spark, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return date_spine_site_daily(t.tran_log, t.warehouses, dt.date(2025, 6, 1), dt.date(2025, 6, 30))


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

DAMAGE_GAP_LAG_SQL = """
SELECT tran_id, load_ts, wh_id, item_number, start_tran_date_time,
    lag(start_tran_date_time) OVER w AS prev_time,
    CAST(epoch(start_tran_date_time) - epoch(lag(start_tran_date_time) OVER w) AS BIGINT) AS gap_seconds,
    lead(start_tran_date_time) OVER w AS next_time
FROM tran_log WHERE tran_type = '183'
WINDOW w AS (PARTITION BY wh_id, item_number ORDER BY start_tran_date_time, tran_id, load_ts)
"""

ROLLING_ITEM_DAMAGE_ROWS_SQL = """
SELECT tran_id, load_ts, item_number, start_tran_date_time,
    CAST(avg(tran_qty) OVER w AS DOUBLE) AS avg_qty_5, CAST(count(*) OVER w AS INTEGER) AS rows_in_frame
FROM tran_log WHERE tran_type = '183'
WINDOW w AS (PARTITION BY item_number ORDER BY start_tran_date_time, tran_id, load_ts
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

TRAILING_24H_SITE_DAMAGE_SQL = """
SELECT tran_id, load_ts, wh_id, start_tran_date_time,
    CAST(sum(tran_qty) OVER w AS BIGINT) AS units_24h, CAST(count(*) OVER w AS BIGINT) AS rows_24h
FROM tran_log WHERE tran_type = '183'
WINDOW w AS (PARTITION BY wh_id ORDER BY start_tran_date_time
             RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
"""

ROLLING_7DAY_SITE_DAMAGE_SQL = """
WITH d AS (
    SELECT wh_id, CAST(start_tran_date_time AS DATE) AS day, CAST(coalesce(sum(tran_qty), 0) AS BIGINT) AS units_day
    FROM tran_log WHERE tran_type = '183' GROUP BY ALL
)
SELECT wh_id, day, units_day, CAST(count(*) OVER w AS INTEGER) AS days_in_window,
    CASE WHEN count(*) OVER w >= 3 THEN CAST(sum(units_day) OVER w AS BIGINT) END AS units_7d
FROM d
WINDOW w AS (PARTITION BY wh_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

FIRST_LAST_DAMAGE_PER_PO_SQL = """
WITH r AS (
    SELECT control_number, item_number, start_tran_date_time,
        row_number() OVER (PARTITION BY control_number ORDER BY start_tran_date_time, tran_id, load_ts) AS rn,
        row_number() OVER (PARTITION BY control_number ORDER BY start_tran_date_time DESC, tran_id DESC, load_ts DESC) AS rd
    FROM tran_log WHERE tran_type = '183' AND control_number IS NOT NULL
)
SELECT control_number, CAST(count(*) AS BIGINT) AS damage_rows,
    max(start_tran_date_time) FILTER (WHERE rn = 1) AS first_time,
    max(item_number) FILTER (WHERE rn = 1) AS first_item,
    max(item_number) FILTER (WHERE rn = 2) AS second_item,
    max(start_tran_date_time) FILTER (WHERE rd = 1) AS last_time,
    max(item_number) FILTER (WHERE rd = 1) AS last_item
FROM r GROUP BY control_number
"""

_LEDGER_ORDER_SQL = "start_tran_date_time, inserted_ts, wh_id, po_number, item_number, total_damage_cost, total_units"

CUMULATIVE_DAMAGE_COST_SQL = f"""
SELECT wh_id, po_number, item_number, start_tran_date_time, total_damage_cost,
    CAST(sum(total_units) OVER w AS BIGINT) AS cum_units, CAST(sum(total_damage_cost) OVER w AS DOUBLE) AS cum_cost
FROM damage_ledger
WINDOW w AS (ORDER BY {_LEDGER_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SITE_RUNNING_COUNT_SQL = f"""
SELECT wh_id, po_number, item_number, start_tran_date_time, total_damage_cost,
    CAST(row_number() OVER w - 1 AS BIGINT) AS seq,
    CAST(count(*) OVER (PARTITION BY wh_id) - row_number() OVER w AS BIGINT) AS seq_desc,
    CAST(sum(total_damage_cost) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS site_cum_cost
FROM damage_ledger
WINDOW w AS (PARTITION BY wh_id ORDER BY {_LEDGER_ORDER_SQL})
"""

ROLLING_QTY_COST_CORR_SQL = f"""
SELECT wh_id, po_number, item_number, start_tran_date_time,
    CASE WHEN count(*) OVER w = 10 AND var_pop(total_units) OVER w > 0 AND var_pop(total_damage_cost) OVER w > 0
         THEN corr(total_units, total_damage_cost) OVER w END AS corr_10
FROM damage_ledger
WINDOW w AS (PARTITION BY wh_id ORDER BY {_LEDGER_ORDER_SQL} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

LEDGER_LISTING_ORDERED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY financial_calendar_reporting_year ASC NULLS FIRST,
        financial_calendar_reporting_period ASC NULLS FIRST, start_tran_date_time DESC NULLS LAST,
        wh_id, po_number, item_number, inserted_ts, total_damage_cost) AS BIGINT) AS position, *
FROM damage_ledger
"""

TOP_DAMAGED_ITEMS_SQL = """
WITH u AS (
    SELECT item_number, CAST(coalesce(sum(tran_qty), 0) AS BIGINT) AS units FROM tran_log WHERE tran_type = '183' GROUP BY ALL
), r AS (
    SELECT item_number, units, CAST(row_number() OVER (ORDER BY units DESC, item_number) AS BIGINT) AS rank FROM u
)
SELECT * FROM r WHERE rank BETWEEN 11 AND 30
"""

DATE_SPINE_SITE_DAILY_SQL = """
WITH s AS (SELECT DISTINCT wh_id FROM warehouses WHERE type = 'FC'),
d AS (SELECT CAST(day AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) r(day)),
u AS (
    SELECT wh_id, CAST(start_tran_date_time AS DATE) AS day, sum(tran_qty) AS units, count(*) AS damage_rows
    FROM tran_log WHERE tran_type = '183' GROUP BY ALL
)
SELECT s.wh_id, d.day, CAST(coalesce(u.units, 0) AS BIGINT) AS units, CAST(coalesce(u.damage_rows, 0) AS BIGINT) AS damage_rows
FROM s CROSS JOIN d LEFT JOIN u ON u.wh_id = s.wh_id AND u.day = d.day
"""
