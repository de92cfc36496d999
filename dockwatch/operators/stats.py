"""Statistics, binning, resampling and sampling over transactions, orders and the ledger.

All aggregates here are built-in and partially aggregated on the map side;
the exact median ranks only the values near the middle of a group, and the
approximate quantiles use Spark's mergeable sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from dockwatch.functions.scalars import epoch_micros, epoch_seconds, seconds_between
from dockwatch.schemas import LEDGER_KEY

COST_BAND_EDGES = [0.0, 1000.0, 2500.0, 5000.0, 10000.0, 100000.0]


def _damage_rows(tran_log: DataFrame) -> DataFrame:
    return tran_log.where(F.col("tran_type") == "183")


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of the non-null values of each group, as ``median``.

    A mergeable sketch first gives two values that enclose the median (its rank
    error is fifty times smaller than their distance from the middle). Everything
    below them is only counted, so one task ranks about a hundredth of a group.
    """
    rows = rows.where(F.col(value).isNotNull())
    around = rows.groupBy(F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_total"), F.percentile_approx(value, [0.495, 0.505], 10_000).alias("_around")
    )
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    near = (
        counts.join(around, F.col(group).eqNullSafe(F.col("_group")))
        .where(F.col(value) <= F.col("_around")[1])
        .groupBy(group, "_total", F.when(F.col(value) >= F.col("_around")[0], F.col(value)).alias("_value"))
        .agg(F.sum("_n").alias("_n"))
    )
    last = F.sum("_n").over(Window.partitionBy(group).orderBy(F.col("_value").asc_nulls_first()))
    ranked = near.withColumn("_last", last)

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col("_value").cast(DoubleType())))

    half = F.floor(F.col("_total") / 2)
    return ranked.groupBy(group).agg(((at(F.ceil(F.col("_total") / 2)) + at(half + 1)) / 2).alias("median"))


def site_median_damage_cost(ledger: DataFrame) -> DataFrame:
    """Median recorded incident cost per site and the number of costs it rests on."""
    counts = ledger.where(F.col("total_damage_cost").isNotNull()).groupBy("wh_id").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_medians(ledger, "wh_id", "total_damage_cost").withColumnRenamed("wh_id", "_site")
    return counts.join(medians, F.col("wh_id").eqNullSafe(F.col("_site"))).select("wh_id", "n", F.col("median").alias("median_cost"))


def damage_qty_quantiles(tran_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of damaged quantity per site (values that occur)."""
    q = F.percentile_approx("tran_qty", [0.5, 0.9, 0.99], accuracy)
    per_site = (
        _damage_rows(tran_log)
        .where(F.col("tran_qty").isNotNull())
        .groupBy("wh_id")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("n"), q.alias("_q"))
    )
    return per_site.select(
        "wh_id",
        "n",
        *[F.col("_q")[i].cast(LongType()).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def pearson(x: F.Column, y: F.Column, n: F.Column) -> F.Column:
    """Pearson correlation from population moments; null when n < 2 or a side is constant."""
    cov = F.covar_pop(x, y)
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), F.try_divide(cov, sx * sy))


def qty_cost_correlation(ledger: DataFrame) -> DataFrame:
    """Per site: pairs with both values, Pearson correlation and sample covariance of units and cost."""
    both = F.col("total_units").isNotNull() & F.col("total_damage_cost").isNotNull()
    x = F.when(both, F.col("total_units").cast(DoubleType()))
    y = F.when(both, F.col("total_damage_cost"))
    n = F.count(x)
    return ledger.groupBy("wh_id").agg(
        n.cast(LongType()).alias("n"),
        pearson(x, y, n).cast(DoubleType()).alias("corr"),
        F.when(n >= 2, F.covar_samp(x, y)).cast(DoubleType()).alias("cov"),
    )


def hourly_damage_resample(tran_log: DataFrame) -> DataFrame:
    """Damaged quantity per site and clock hour: sum, mean, median, minimum and maximum."""
    hour = F.date_trunc("hour", F.col("start_tran_date_time").cast("timestamp")).cast("timestamp_ntz")
    return (
        _damage_rows(tran_log)
        .where(F.col("tran_qty").isNotNull())
        .groupBy("wh_id", hour.alias("hour_start"))
        .agg(
            F.sum("tran_qty").cast(LongType()).alias("sum_qty"),
            F.avg("tran_qty").cast(DoubleType()).alias("mean_qty"),
            F.median("tran_qty").cast(DoubleType()).alias("median_qty"),
            F.min("tran_qty").cast(LongType()).alias("min_qty"),
            F.max("tran_qty").cast(LongType()).alias("max_qty"),
        )
    )


def bin_index(value: F.Column, edges: list[float], right: bool = True) -> F.Column:
    """0-based bin of ``value`` for right-closed (a, b] (or left-closed [a, b)) bins; null outside."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    if right:
        below = F.size(F.filter(arr, lambda e: e < value))
        inside = (value > F.lit(edges[0])) & (value <= F.lit(edges[-1]))
    else:
        below = F.size(F.filter(arr, lambda e: e <= value))
        inside = (value >= F.lit(edges[0])) & (value < F.lit(edges[-1]))
    return F.when(inside, below - 1).cast(IntegerType())


def damage_cost_bands(ledger: DataFrame, edges: list[float] = COST_BAND_EDGES) -> DataFrame:
    """Recorded incidents per cost band (right-closed); costs outside all bands form the null band."""
    arr = F.array(*[F.lit(float(e)) for e in edges])
    banded = ledger.select(bin_index(F.col("total_damage_cost"), edges).alias("band"))
    counts = banded.groupBy("band").agg(F.count(F.lit(1)).cast(LongType()).alias("rows"))
    return counts.select(
        "band",
        F.when(F.col("band").isNotNull(), F.element_at(arr, F.col("band") + 1)).alias("lower"),
        F.when(F.col("band").isNotNull(), F.element_at(arr, F.col("band") + 2)).alias("upper"),
        "rows",
    )


SKETCH_SIZE = 1000  # ranks are right within about 0.3 % then
COPY_KEY = ["tran_id", "load_ts", "wh_id"]  # rows that agree on these are copies


def drawn(tran_log: DataFrame, fraction: Column, seed: int) -> DataFrame:
    """Rows drawn with probability ``fraction`` by a hash of seed, transaction, landing time and copy.

    The draw depends on the rows alone, not on files or partitions. First copies are
    drawn where they lie. Further ones are drawn from the counts of repeated keys,
    and only the rows of these keys are numbered.
    """
    draw = lambda copy: F.pmod(F.xxhash64(F.lit(seed), "tran_id", "load_ts", copy), F.lit(1 << 40)) / F.lit(1 << 40)
    number = F.row_number().over(Window.partitionBy(*COPY_KEY).orderBy(F.xxhash64(*tran_log.columns))) - 1
    first = tran_log.where(draw(F.lit(0)) < fraction).withColumn("_copy", number).where("_copy = 0")
    repeated = tran_log.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).cast("int").alias("_n")).where("_n > 1")
    wanted = (
        repeated.select(*COPY_KEY, F.explode(F.sequence(F.lit(1), F.col("_n") - 1)).alias("_copy"))
        .where(draw(F.col("_copy")) < fraction)
        .groupBy(*COPY_KEY)
        .agg(F.collect_set("_copy").alias("_wanted"))
    )
    further = tran_log.join(wanted, COPY_KEY).withColumn("_copy", number).where(F.array_contains("_wanted", F.col("_copy")))
    return first.select(*tran_log.columns).unionByName(further.select(*tran_log.columns))


def sample_tran_log(tran_log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same rows for the same seed."""
    if fraction >= 1.0:
        return tran_log
    return drawn(tran_log, F.lit(fraction), seed)


DEFAULT_SITE_FRACTIONS = {"FC01": 0.1, "FC02": 0.5, "DC01": 1.0}


def stratified_sample_by_site(
    tran_log: DataFrame, fractions: dict[str, float] = DEFAULT_SITE_FRACTIONS, seed: int = 42
) -> DataFrame:
    """A separate sampling fraction per listed site; rows of unlisted sites never appear."""
    fraction = F.lit(None).cast("double")
    for site, share in fractions.items():
        fraction = F.when(F.col("wh_id") == site, F.lit(float(share))).otherwise(fraction)
    return drawn(tran_log.where(F.col("wh_id").isin(list(fractions))), fraction, seed)


def exact_sample(rows: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows, each with the same chance, or all if there are fewer; ``key`` is unique.

    A hash of seed and key puts the rows in a random order. Counts of ranges of hashes tell
    which range the n-th row is in. Smaller hashes are taken whole, and only that range is
    sorted. The same seed gives the same rows, however they are divided.
    """
    drawn_at = F.xxhash64(F.lit(seed), key)
    bucket = F.shiftrightunsigned(drawn_at, 48)
    counts = rows.groupBy(bucket.alias("bucket")).count().orderBy("bucket").collect()  # 65,536 rows at most
    taken = 0
    for at, count in counts:
        if taken + count > n:
            rest = rows.where(bucket == at).orderBy(F.shiftrightunsigned(drawn_at, 1), key).limit(n - taken)
            return rows.where(bucket < at).unionByName(rest)
        taken += count
    return rows


def recount_sample(tran_log: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` damage transactions drawn at random, each as it landed first."""
    kinds = tran_log.groupBy("tran_id").agg(F.min_by("tran_type", "load_ts").alias("tran_type"))
    chosen = exact_sample(kinds.where(F.col("tran_type") == "183").select("tran_id"), "tran_id", n, seed)
    landings = tran_log.join(chosen, "tran_id", "left_semi")
    return landings.groupBy("tran_id").agg(F.min_by(F.struct(*tran_log.columns), "load_ts").alias("row")).select("row.*")


def site_day_sketches(tran_log: DataFrame) -> DataFrame:
    """(wh_id, day, n, sketch): the damaged quantities of each site and day as a mergeable KLL sketch."""
    rows = _damage_rows(tran_log).where(F.col("tran_qty").isNotNull())
    return rows.groupBy("wh_id", F.to_date("start_tran_date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("tran_qty", SKETCH_SIZE).alias("sketch")
    )


def merged_quantiles(sketches: DataFrame, *period: str, targets: dict[str, float] = {"p50": 0.5, "p90": 0.9, "p99": 0.99}) -> DataFrame:
    """Quantiles of any set of days per ``period``, from their sketches alone."""
    merged = sketches.groupBy(*period).agg(F.sum("n").cast(LongType()).alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("_s"))
    return merged.select(*period, "n", *(F.kll_sketch_get_quantile_bigint("_s", F.lit(q)).alias(name) for name, q in targets.items()))


def period_damage_quantiles(sketches: DataFrame, fiscal_calendar: DataFrame) -> DataFrame:
    """Damaged-quantity quantiles per site and fiscal period; days that the calendar lacks have no period."""
    days = fiscal_calendar.select(
        F.col("common_date_dttm").alias("day"),
        F.col("financial_calendar_reporting_year").alias("fiscal_year"),
        F.col("financial_calendar_reporting_period").alias("fiscal_period"),
    )
    return merged_quantiles(sketches.join(days, "day", "left"), "wh_id", "fiscal_year", "fiscal_period")


def ledger_notification_latency(ledger: DataFrame, acks: DataFrame) -> DataFrame:
    """Per site: incidents, how many were acknowledged as sent, and the seconds from event to first acknowledgement."""
    first = acks.groupBy(*LEDGER_KEY).agg(F.min("notified_ts").alias("notified_ts"))
    waits = (
        ledger.select(*LEDGER_KEY)
        .distinct()
        .join(first, LEDGER_KEY, "left")
        .select("wh_id", seconds_between(F.col("notified_ts"), F.col("start_tran_date_time")).alias("seconds"))
    )
    sites = waits.groupBy("wh_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("seconds").alias("acknowledged"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_medians(waits, "wh_id", "seconds").withColumnRenamed("median", "median_seconds")
    return sites.join(medians, "wh_id", "left").select(
        "wh_id", "incidents", "acknowledged", "mean_seconds", "median_seconds", "max_seconds"
    )


def reconcile_lag_stats(po_headers: DataFrame) -> DataFrame:
    """Per vendor: order count, mean creation time, mean time to reconcile, spread of creation times.

    The mean time is an exact decimal mean of epoch microseconds, truncated.
    """
    micros = epoch_micros(F.col("document_created_dttm")).cast(DecimalType(38, 0))
    lag = seconds_between(F.col("document_ready_to_reconcile_dttm"), F.col("document_created_dttm")).cast(DoubleType())
    per_vendor = po_headers.groupBy("vendor_key").agg(
        F.count(F.lit(1)).cast(LongType()).alias("orders"),
        F.sum(micros).alias("_sum_micros"),
        F.count(micros).alias("_n_micros"),
        F.avg(lag).cast(DoubleType()).alias("mean_lag_seconds"),
        F.stddev_samp(epoch_seconds(F.col("document_created_dttm")).cast(DoubleType())).alias("std_created_seconds"),
    )
    mean_micros = F.floor(F.col("_sum_micros") / F.col("_n_micros")).cast(LongType())
    return per_vendor.select(
        "vendor_key",
        "orders",
        F.timestamp_micros(mean_micros).cast("timestamp_ntz").alias("mean_created"),
        "mean_lag_seconds",
        F.col("std_created_seconds").cast(DoubleType()),
    )


# --------------------------------------------------------------------------- jobs


def _tables(spark, base_dir):
    from dockwatch.sources.tables import Tables

    return Tables(spark, base_dir)


def site_median_damage_cost_job(spark, base_dir: str) -> DataFrame:
    return site_median_damage_cost(_tables(spark, base_dir).damage_ledger)


def damage_qty_quantiles_job(spark, base_dir: str) -> DataFrame:
    return damage_qty_quantiles(_tables(spark, base_dir).tran_log)


def qty_cost_correlation_job(spark, base_dir: str) -> DataFrame:
    return qty_cost_correlation(_tables(spark, base_dir).damage_ledger)


def hourly_damage_resample_job(spark, base_dir: str) -> DataFrame:
    return hourly_damage_resample(_tables(spark, base_dir).tran_log)


def damage_cost_bands_job(spark, base_dir: str) -> DataFrame:
    return damage_cost_bands(_tables(spark, base_dir).damage_ledger)


def sample_tran_log_job(spark, base_dir: str) -> DataFrame:
    return sample_tran_log(_tables(spark, base_dir).tran_log)


def stratified_sample_by_site_job(spark, base_dir: str) -> DataFrame:
    return stratified_sample_by_site(_tables(spark, base_dir).tran_log)


def ledger_notification_latency_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return ledger_notification_latency(read_table(spark, base_dir, "damage_ledger"), read_table(spark, base_dir, "alert_acks"))


def reconcile_lag_stats_job(spark, base_dir: str) -> DataFrame:
    return reconcile_lag_stats(_tables(spark, base_dir).po_headers)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

SITE_MEDIAN_DAMAGE_COST_SQL = """
SELECT wh_id, CAST(count(*) AS BIGINT) AS n, CAST(median(total_damage_cost) AS DOUBLE) AS median_cost
FROM damage_ledger WHERE total_damage_cost IS NOT NULL GROUP BY wh_id
"""

QTY_COST_CORRELATION_SQL = """
SELECT wh_id,
    CAST(count(*) FILTER (WHERE total_units IS NOT NULL AND total_damage_cost IS NOT NULL) AS BIGINT) AS n,
    CASE WHEN count(*) FILTER (WHERE total_units IS NOT NULL AND total_damage_cost IS NOT NULL) >= 2
          AND var_pop(total_units) > 0 AND var_pop(total_damage_cost) > 0
         THEN corr(total_units, total_damage_cost) END AS corr,
    CASE WHEN count(*) FILTER (WHERE total_units IS NOT NULL AND total_damage_cost IS NOT NULL) >= 2
         THEN covar_samp(total_units, total_damage_cost) END AS cov
FROM damage_ledger GROUP BY wh_id
"""

HOURLY_DAMAGE_RESAMPLE_SQL = """
SELECT wh_id, date_trunc('hour', start_tran_date_time) AS hour_start,
    CAST(sum(tran_qty) AS BIGINT) AS sum_qty, CAST(avg(tran_qty) AS DOUBLE) AS mean_qty,
    CAST(median(tran_qty) AS DOUBLE) AS median_qty, min(tran_qty) AS min_qty, max(tran_qty) AS max_qty
FROM tran_log WHERE tran_type = '183' AND tran_qty IS NOT NULL
GROUP BY wh_id, date_trunc('hour', start_tran_date_time)
"""

DAMAGE_COST_BANDS_SQL = """
WITH b AS (
    SELECT CASE
        WHEN total_damage_cost > 0 AND total_damage_cost <= 1000 THEN 0
        WHEN total_damage_cost > 1000 AND total_damage_cost <= 2500 THEN 1
        WHEN total_damage_cost > 2500 AND total_damage_cost <= 5000 THEN 2
        WHEN total_damage_cost > 5000 AND total_damage_cost <= 10000 THEN 3
        WHEN total_damage_cost > 10000 AND total_damage_cost <= 100000 THEN 4
    END AS band
    FROM damage_ledger
)
SELECT band,
    CAST([0, 1000, 2500, 5000, 10000, 100000][band + 1] AS DOUBLE) AS lower,
    CAST([0, 1000, 2500, 5000, 10000, 100000][band + 2] AS DOUBLE) AS upper,
    CAST(count(*) AS BIGINT) AS rows
FROM b GROUP BY band
"""

RECONCILE_LAG_STATS_SQL = """
SELECT vendor_key, CAST(count(*) AS BIGINT) AS orders,
    make_timestamp(CAST(floor(sum(CAST(epoch_us(document_created_dttm) AS HUGEINT)) / count(document_created_dttm)) AS BIGINT)) AS mean_created,
    avg(CAST(epoch(document_ready_to_reconcile_dttm) - epoch(document_created_dttm) AS DOUBLE)) AS mean_lag_seconds,
    stddev_samp(CAST(epoch(document_created_dttm) AS DOUBLE)) AS std_created_seconds
FROM po_headers GROUP BY vendor_key
"""

LEDGER_NOTIFICATION_LATENCY_SQL = """
WITH i AS (SELECT DISTINCT wh_id, po_number, item_number, start_tran_date_time FROM damage_ledger),
a AS (SELECT wh_id, po_number, item_number, start_tran_date_time, min(notified_ts) AS sent FROM alert_acks GROUP BY ALL),
w AS (
    SELECT wh_id, date_diff('second', start_tran_date_time, sent) AS s
    FROM i LEFT JOIN a USING (wh_id, po_number, item_number, start_tran_date_time)
)
SELECT wh_id, count(*) AS incidents, count(s) AS acknowledged, avg(s) AS mean_seconds, median(s)::DOUBLE AS median_seconds,
    max(s) AS max_seconds
FROM w GROUP BY wh_id
"""


def recount_sample_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return recount_sample(read_table(spark, base_dir, "tran_log"))
