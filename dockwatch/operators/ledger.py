"""The incident ledger: what to append, what is pending, and table changes on it.

The ledger is append-only.  Sending an alert does not update rows in place:
the sent keys are appended to an acknowledgement table and the flag is
derived from it (``apply_acknowledgements``).  Every change below returns a
new DataFrame that callers write as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import ts_literal
from dockwatch.schemas import INCIDENT_COLUMNS, LEDGER_COLUMNS, LEDGER_KEY, PENDING_COLUMNS


def is_pending(threshold: float) -> F.Column:
    """Unsent (flag exactly false; null is not false) and costing at least ``threshold``."""
    return (F.col("email_notified") == F.lit(False)) & (F.col("total_damage_cost") >= F.lit(threshold))


def pending_alerts(ledger: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Unsent ledger rows costing at least the notification threshold, of any age."""
    return ledger.where(is_pending(threshold)).select(*PENDING_COLUMNS)


def pending_summary(ledger: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """One row: how many rows are pending and their total cost (0.0 when none)."""
    return ledger.where(is_pending(threshold)).agg(
        F.count(F.lit(1)).cast(LongType()).alias("pending_count"),
        F.coalesce(F.sum("total_damage_cost"), F.lit(0.0)).cast(DoubleType()).alias("pending_total"),
    )


def recent_alerts(ledger: DataFrame, as_of: dt.datetime, window: dt.timedelta) -> DataFrame:
    """Ledger rows with an event time in the last ``window`` (no upper bound), flag ignored."""
    return ledger.where(F.col("start_tran_date_time") >= ts_literal(as_of - window)).select(*LEDGER_COLUMNS)


def ledger_append_new(incidents: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Detected incidents whose four-column key is not recorded yet, shaped as ledger rows.

    A recorded key keeps its first totals; two new rows sharing a key (they
    differ in date or fiscal fields) are both appended.
    """
    recorded = ledger.select(*LEDGER_KEY)
    new = incidents.join(recorded, LEDGER_KEY, "left_anti")
    return new.select(
        *[F.col(c) for c in LEDGER_COLUMNS if c in INCIDENT_COLUMNS],
        F.lit(False).alias("email_notified"),
        ts_literal(as_of).alias("inserted_ts"),
    ).select(*LEDGER_COLUMNS)


def mark_notified(pending: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Acknowledgements for the keys that were sent: one row per distinct key."""
    return pending.select(*LEDGER_KEY).distinct().withColumn("notified_ts", ts_literal(as_of))


def apply_acknowledgements(ledger: DataFrame, acks: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """The ledger with the flag set on pending rows whose key was acknowledged.

    Other rows keep their flag, null included.  Applying the same
    acknowledgements twice gives the same result.
    """
    sent = acks.select(*LEDGER_KEY).distinct().withColumn("_sent", F.lit(True))
    joined = ledger.join(sent, LEDGER_KEY, "left")
    flag = F.when(is_pending(threshold) & F.col("_sent"), F.lit(True)).otherwise(F.col("email_notified"))
    return joined.select(*[flag.alias(c) if c == "email_notified" else F.col(c) for c in LEDGER_COLUMNS])


def ledger_purge(ledger: DataFrame, as_of: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """Remaining rows after deleting notified rows older than the retention; unsent rows always stay."""
    expired = (F.col("email_notified") == F.lit(True)) & (F.col("start_tran_date_time") < ts_literal(as_of - retention))
    return ledger.where(~F.coalesce(expired, F.lit(False))).select(*LEDGER_COLUMNS)


def ledger_first_write(ledger: DataFrame) -> DataFrame:
    """One row per key: the first recorded one.

    Order: earliest inserted_ts, then lowest cost, then lowest units, then
    false before true before null flag.  ``min(struct(...))`` picks it in one
    partial aggregation, so a key recorded many times never gathers in one task.
    """
    flag_rank = F.coalesce(F.col("email_notified").cast("int"), F.lit(2))
    others = [c for c in LEDGER_COLUMNS if c not in LEDGER_KEY]
    first = ledger.groupBy(*LEDGER_KEY).agg(
        F.min(
            F.struct(
                F.col("inserted_ts").alias("_k1"),
                F.col("total_damage_cost").alias("_k2"),
                F.col("total_units").alias("_k3"),
                flag_rank.alias("_k4"),
                *[F.col(c) for c in others],
            )
        ).alias("_first")
    )
    return first.select(*[F.col(c) if c in LEDGER_KEY else F.col(f"_first.{c}").alias(c) for c in LEDGER_COLUMNS])


def ledger_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Keys recorded more than once and how far their totals disagree."""
    return (
        ledger.groupBy(*LEDGER_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("total_damage_cost").alias("distinct_costs"),
            F.min("total_damage_cost").alias("min_cost"),
            F.max("total_damage_cost").alias("max_cost"),
            F.min("inserted_ts").alias("first_inserted"),
        )
        .where(F.col("rows") > 1)
    )


def ledger_reconcile(incidents: DataFrame, ledger: DataFrame, cfg: DetectionConfig) -> DataFrame:
    """Key-by-key comparison of fresh detections with recorded rows in the look-back window."""
    detected = incidents.groupBy(*LEDGER_KEY).agg(F.sum("total_damage_cost").alias("detected_cost"))
    recorded = (
        ledger.where(F.col("start_tran_date_time") >= ts_literal(cfg.since))
        .groupBy(*LEDGER_KEY)
        .agg(F.sum("total_damage_cost").alias("ledger_cost"), F.count(F.lit(1)).alias("ledger_rows"))
        .withColumn("_recorded", F.lit(True))
    )
    both = detected.withColumn("_detected", F.lit(True)).join(recorded, LEDGER_KEY, "full_outer")
    status = (
        F.when(F.col("_detected") & F.col("_recorded"), F.lit("both"))
        .when(F.col("_detected"), F.lit("detected_only"))
        .otherwise(F.lit("ledger_only"))
    )
    return both.select(
        *LEDGER_KEY,
        F.col("detected_cost").cast(DoubleType()),
        F.col("ledger_cost").cast(DoubleType()),
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast(LongType()).alias("ledger_rows"),
        status.alias("status"),
    )


def all_incident_keys(ledger: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every distinct incident key recorded or detected now."""
    return ledger.select(*LEDGER_KEY).unionByName(incidents.select(*LEDGER_KEY)).distinct()


def concat_ledger_detections(ledger: DataFrame, incidents: DataFrame) -> DataFrame:
    """Recorded rows and fresh detections stacked by column name, marked by source."""
    recorded = ledger.select(F.lit("ledger").alias("source"), *LEDGER_COLUMNS)
    detected = incidents.select(F.lit("detected").alias("source"), *INCIDENT_COLUMNS)
    stacked = recorded.unionByName(detected, allowMissingColumns=True)
    return stacked.select(
        "source",
        *[
            F.col(c).cast(BooleanType()).alias(c) if c == "email_notified" else F.col(c)
            for c in LEDGER_COLUMNS
        ],
    )


# --------------------------------------------------------------------------- jobs


def _ledger(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return read_table(spark, base_dir, "damage_ledger")


def pending_alerts_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return pending_alerts(_ledger(spark, base_dir), cfg.notify_threshold)


def pending_summary_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return pending_summary(_ledger(spark, base_dir), cfg.notify_threshold)


def recent_alerts_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    return recent_alerts(_ledger(spark, base_dir), cfg.as_of, cfg.recent_window)


def ledger_duplicate_keys_job(spark, base_dir: str) -> DataFrame:
    return ledger_duplicate_keys(_ledger(spark, base_dir))


def ledger_reconcile_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    from dockwatch.operators.damage import damage_incidents
    from dockwatch.sources.tables import Tables

    t = Tables(spark, base_dir)
    return ledger_reconcile(damage_incidents(t, cfg), t.damage_ledger, cfg)


def all_incident_keys_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    from dockwatch.operators.damage import damage_incidents
    from dockwatch.sources.tables import Tables

    t = Tables(spark, base_dir)
    return all_incident_keys(t.damage_ledger, damage_incidents(t, cfg))


def concat_ledger_detections_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    from dockwatch.operators.damage import damage_incidents
    from dockwatch.sources.tables import Tables

    t = Tables(spark, base_dir)
    return concat_ledger_detections(t.damage_ledger, damage_incidents(t, cfg))


def _versioned(spark, df: DataFrame, label: str) -> DataFrame:
    from dockwatch.schemas import DAMAGE_LEDGER
    from dockwatch.session import new_run_dir
    from dockwatch.sources.ledger_store import write_version

    return write_version(df, new_run_dir(spark, label), DAMAGE_LEDGER)


def ledger_flag_update_job(spark, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """A new ledger version with the flag set on the acknowledged pending rows."""
    ledger = _ledger(spark, base_dir)
    acks = mark_notified(pending_alerts(ledger, cfg.notify_threshold), cfg.as_of)
    return _versioned(spark, apply_acknowledgements(ledger, acks, cfg.notify_threshold), "ledger-flagged")


def ledger_purge_job(
    spark, base_dir: str, cfg: DetectionConfig = DetectionConfig(), retention: dt.timedelta = dt.timedelta(days=365)
) -> DataFrame:
    return _versioned(spark, ledger_purge(_ledger(spark, base_dir), cfg.as_of, retention), "ledger-purged")


def ledger_first_write_job(spark, base_dir: str) -> DataFrame:
    return _versioned(spark, ledger_first_write(_ledger(spark, base_dir)), "ledger-compacted")


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

_LEDGER_SELECT = """wh_id, po_number, item_number, financial_calendar_reporting_year,
    financial_calendar_reporting_period, start_tran_date, start_tran_date_time, total_units,
    total_damage_cost"""

PENDING_ALERTS_SQL = f"""
SELECT {_LEDGER_SELECT}, inserted_ts FROM damage_ledger
WHERE email_notified = false AND total_damage_cost >= 1000
"""

PENDING_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS pending_count, CAST(coalesce(sum(total_damage_cost), 0.0) AS DOUBLE) AS pending_total
FROM damage_ledger WHERE email_notified = false AND total_damage_cost >= 1000
"""

RECENT_ALERTS_SQL = """
SELECT * FROM damage_ledger WHERE start_tran_date_time >= TIMESTAMP '2025-06-30 23:55:00'
"""

MARK_NOTIFIED_SQL = """
SELECT DISTINCT wh_id, po_number, item_number, start_tran_date_time,
    TIMESTAMP '2025-07-01 00:00:00' AS notified_ts
FROM damage_ledger WHERE email_notified = false AND total_damage_cost >= 1000
"""

LEDGER_FLAG_UPDATE_SQL = f"""
SELECT {_LEDGER_SELECT},
    CASE WHEN email_notified = false AND total_damage_cost >= 1000 THEN true ELSE email_notified END AS email_notified,
    inserted_ts
FROM damage_ledger
"""

LEDGER_PURGE_SQL = """
SELECT * FROM damage_ledger
WHERE NOT coalesce(email_notified = true AND start_tran_date_time < TIMESTAMP '2024-07-01 00:00:00', false)
"""

LEDGER_FIRST_WRITE_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY wh_id, po_number, item_number, start_tran_date_time
        ORDER BY inserted_ts, total_damage_cost, total_units,
                 CASE WHEN email_notified = false THEN 0 WHEN email_notified = true THEN 1 ELSE 2 END
    ) AS rn
    FROM damage_ledger
) WHERE rn = 1
"""

LEDGER_DUPLICATE_KEYS_SQL = """
SELECT wh_id, po_number, item_number, start_tran_date_time,
    CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT total_damage_cost) AS BIGINT) AS distinct_costs,
    min(total_damage_cost) AS min_cost, max(total_damage_cost) AS max_cost, min(inserted_ts) AS first_inserted
FROM damage_ledger
GROUP BY wh_id, po_number, item_number, start_tran_date_time
HAVING count(*) > 1
"""
