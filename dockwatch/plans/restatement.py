"""Correct the incident ledger after transactions that landed late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.config import DetectionConfig
from dockwatch.functions.scalars import EXACT_MONEY, ts_literal
from dockwatch.operators.damage import with_fiscal_period
from dockwatch.plans.alert_run import late_totals
from dockwatch.schemas import DAMAGE_LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from dockwatch.session import new_run_dir
from dockwatch.sources.merge import REMOVE, Clause, merge_into
from dockwatch.sources.tables import Tables

PARTITION = "start_tran_date"


def ledger_restatement(t: Tables, ledger_path: str, cfg: DetectionConfig, window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Merge the totals of late incidents into the ledger table at ``ledger_path``, and return it.

    Alerts already sent stay as they are. Unsent incidents take the new total, or go if it is no
    longer above the threshold. Missed ones are added. A second run changes nothing.
    """
    fresh = with_fiscal_period(late_totals(t, cfg.with_(lookback=window)), t.fiscal_calendar).select(
        *LEDGER_KEY, "total_units", "financial_calendar_reporting_year", "financial_calendar_reporting_period",
        F.col("cost").cast("double").alias("total_damage_cost"), F.to_date("start_tran_date_time").alias(PARTITION),
        F.coalesce(F.col("cost") > F.lit(cfg.threshold).cast(EXACT_MONEY), F.lit(False)).alias("above"),
    )
    added = {c: F.col(f"source.{c}") for c in LEDGER_COLUMNS if c not in ("email_notified", "inserted_ts")}
    restated = {c: added[c] for c in ("total_units", "total_damage_cost")}
    return merge_into(
        t.spark, ledger_path, DAMAGE_LEDGER, PARTITION, fresh, LEDGER_KEY,
        matched=[
            Clause(F.coalesce(F.col("target.email_notified"), F.lit(True))),
            Clause(F.col("source.above"), restated),
            Clause(F.lit(True), REMOVE),
        ],
        only_source=[Clause(F.col("source.above"), added | {"email_notified": F.lit(False), "inserted_ts": ts_literal(cfg.as_of)})],
    ).select(*LEDGER_COLUMNS)


def ledger_restatement_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The restated ledger, in a partitioned copy of the recorded one."""
    t = Tables(spark, base_dir)
    path = new_run_dir(spark, "restated-ledger")
    t.damage_ledger.repartition(PARTITION).write.partitionBy(PARTITION).parquet(path)
    return ledger_restatement(t, path, cfg)
