"""End-to-end alert runs: detect, record, notify, acknowledge, audit.

A run is a handful of Spark jobs.  The detected incidents and the rows to
append are each checkpointed once (a reliable checkpoint in the session's
shared checkpoint folder), so the write, the count and the digest all see the
same rows even though the ledger they were computed from changes in between.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.config import DEDUP, DetectionConfig
from dockwatch.operators.alerts import alert_digest_html, alert_outbox, run_audit_row, undelivered_report
from dockwatch.functions.scalars import EXACT_MONEY, ts_literal
from dockwatch.operators.damage import (
    damage_incidents,
    damaged_receipts,
    fan_out_lookups,
    highest_latest_cost,
    lines_for_items,
    of_counted_orders,
    with_fiscal_period,
)
from dockwatch.operators.ledger import ledger_append_new, mark_notified, pending_alerts, recent_alerts
from dockwatch.schemas import LEDGER_KEY
from dockwatch.session import new_run_dir
from dockwatch.sources.ledger_store import LedgerStore
from dockwatch.sources.tables import Tables

logger = logging.getLogger(__name__)

DEFAULT_SUBJECT = "Damaged receipts to review"


@dataclass(frozen=True)
class Routing:
    """Who an alert goes to; configuration, not data."""

    sender: str = "alerts@example.invalid"
    recipients: tuple[str, ...] = ("receiving-team@example.invalid",)
    subject: str = DEFAULT_SUBJECT


@dataclass
class RunResult:
    run_id: str
    inserted: int
    pending: int
    pending_total: float
    status: str
    undelivered: DataFrame | None = None


def run_id_for(as_of: dt.datetime, prefix: str = "run") -> str:
    """A deterministic id for one step at ``as_of`` (used where a restart must find its own batch)."""
    return f"{prefix}-{as_of:%Y%m%dT%H%M%S}"


def new_run_id(as_of: dt.datetime, prefix: str = "run") -> str:
    """A fresh id for one run; two runs at the same ``as_of`` never share a batch."""
    return f"{run_id_for(as_of, prefix)}-{uuid.uuid4().hex[:8]}"


def _stage(df: DataFrame) -> DataFrame:
    """Materialise once in the shared checkpoint folder and cut the lineage there."""
    return df.checkpoint(eager=True)


def record_new_incidents(store: LedgerStore, t: Tables, cfg: DetectionConfig, run_id: str) -> tuple[DataFrame, int]:
    """Detect, then append the unseen incidents as the run's batch; returns the batch and its size."""
    incidents = _stage(damage_incidents(t, cfg))
    new_rows = _stage(ledger_append_new(incidents, store.recorded(), cfg.as_of))
    inserted = new_rows.count()
    if inserted:
        store.append_rows(new_rows, run_id)
    return new_rows, inserted


def _pending_totals(pending: DataFrame) -> tuple[int, float]:
    row = pending.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("total_damage_cost"), F.lit(0.0)).alias("s")).first()
    return int(row["n"]), float(row["s"])


def notify_pending(
    store: LedgerStore,
    cfg: DetectionConfig,
    run_id: str,
    routing: Routing,
    deliver: Callable[[DataFrame], bool] | None,
) -> tuple[int, float, str | None, DataFrame]:
    """Send the pending rows as one message and acknowledge exactly the rows sent.

    Returns their number and total cost, the error if they were not delivered, and the rows.
    They are stored before the message, so that a resumed run sends and
    acknowledges the same ones. A relay that raises counts as not delivered.
    """
    pending = store.notices(run_id)
    if pending is None:
        pending = _stage(pending_alerts(store.current(), cfg.notify_threshold))
    count, total = _pending_totals(pending)
    error = None
    if count:
        store.append_notices(pending, run_id)
        message = alert_outbox(alert_digest_html(pending), run_id, routing.subject, routing.sender, list(routing.recipients))
        store.append_message(message, run_id)
        sent = store.outbox().where(F.col("run_id") == run_id)
        try:
            if deliver is not None and not deliver(sent):
                error = "the relay refused the message"
        except Exception as failure:
            logger.exception("the relay failed for run %s; its rows stay pending", run_id)
            error = repr(failure)
        if error is None:
            store.append_acknowledgements(mark_notified(pending, cfg.as_of), run_id)
    return count, total, error, pending


def damage_alert_run(
    spark: SparkSession,
    t: Tables,
    store: LedgerStore,
    cfg: DetectionConfig = DetectionConfig(),
    run_id: str | None = None,
    routing: Routing = Routing(),
    deliver: Callable[[DataFrame], bool] | None = None,
) -> RunResult:
    """One full run.  ``deliver`` hands the outbox row to the mail relay and says if it went out.

    Pass the same ``run_id`` to resume a run that stopped: its committed
    batches (rows, message, acknowledgements, audit row) are not written twice.
    """
    run_id = run_id or new_run_id(cfg.as_of)
    count, total, error = 0, 0.0, None
    try:
        record_new_incidents(store, t, cfg, run_id)
        count, total, error, pending = notify_pending(store, cfg, run_id, routing, deliver)
    except Exception as failure:
        error = repr(failure)
        raise
    finally:
        # also when a step raised: the audit then has the counts reached
        inserted = store.appended(run_id).count()
        store.append_audit(run_audit_row(spark, cfg.as_of, inserted, count, total, error), run_id)
    if error is None:
        return RunResult(run_id, inserted, count, total, "SUCCESS")
    return RunResult(run_id, inserted, count, total, "FAILED", undelivered_report(pending))


def recent_alert_run(
    spark: SparkSession,
    t: Tables,
    store: LedgerStore,
    cfg: DetectionConfig = DetectionConfig(),
    run_id: str | None = None,
    routing: Routing = Routing(),
    deliver: Callable[[DataFrame], bool] | None = None,
) -> tuple[DataFrame, dict]:
    """The five-minute variant: record new incidents, then report and send the recent ledger rows."""
    run_id = run_id or new_run_id(cfg.as_of, "recent")
    incidents = _stage(damage_incidents(t, cfg))
    new_rows = _stage(ledger_append_new(incidents, store.recorded(), cfg.as_of))
    if new_rows.count():
        store.append_rows(new_rows, run_id)
    recent = _stage(recent_alerts(store.current(), cfg.as_of, cfg.recent_window))
    summary = {
        "recent_count": int(recent.count()),
        "staged_total": float(incidents.agg(F.coalesce(F.sum("total_damage_cost"), F.lit(0.0))).first()[0]),
    }
    if summary["recent_count"]:
        digest = alert_digest_html(recent.drop("email_notified"))
        message = alert_outbox(digest, run_id, routing.subject, routing.sender, list(routing.recipients))
        store.append_message(message, run_id)
        if deliver is not None:
            deliver(store.outbox().where(F.col("run_id") == run_id))
    return recent, summary


def ledger_backfill_daily(
    spark: SparkSession,
    t: Tables,
    store: LedgerStore,
    first: dt.datetime,
    last: dt.datetime,
    cfg: DetectionConfig = DetectionConfig(),
    step: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Run detection day by day; each step appends against the ledger left by the step before.

    Each step's batch is named after its ``as_of``, so after a stop the loop
    skips the steps whose batch is already committed and resumes at the next.
    """
    batches = []
    lookups = None
    as_of = first
    while as_of <= last:
        batch = run_id_for(as_of, "backfill")
        batches.append(batch)
        if not store.has_ledger_batch(batch):
            step_cfg = cfg.with_(as_of=as_of)
            if lookups is None and cfg.mode != DEDUP:
                # Match counts that do not depend on the step date are staged once for all steps.
                lookups = fan_out_lookups(t, cfg).staged()
            incidents = damage_incidents(t, step_cfg, lookups)
            new_rows = _stage(ledger_append_new(incidents, store.recorded(), as_of))
            if new_rows.count():
                store.append_rows(new_rows, batch)
        as_of += step
    return store.appended_batches(batches)


def late_totals(t: Tables, cfg: DetectionConfig) -> DataFrame:
    """Units and exact cost of every incident that a counted transaction landing in the look-back window belongs to.

    The window filters on landing time in the scan. The older transactions of
    the same incidents are then found by a semi-join to those few keys.
    """
    key = ["wh_id", "control_number", "item_number", "start_tran_date_time"]
    landed = damaged_receipts(t.tran_log, cfg).where(F.col("load_ts") <= ts_literal(cfg.as_of))
    touched = landed.where(F.col("load_ts") > ts_literal(cfg.since)).select(*key).distinct()
    counted = of_counted_orders(landed.join(touched, key, "left_semi"), t, cfg)
    totals = counted.groupBy(*key).agg(F.sum("tran_qty").alias("total_units"), F.max("load_ts").alias("last_load_ts"))
    costs = highest_latest_cost(lines_for_items(t.po_lines, touched)).select(
        F.col("product_part_number").alias("item_number"), "unit_cost"
    )
    return (
        totals.where(F.col("last_load_ts") > ts_literal(cfg.since))
        .join(costs, "item_number", "left")
        .withColumn("cost", (F.col("total_units") * F.col("unit_cost")).cast(EXACT_MONEY))
        .withColumnRenamed("control_number", "po_number")
        .select(*LEDGER_KEY, "total_units", "cost", "last_load_ts")
    )


def late_incidents(t: Tables, ledger: DataFrame, cfg: DetectionConfig) -> DataFrame:
    """Unrecorded incidents over the threshold that a transaction landing in the look-back window belongs to."""
    return (
        late_totals(t, cfg)
        .where(F.col("cost") > F.lit(cfg.threshold).cast(EXACT_MONEY))
        .join(ledger.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
        .select(*LEDGER_KEY, "total_units", F.col("cost").cast("double").alias("total_damage_cost"), "last_load_ts")
    )


def late_incident_catchup(t: Tables, store: LedgerStore, cfg: DetectionConfig, run_id: str) -> DataFrame:
    """Append the late incidents to the ledger as unsent, and return them; a rerun finds none."""
    found = _stage(late_incidents(t, store.recorded(), cfg))
    dated = with_fiscal_period(found, t.fiscal_calendar).withColumn("start_tran_date", F.to_date("start_tran_date_time"))
    store.append_rows(ledger_append_new(dated, store.recorded(), cfg.as_of), run_id)
    return found


def attempted_alerts(store: LedgerStore, runs: list[tuple[RunResult, dt.datetime]]) -> DataFrame:
    """The ledger rows that each run tried to send, and whether they were delivered."""
    tried = [
        store.notices(run.run_id).select(
            ts_literal(as_of).alias("run_as_of"),
            *LEDGER_KEY,
            "total_units",
            "total_damage_cost",
            F.lit(run.status == "SUCCESS").alias("delivered"),
        )
        for run, as_of in runs
        if run.pending
    ]
    return reduce(DataFrame.unionByName, tried)


def fresh_store(spark: SparkSession, t: Tables, label: str, cfg: DetectionConfig = DetectionConfig()) -> LedgerStore:
    """A new store in a never-used folder, seeded with the recorded ledger of ``t``."""
    store = LedgerStore(spark, new_run_dir(spark, label), cfg.notify_threshold)
    store.seed(t.damage_ledger)
    return store


# --------------------------------------------------------------------------- jobs


def damage_alert_run_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The ledger after one successful run over the tables in ``base_dir``."""
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "alert-run", cfg)
    damage_alert_run(spark, t, store, cfg)
    return store.current()


def run_audit_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "audited-run", cfg)
    damage_alert_run(spark, t, store, cfg)
    return store.run_audit().drop("error")


def alert_outbox_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The message of a run over the recorded ledger, appended to (and read back from) an outbox table."""
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "outbox", cfg)
    routing = Routing()
    run_id = run_id_for(cfg.as_of)
    pending = pending_alerts(store.current(), cfg.notify_threshold)
    message = alert_outbox(alert_digest_html(pending), run_id, routing.subject, routing.sender, list(routing.recipients))
    store.append_message(message, run_id)
    return store.outbox()


def ledger_append_new_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The rows a run appends, written once to the ledger table and read back from it."""
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "append-new", cfg)
    run_id = run_id_for(cfg.as_of)
    record_new_incidents(store, t, cfg, run_id)
    return store.appended(run_id)


def mark_notified_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Acknowledgements of the pending keys, appended to the acknowledgement table."""
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "acks", cfg)
    pending = _stage(pending_alerts(store.current(), cfg.notify_threshold))
    store.append_acknowledgements(mark_notified(pending, cfg.as_of), run_id_for(cfg.as_of))
    return store.acknowledgements()


def recent_alert_run_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "recent-run", cfg)
    recent, _ = recent_alert_run(spark, t, store, cfg)
    return recent


def ledger_backfill_daily_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "backfill", cfg)
    return ledger_backfill_daily(
        spark, t, store, dt.datetime(2025, 6, 2), dt.datetime(2025, 7, 1), cfg
    )


def late_incident_catchup_job(spark: SparkSession, base_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    t = Tables(spark, base_dir)
    return late_incident_catchup(t, fresh_store(spark, t, "catch-up", cfg), cfg, run_id_for(cfg.as_of, "catch-up"))


def alert_delivery_retry_job(
    spark: SparkSession,
    base_dir: str,
    first: dt.datetime = dt.datetime(2025, 6, 30),
    second: dt.datetime = dt.datetime(2025, 7, 1),
) -> DataFrame:
    """A run whose relay is down, and the next one, which sends what stayed pending."""

    def relay_down(message: DataFrame) -> bool:
        raise ConnectionError("the mail relay is down")

    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "retry")
    failed = damage_alert_run(spark, t, store, DetectionConfig(as_of=first), deliver=relay_down)
    sent = damage_alert_run(spark, t, store, DetectionConfig(as_of=second))
    return attempted_alerts(store, [(failed, first), (sent, second)])
