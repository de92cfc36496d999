"""Alert products: the HTML digest, the outgoing message, delivery-failure and run reports.

The digest is rendered on the executors.  Rows are range-partitioned in
digest order and each partition renders its own slice of table rows; only
the per-partition fragments (one string per partition) are joined into the
final message.  Each slice also carries its row count and cost, so the
count and total cover all rows without a second pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from dockwatch.functions.scalars import html_escape, money_text, text_or_empty
from dockwatch.schemas import LEDGER_KEY, PENDING_COLUMNS, RUN_AUDIT

DIGEST_TITLE = "Goods damaged on receipt"


def _digest_fragments(rows: DataFrame, columns: list[str], slices: int) -> DataFrame:
    """One rendered fragment per range slice of the digest order, with its row count and cost."""
    cells = F.concat(*[F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>")) for c in columns])
    tie_keys = [c for c in LEDGER_KEY if c != "start_tran_date_time"]
    rendered = rows.select(
        (-F.unix_micros(F.col("start_tran_date_time").cast("timestamp"))).alias("_newest_first"),
        *[F.col(c).alias(f"_by_{c}") for c in tie_keys],
        F.concat(F.lit("<tr>"), cells, F.lit("</tr>")).alias("_tr"),
        "total_damage_cost",
    )
    order = ["_newest_first", *[f"_by_{c}" for c in tie_keys], "_tr"]
    sliced = rendered.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id())
    return sliced.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_damage_cost").alias("_cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*order))), lambda s: s["_tr"]), "").alias(
            "_fragment"
        ),
    )


def alert_digest_html(pending: DataFrame, columns: list[str] | None = None, slices: int = 8) -> DataFrame:
    """One row (none when nothing is pending): row_count, total_text and the HTML digest.

    Rows appear newest event first, then by site, order and item.
    """
    columns = columns or PENDING_COLUMNS
    fragments = _digest_fragments(pending, columns, slices)
    digest = fragments.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast(LongType()).alias("row_count"),
        F.coalesce(F.sum("_cost"), F.lit(0.0)).cast(DoubleType()).alias("_total"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_slice", "_fragment"))), lambda s: s["_fragment"]), ""
        ).alias("_rows"),
    )
    header = "".join(f"<th>{c}</th>" for c in columns)
    total_text = money_text(F.col("_total"))
    html = F.concat(
        F.lit(f"<!DOCTYPE html><html><head><title>{DIGEST_TITLE}</title></head><body><h1>{DIGEST_TITLE}</h1><p>"),
        F.col("row_count").cast(StringType()),
        F.lit(" open incidents cost "),
        total_text,
        F.lit(f" together, newest first.</p><table><tr>{header}</tr>"),
        F.col("_rows"),
        F.lit("</table></body></html>"),
    )
    return digest.where(F.col("row_count") > 0).select("row_count", total_text.alias("total_text"), html.alias("html"))


def alert_outbox(
    digest: DataFrame, run_id: str, subject: str, sender: str, recipients: list[str]
) -> DataFrame:
    """The outgoing message as a table row; no row when the digest has none."""
    return digest.select(
        F.lit(run_id).alias("run_id"),
        F.lit(sender).alias("sender"),
        F.array(*[F.lit(r) for r in recipients]).cast("array<string>").alias("recipients"),
        F.lit(subject).alias("subject"),
        "row_count",
        "total_text",
        F.col("html").alias("body"),
    )


UNDELIVERED_FIELDS = ["wh_id", "po_number", "item_number", "total_units", "total_damage_cost"]


def undelivered_report(pending: DataFrame) -> DataFrame:
    """Five-column listing of pending rows whose delivery failed, with a ' | '-joined line."""
    return pending.select(
        *UNDELIVERED_FIELDS,
        F.concat_ws(" | ", *[text_or_empty(F.col(c)) for c in UNDELIVERED_FIELDS]).alias("line"),
    )


def run_audit_row(spark, as_of: dt.datetime, inserted: int, pending: int, pending_total: float, error: str | None = None) -> DataFrame:
    """One audit row from the run's counts (scalars already aggregated on the cluster); a run with an error failed."""
    return spark.createDataFrame(
        [(as_of, int(inserted), int(pending), float(pending_total), "FAILED" if error else "SUCCESS", error)], RUN_AUDIT
    )


# --------------------------------------------------------------------------- jobs


def alert_digest_html_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.operators.ledger import pending_alerts
    from dockwatch.sources.tables import read_table

    return alert_digest_html(pending_alerts(read_table(spark, base_dir, "damage_ledger")))


def undelivered_report_job(spark, base_dir: str) -> DataFrame:
    """The report a run produces when the mail relay refuses the message (rows stay pending)."""
    from dockwatch.config import DetectionConfig
    from dockwatch.plans.alert_run import Routing, fresh_store, notify_pending, run_id_for
    from dockwatch.sources.tables import Tables

    cfg = DetectionConfig()
    t = Tables(spark, base_dir)
    store = fresh_store(spark, t, "undelivered", cfg)
    _, _, _, pending = notify_pending(store, cfg, run_id_for(cfg.as_of), Routing(), deliver=lambda message: False)
    return undelivered_report(pending)


# --------------------------------------------------------------------------- DuckDB statements of the same rules (test oracles)

UNDELIVERED_REPORT_SQL = """
SELECT wh_id, po_number, item_number, total_units, total_damage_cost,
    concat_ws(' | ', coalesce(wh_id, ''), coalesce(po_number, ''), coalesce(item_number, ''),
        coalesce(CAST(total_units AS VARCHAR), ''), coalesce(CAST(total_damage_cost AS VARCHAR), '')) AS line
FROM damage_ledger WHERE email_notified = false AND total_damage_cost >= 1000
"""
