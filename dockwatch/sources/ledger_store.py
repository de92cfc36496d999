"""The ledger and its companion tables as append-only Parquet folders.

Layout under one root folder on shared storage::

    ledger/batch=<id>/            recorded incident rows, one batch per run (``seed`` for the start)
    acknowledgements/batch=<id>/  keys that were sent, per run
    outbox/batch=<id>/            the message of a run
    notices/batch=<id>/           the ledger rows that the message is about
    run_audit/batch=<id>~<n>/     the audit row of each attempt of a run

Each write is one Spark job whose files only become visible when the job
commits, so a run that dies midway leaves nothing half-written for readers.
Nothing is updated in place: the sent flag is derived from the
acknowledgements, and rewrites (purge, compaction, flag updates) go to a new
version folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from dockwatch.operators.ledger import apply_acknowledgements
from dockwatch.schemas import ACKNOWLEDGEMENTS, DAMAGE_LEDGER, LEDGER_COLUMNS, OUTBOX, PENDING_COLUMNS, RUN_AUDIT
from dockwatch.sources import fs

SEED_BATCH = "seed"
ATTEMPT = "~"  # between a run's id and the number of its attempt
NOTICES = StructType([DAMAGE_LEDGER[c] for c in PENDING_COLUMNS])


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch", StringType(), True)])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema; an absent folder reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class LedgerStore:
    """Append-only ledger, acknowledgements, outbox and run audit under one root."""

    def __init__(self, spark: SparkSession, root: str, notify_threshold: float = 1000.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.notify_threshold = notify_threshold

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_or_empty(self.spark, self._path(name), _with_batch(schema))

    def _append(self, name: str, rows: DataFrame, batch: str) -> None:
        fs.write_once(rows, f"{self._path(name)}/batch={batch}")

    def _has_batch(self, name: str, schema: StructType, batch: str) -> bool:
        """A batch is present once its write ended; one that broke off is written again."""
        return fs.committed(self.spark, f"{self._path(name)}/batch={batch}")

    # ledger rows -----------------------------------------------------------
    def seed(self, rows: DataFrame) -> None:
        """Load the ledger as recorded so far; a second seed of the same root is a no-op."""
        if not self._has_batch("ledger", DAMAGE_LEDGER, SEED_BATCH):
            self._append("ledger", rows.select(*LEDGER_COLUMNS), SEED_BATCH)

    def recorded(self) -> DataFrame:
        """Ledger rows as written, with their stored flag."""
        return self._read("ledger", DAMAGE_LEDGER).select(*LEDGER_COLUMNS)

    def appended(self, batch: str) -> DataFrame:
        return self._read("ledger", DAMAGE_LEDGER).where(F.col("batch") == batch).select(*LEDGER_COLUMNS)

    def appended_batches(self, batches: list[str]) -> DataFrame:
        return self._read("ledger", DAMAGE_LEDGER).where(F.col("batch").isin(batches)).select(*LEDGER_COLUMNS)

    def batches_like(self, prefix: str) -> DataFrame:
        """Ledger rows of every batch whose name starts with ``prefix``."""
        return self._read("ledger", DAMAGE_LEDGER).where(F.col("batch").startswith(prefix)).select(*LEDGER_COLUMNS)

    def has_ledger_batch(self, batch: str) -> bool:
        return self._has_batch("ledger", DAMAGE_LEDGER, batch)

    def append_rows(self, rows: DataFrame, batch: str) -> None:
        """Append one run's new rows, once: a batch already present is not written again."""
        if not self._has_batch("ledger", DAMAGE_LEDGER, batch):
            self._append("ledger", rows.select(*LEDGER_COLUMNS), batch)

    def current(self) -> DataFrame:
        """The ledger with the flag derived from all acknowledgements."""
        return apply_acknowledgements(self.recorded(), self.acknowledgements(), self.notify_threshold)

    # acknowledgements ------------------------------------------------------
    def acknowledgements(self) -> DataFrame:
        return self._read("acknowledgements", ACKNOWLEDGEMENTS).select(*ACKNOWLEDGEMENTS.fieldNames())

    def append_acknowledgements(self, acks: DataFrame, batch: str) -> None:
        if not self._has_batch("acknowledgements", ACKNOWLEDGEMENTS, batch):
            self._append("acknowledgements", acks.select(*ACKNOWLEDGEMENTS.fieldNames()), batch)

    # outbox and audit ------------------------------------------------------
    def outbox(self) -> DataFrame:
        return self._read("outbox", OUTBOX).select(*OUTBOX.fieldNames())

    def append_message(self, message: DataFrame, run_id: str) -> None:
        """Write a run's message once; writing the same run id again leaves one message."""
        if not self._has_batch("outbox", OUTBOX, run_id):
            self._append("outbox", message.select(*OUTBOX.fieldNames()), run_id)

    def notices(self, run_id: str) -> DataFrame | None:
        """The ledger rows that a run's message is about, or None before it has stored any."""
        if not self._has_batch("notices", NOTICES, run_id):
            return None
        return self._read("notices", NOTICES).where(F.col("batch") == run_id).select(*PENDING_COLUMNS)

    def append_notices(self, rows: DataFrame, run_id: str) -> None:
        """Store the rows that a run's message will be about, once."""
        if not self._has_batch("notices", NOTICES, run_id):
            self._append("notices", rows.select(*PENDING_COLUMNS), run_id)

    def run_audit(self) -> DataFrame:
        """One row for each run, from its latest attempt."""
        attempts = self._read("run_audit", RUN_AUDIT).withColumn("run_id", F.substring_index("batch", ATTEMPT, 1))
        latest = attempts.groupBy("run_id").agg(F.max_by(F.struct(*RUN_AUDIT.fieldNames()), "batch").alias("latest"))
        return latest.select("latest.*")

    def append_audit(self, row: DataFrame, run_id: str) -> None:
        """Record one attempt of a run."""
        attempt = len(fs.glob(self.spark, f"{self._path('run_audit')}/batch={run_id}{ATTEMPT}*"))
        self._append("run_audit", row.select(*RUN_AUDIT.fieldNames()), f"{run_id}{ATTEMPT}{attempt:06d}")


def write_version(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` as a new table version at a fresh ``path`` and read it back with ``schema``."""
    df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
