"""Small helpers that several corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's checkpoint folder, with its lineage cut there.

    A local session without such a folder gets a temporary one; a cluster
    session must name shared storage in ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="dockwatch-checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from.

    They are those whose CRC-32 of the id, as text, leaves 1 when divided by
    three; a null id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns, each computed once per row.

    Catalyst copies the expression of a plain column into every filter and
    projection that uses it. A generated column keeps its value, which pays
    where the expression is costly.
    """
    return df.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))
