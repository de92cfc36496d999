"""Merge rows into a partitioned Parquet table, rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REMOVE = None


@dataclass(frozen=True)
class Clause:
    """What to do with a row if ``condition`` holds: set columns (none: leave it as it is), or ``REMOVE`` it.

    Expressions name columns as ``target.<column>`` and ``source.<column>``.
    """

    condition: Column
    values: dict[str, Column] | None = field(default_factory=dict)


class SeveralMatches(ValueError):
    """Two source rows match the same target row, so the result would depend on their order."""


def merged_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[Clause] = (),
    only_source: Sequence[Clause] = (),
    only_target: Sequence[Clause] = (),
) -> DataFrame:
    """(old, new, changed): every target row, and every source row that is added, before and after the merge.

    For each row the first clause of its kind whose condition holds counts. Without one,
    a target row stays and a source row is left out. ``new`` is null for removed rows.
    """
    join = [f"_on_{c}" for c in on]
    sides = [rows.select(*(F.col(c).alias(j) for c, j in zip(on, join)), F.struct("*").alias(name)) for rows, name in ((target, "target"), (source, "source"))]
    both = sides[0].join(sides[1], join, "full_outer")
    in_target, in_source = F.col("target").isNotNull(), F.col("source").isNotNull()
    new = F.when(in_target, F.col("target"))
    kinds = ((in_target & in_source, matched), (~in_target, only_source), (~in_source, only_target))
    for kind, clauses in kinds:
        for clause in reversed(clauses):
            if clause.values is REMOVE:
                row = F.lit(None)
            else:
                row = F.struct(*(
                    clause.values.get(f.name, F.col(f"target.{f.name}")).cast(f.dataType).alias(f.name) for f in target.schema
                ))
            new = F.when(kind & F.coalesce(clause.condition, F.lit(False)), row).otherwise(new)
    found = both.select(F.col("target").alias("old"), new.alias("new"))
    return found.where("old is not null or new is not null").withColumn("changed", ~F.col("old").eqNullSafe(F.col("new")))


def folder_name(spark: SparkSession, partition: str, value: str | None) -> str:
    """The folder in which Spark keeps a partition."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(partition, value)


def merge_into(
    spark: SparkSession, path: str, schema: StructType, partition: str, source: DataFrame, on: Sequence[str], **clauses: Sequence[Clause]
) -> DataFrame:
    """Merge ``source`` into the table at ``path`` and return it.

    ``clauses`` are those of ``merged_rows``. Files of partitions without a change stay. Raises
    ``SeveralMatches`` before anything is written if two source rows match one row of the table. A
    merge that breaks off can be repeated.
    """
    target = spark.read.schema(schema).parquet(path)
    repeated = source.groupBy(*on).count().where("count > 1")
    if not target.join(repeated, list(on), "left_semi").isEmpty():
        raise SeveralMatches(f"several source rows match one row of {path} by {', '.join(on)}")
    rows = merged_rows(target, source, on, **clauses)
    both = F.filter(F.array("old", "new"), lambda row: row.isNotNull())
    touched = rows.where("changed").select(F.explode(both).alias("row")).select(F.col(f"row.{partition}").alias("_touched")).distinct().checkpoint()
    after = rows.where("new is not null").select("new.*")
    within = F.col(partition).eqNullSafe(F.col("_touched"))
    emptied = touched.join(after.select(partition), within, "left_anti").select(F.col("_touched").cast("string")).collect()
    after.join(touched, within, "left_semi").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    # a write without rows touches no partition, so those that lost all their rows are replaced by name
    nothing = spark.createDataFrame([], StructType([f for f in schema if f.name != partition]))
    for (value,) in emptied:
        nothing.coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder_name(spark, partition, value)}")
    return spark.read.schema(schema).parquet(path)
