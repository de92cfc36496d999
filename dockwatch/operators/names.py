"""Product names that were entered several times in different spelling."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# characters with the Unicode property White_Space
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def clean(name: str) -> str:
    """A name without differences in letter case, Unicode form, character width and white space."""
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.arrow_udf(StringType())
def clean_name(names: pa.Array) -> pa.Array:
    """``clean`` for a column; Spark's functions know neither Unicode forms nor case folding."""
    return pa.array([None if name is None else clean(name) for name in names.to_pylist()], pa.string())


def product_name_matches(products: DataFrame) -> DataFrame:
    """Each named product with its clean name, how many products share it, and in how many spellings."""
    named = products.where(F.col("product_name").isNotNull()).select("product_part_number", "product_name")
    cleaned = named.withColumn("clean_name", clean_name("product_name"))
    spellings = cleaned.groupBy("clean_name", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    names = spellings.groupBy("clean_name").agg(F.sum("_n").alias("same_name_products"), F.count(F.lit(1)).alias("spellings"))
    return cleaned.join(names, "clean_name").select("product_part_number", "clean_name", "same_name_products", "spellings")


def product_name_matches_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return product_name_matches(read_table(spark, base_dir, "products"))
