"""Reading the text tables, and what several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows handed to a Python worker at once. Texts can be long, so batches are
#: kept small: a thousand texts of 100 KB are 100 MB.
TEXT_BATCH_ROWS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the tables folder; Python workers then get small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Cut the lineage: write to shared storage and read back, so that lost
    executors never cause earlier steps to run again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_version(column: str = "text") -> Column:
    """A hash that tells rows apart which share an id but not their text."""
    return F.xxhash64(F.col(column))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by ``doc_id`` and ``version``; null ids are equal."""
    named = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("version").alias("dropped_version"))
    return docs.join(named, docs["doc_id"].eqNullSafe(named["dropped_id"])
                     & (F.xxhash64(docs["text"]) == named["dropped_version"]), "left_anti")


def shard_count(df: DataFrame, size: Column, per_shard: int) -> int:
    """How many shards hold about ``per_shard`` bytes each."""
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    return max(1, -(-total // per_shard))
