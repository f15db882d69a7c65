"""The partitioned Parquet staging table: overwrite, append, replayable batches.

Staging is partitioned by status, then sales channel. Before a write the rows
get a ``rebalance`` hint on those columns, so adaptive execution splits a hot
partition (one status and channel can hold a third of all rows) into several
tasks and merges tiny ones, instead of one task per directory or one file per
task and directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, FeedContract

BATCH_COLUMN = "ingest_batch"
#: Names the file version a row came from, so that a delivery can be found again.
DELIVERY_COLUMN = "delivery"
#: An empty text has no directory name of its own; this one stands for it.
EMPTY_PARTITION = "__EMPTY__"


def staging_text(df: DataFrame, contract: FeedContract = ORDER_FEED, batch_column: str | None = None) -> DataFrame:
    """Staging columns as text, data columns first and partition columns last."""
    data = [c for c in contract.staging_columns if c not in contract.partition_by]
    data += [DELIVERY_COLUMN] if DELIVERY_COLUMN in df.columns else []
    cols = [F.col(c).cast("string").alias(c) if c in df.columns
            else F.lit(None).cast("string").alias(c) for c in data + list(contract.partition_by)]
    if batch_column:
        cols.append(F.col(batch_column).cast("string").alias(batch_column))
    named = {c: F.when(F.col(c) == "", EMPTY_PARTITION).otherwise(F.col(c)) for c in contract.partition_by}
    return df.select(*cols).withColumns(named)


def staging_layout(df: DataFrame, contract: FeedContract = ORDER_FEED,
                   batch_column: str | None = None) -> DataFrame:
    """``staging_text``, dealt over tasks by partition."""
    parts = list(contract.partition_by) + ([batch_column] if batch_column else [])
    return staging_text(df, contract, batch_column).hint("rebalance", *parts)


def delivery_id(file_path: Column, modified_at: Column) -> Column:
    """One file version as text: its path and its time in microseconds."""
    return F.concat_ws("@", file_path, F.unix_micros(modified_at))


def partition_text(df: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Partition columns with the text they were written with."""
    return df.withColumns({c: F.when(F.col(c) == EMPTY_PARTITION, "").otherwise(F.col(c)) for c in contract.partition_by})


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def add_missing_columns(spark: SparkSession, table: str, df: DataFrame) -> list[str]:
    """Widen a registered table with the columns of ``df`` it lacks (as text)."""
    have = {c.lower() for c in spark.table(table).columns}
    new = [c for c in df.columns if c.lower() not in have]
    if new:
        cols = ", ".join(f"`{c}` STRING" for c in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return new


def write_staging(df: DataFrame, path: str, mode: str, table: str | None = None,
                  contract: FeedContract = ORDER_FEED, columns: list[str] | None = None) -> None:
    """Write staging rows.

    ``mode``: ``overwrite`` replaces every partition, old ones included;
    ``append`` adds files without touching existing ones. With ``table`` the
    folder is registered in the catalog (created on first write, widened when
    the rows carry new columns). ``columns`` limits the data columns written
    (default: all staging columns).
    """
    spark = df.sparkSession
    out = staging_layout(df, contract)
    if columns is not None:
        keep = [c for c in out.columns if c in columns or c in contract.partition_by]
        out = out.select(*keep)
    writer = out.write.format("parquet").partitionBy(*contract.partition_by)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown staging write mode: {mode!r}")
    if table is None:
        writer.save(path)
        return
    if mode == "append" and _table_exists(spark, table):
        add_missing_columns(spark, table, out)
    writer.option("path", path).saveAsTable(table)
    spark.catalog.refreshTable(table)


def write_staging_batches(df: DataFrame, path: str, batch: str, contract: FeedContract = ORDER_FEED,
                          table: str | None = None) -> None:
    """Replayable write: each batch (``batch`` column) lands in its own partition
    below status and channel, written with dynamic overwrite, so writing a batch
    again replaces exactly its own earlier files and nothing else. Each batch gets
    folders of its own; for many small batches see ``partitions.write_deliveries``."""
    out = staging_layout(df.withColumn(BATCH_COLUMN, F.col(batch)), contract, BATCH_COLUMN)
    (out.write.format("parquet").mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*contract.partition_by, BATCH_COLUMN)
        .save(path))
    if table is not None:
        spark = df.sparkSession
        if not _table_exists(spark, table):
            schema = ", ".join(f"`{c}` STRING" for c in out.columns)
            parts = ", ".join(f"`{c}`" for c in [*contract.partition_by, BATCH_COLUMN])
            spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet "
                      f"PARTITIONED BY ({parts}) LOCATION '{path}'")
        add_missing_columns(spark, table, out)
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.catalog.refreshTable(table)


def create_staging(spark: SparkSession, path: str, contract: FeedContract = ORDER_FEED,
                   batch_column: str = BATCH_COLUMN) -> None:
    """Create an empty staging folder (a no-op when it already has data)."""
    cols = [c for c in contract.staging_columns if c not in contract.partition_by]
    ddl = ", ".join(f"`{c}` STRING" for c in [*cols, *contract.partition_by, batch_column])
    (spark.createDataFrame([], ddl).write.mode("append")
        .partitionBy(*contract.partition_by, batch_column).parquet(path))


def read_staging(spark: SparkSession, path: str, contract: FeedContract = ORDER_FEED,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a staging folder by path with every column as text.

    The explicit text schema keeps partition values as written (`01` stays
    `01`); a file without some column reads null there, matched by name.
    """
    cols = list(contract.staging_columns) + list(extra)
    schema = ", ".join(f"`{c}` STRING" for c in cols)
    return partition_text(spark.read.schema(schema).parquet(path).select(*cols), contract)


def read_staging_table(spark: SparkSession, table: str, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """The registered staging table, with the status and channel texts that were written."""
    return partition_text(spark.table(table), contract).select(*contract.staging_columns)


def read_staging_merged(spark: SparkSession, path: str, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Read staging files with differing column sets as one table.

    The union of the file schemas is taken from the footers (``mergeSchema``);
    the folder is then read again with all of those names as text, so
    partition values keep their text and columns match by name.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    names = [c for c in merged.columns]
    for c in contract.staging_columns:
        if c not in names:
            names.append(c)
    schema = ", ".join(f"`{c}` STRING" for c in names)
    extra = [c for c in names if c not in contract.staging_columns]
    return partition_text(spark.read.schema(schema).parquet(path).select(*contract.staging_columns, *extra), contract)
