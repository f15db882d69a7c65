"""Incremental model update: merge a newly staged batch into the published models.

Instead of rebuilding from all of staging, only the batch is aggregated, and
merging the same batch again (a replay after a failure) changes nothing:

* distinct models (clients, products, orders): the batch's distinct rows that
  are not yet published (null-safe anti-join) are appended;
* sales per product, rows per status and orders per client: the contribution of
  each stream's batch is kept in its own partition (dynamic overwrite), and the
  published totals are re-summed from the newest cumulative checkpoint plus the
  contributions after it.

A batch contributes the (order, client) pairs that the orders model does not hold
yet, so an order seen in two batches counts once. Merge one batch at a time.

Re-summed tables are written as a new version folder and the catalog entry is
pointed at it, so readers never see a half-written table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import total_to_text
from orderlake.operators.models import MODEL_BUILDERS, MODEL_COLUMNS, MODEL_KEYS, sales_totals


def _published_near(spark: SparkSession, fresh: DataFrame, name: str, database: str) -> DataFrame:
    """Published rows in the batch's key range. Tables are sorted by key inside each
    file, so row-group statistics skip the rest."""
    key = MODEL_KEYS[name]
    low, high = fresh.agg(F.min(key), F.max(key)).first()
    return spark.table(f"{database}.{name}").where(F.col(key).between(low, high) | F.col(key).isNull())


def _unpublished(fresh: DataFrame, current: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """The batch's rows that the table does not hold yet.

    The published rows matching the batch are found with a semi-join whose
    build side is the (small) batch, so the table is never shuffled; the final
    anti-join is between two small frames.
    """
    existing = current.join(fresh, [current[c].eqNullSafe(fresh[c]) for c in cols], "left_semi").select(*cols)
    return fresh.join(existing, [fresh[c].eqNullSafe(existing[c]) for c in cols], "left_anti").select(*cols)


def _append_new_rows(spark: SparkSession, delta: DataFrame, name: str, database: str) -> None:
    """Append the batch's distinct rows the model does not hold yet."""
    fresh = MODEL_BUILDERS[name](delta)
    new_rows = _unpublished(fresh, _published_near(spark, fresh, name, database), MODEL_COLUMNS[name])
    new_rows.sortWithinPartitions(MODEL_KEYS[name]).write.mode("append").format("parquet") \
        .saveAsTable(f"{database}.{name}")
    spark.catalog.refreshTable(f"{database}.{name}")


def _new_orders_per_client(spark: SparkSession, delta: DataFrame, database: str) -> DataFrame:
    """Per client: the batch's orders that the orders model does not hold yet."""
    pair = ("order_id", "client_id")
    fresh = delta.select(*pair).distinct()
    new = _unpublished(fresh, _published_near(spark, fresh, "orders", database), pair)
    return new.groupBy("client_id").agg(F.count("order_id").alias("n"))


def _replace_version(spark: SparkSession, df: DataFrame, name: str, database: str, root: str) -> None:
    path = f"{root.rstrip('/')}/{name}_v{uuid.uuid4().hex[:8]}"
    df.select(*MODEL_COLUMNS[name]).sortWithinPartitions(MODEL_KEYS[name]) \
        .write.mode("overwrite").parquet(path)
    spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"{database}.{name}")


PART_DDL = {
    "sales_per_product": "product_id STRING, total DECIMAL(38,10), wide DOUBLE, stream STRING, batch_id BIGINT",
    "orders_status_summary": "status STRING, n BIGINT, stream STRING, batch_id BIGINT",
    "orders_per_client": "client_id STRING, n BIGINT, stream STRING, batch_id BIGINT",
}
PART_VALUES = {"sales_per_product": ("total", "wide"), "orders_status_summary": ("n",),
               "orders_per_client": ("n",)}


def create_models(spark: SparkSession, database: str, root: str, parts_root: str) -> None:
    """Create the six model tables (empty) and the per-batch contribution folders."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, cols in MODEL_COLUMNS.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            ddl = ", ".join(f"`{c}` STRING" for c in cols)
            spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet "
                      f"LOCATION '{root.rstrip('/')}/{name}'")
    for name, ddl in PART_DDL.items():
        spark.createDataFrame([], ddl).write.mode("append").partitionBy("stream", "batch_id") \
            .parquet(f"{parts_root.rstrip('/')}/{name}")
        spark.createDataFrame([], ddl.replace("batch_id", "upto")).write.mode("append").partitionBy("stream", "upto") \
            .parquet(f"{parts_root.rstrip('/')}/{name}_cumulative")


def _write_part(df: DataFrame, stream: str, batch_id: int, path: str) -> None:
    (df.withColumns({"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("bigint")})
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("stream", "batch_id").parquet(path))


# Every this many batches of a stream its re-summed totals are kept as a
# cumulative checkpoint, so a publish reads one checkpoint per stream plus at
# most this many contribution partitions.
CHECKPOINT_EVERY = 16


def _totals(spark: SparkSession, name: str, stream: str, batch_id: int, parts_root: str,
            every: int | None = None) -> DataFrame:
    """Totals per key over the contributions of all streams.

    Each stream starts from its newest cumulative checkpoint and adds the
    contributions after it (pruned by partition). For ``stream`` only
    checkpoints strictly below ``batch_id`` count, so a replayed batch is summed
    from the same inputs; when its span reaches ``every`` batches, the sum is
    stored as its next checkpoint.
    """
    every = every or CHECKPOINT_EVERY
    key, values = MODEL_KEYS[name], PART_VALUES[name]
    path = f"{parts_root.rstrip('/')}/{name}"
    parts = spark.read.schema(PART_DDL[name]).parquet(path)
    stored_ddl = PART_DDL[name].replace("batch_id", "upto")
    stored = spark.read.schema(stored_ddl).parquet(f"{path}_cumulative")
    summed = lambda df: df.groupBy(key).agg(*[F.sum(v).alias(v) for v in values])
    # One row per stream that ever wrote here. Sums run through its newest batch,
    # so that re-running an older one republishes the same totals.
    newest = {r[0]: r[1] for r in parts.groupBy("stream").agg(F.max("batch_id")).collect()}
    newest[stream] = max(batch_id, newest.get(stream, batch_id))
    below = F.when(F.col("stream") == stream, F.col("upto") < newest[stream]).otherwise(True)
    bases = {r[0]: r[1] for r in stored.where(below).groupBy("stream").agg(F.max("upto")).collect()}
    total = None
    for name_, last in sorted(newest.items()):
        base = bases.get(name_, -1)
        own = summed(parts.where((F.col("stream") == name_) & (F.col("batch_id") > base)).select(key, *values)
                     .union(stored.where((F.col("stream") == name_) & (F.col("upto") == base)).select(key, *values)))
        if name_ == stream and last - base >= every:
            (own.withColumns({"stream": F.lit(stream), "upto": F.lit(last).cast("bigint")})
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream", "upto").parquet(f"{path}_cumulative"))
            own = (spark.read.schema(stored_ddl).parquet(f"{path}_cumulative")
                   .where((F.col("stream") == stream) & (F.col("upto") == last)).select(key, *values))
        total = own if total is None else total.union(own)
    return summed(total)


def merge_batch(spark: SparkSession, delta: DataFrame, batch_id: int, database: str,
                root: str, parts_root: str, stream: str = "batch") -> None:
    """Bring the published models up to date with one batch of a stream, such that
    running it again for the same batch (a replay) changes nothing.

    * distinct models append only rows they do not hold yet;
    * the three totals keep one contribution per stream and batch (dynamic
      overwrite of that partition) and are re-summed from them;
    * new orders per client are counted before the orders model gets them, and
      a count that is already kept stays, since on a replay they aren't new.

    ``stream`` tells streams apart that feed the same models, since each
    numbers its batches from zero.
    """
    def contribute(name: str, contribution: DataFrame) -> None:
        _write_part(contribution, stream, batch_id, f"{parts_root.rstrip('/')}/{name}")

    def publish(name: str, published: dict) -> None:
        totals = _totals(spark, name, stream, batch_id, parts_root)
        _replace_version(spark, totals.select(MODEL_KEYS[name], *[c.alias(n) for n, c in published.items()]),
                         name, database, root)

    def merge_orders() -> None:
        kept = spark.read.schema(PART_DDL["orders_per_client"]).parquet(f"{parts_root.rstrip('/')}/orders_per_client")
        if kept.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
            contribute("orders_per_client", _new_orders_per_client(spark, delta, database))
        _append_new_rows(spark, delta, "orders", database)
        publish("orders_per_client", {"total_orders": F.col("n").cast("string")})

    def merge_sales() -> None:
        contribute("sales_per_product", sales_totals(delta))
        publish("sales_per_product", {"total_sales": total_to_text(F.col("total"), F.col("wide"))})

    def merge_status() -> None:
        contribute("orders_status_summary", delta.groupBy("status").agg(F.count(F.lit(1)).alias("n")))
        publish("orders_status_summary", {"total": F.col("n").cast("string")})

    with ThreadPoolExecutor(max_workers=5) as pool:
        steps = [pool.submit(_append_new_rows, spark, delta, name, database) for name in ("clients", "products")]
        steps += [pool.submit(step) for step in (merge_orders, merge_sales, merge_status)]
    for step in steps:
        step.result()
