"""Streaming ingest: stage each delivered CSV version as it arrives.

The source is a stream of file versions (``file_path, modified_at,
size_bytes, body``): Spark's ``binaryFile`` stream over a landing folder, or a
delivery log table read as a stream. Every `.csv` version is one delivery, so a
rewritten path or a resent copy is staged again.

Each micro-batch is processed in ``foreachBatch`` with the small-file rules and
written to staging under its own ``ingest_batch`` partition with dynamic
overwrite: if a batch is replayed after a failure, its write replaces its own
earlier files. Batches carry the id of their stream, which its checkpoint
keeps, so several streams can feed one staging table. The checkpoint is the
only progress state: a restart neither skips nor repeats a delivery.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.contract import ORDER_FEED, SMALL_FILE_SAMPLE, FeedContract
from orderlake.operators.cleaning import drop_null_tokens_required
from orderlake.operators.models import build_models
from orderlake.operators.validation import accepted, check_files, check_leniently, rejected
from orderlake.plans.merge import create_models, merge_batch
from orderlake.sinks.errors import append_errors
from orderlake.sinks.models import publish_models
from orderlake.sinks.staging import (BATCH_COLUMN, DELIVERY_COLUMN, delivery_id, partition_text, read_staging,
                                     write_staging_batches)
from orderlake.sources.csv_text import header_width, parse_records
from orderlake.sources.landing import csv_files, deliveries_manifest


@dataclass
class StreamTarget:
    staging_path: str
    errors_path: str
    verdicts_path: str
    checkpoint: str
    database: str | None = None  # publish the models here after each accepting batch
    models_root: str | None = None
    refresh: str = "merge"  # "merge": update from the batch; "rebuild": rebuild from all staging
    staging_table: str | None = None  # catalog name under which staging is registered
    skip_staged: bool = False  # leave out deliveries that another stream or load has staged


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it created the checkpoint."""
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(stored)["id"].replace("-", "")


def start_manifest_stream(files: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Emit each `.csv` file version once into a Parquet folder (exactly once via
    the file sink's commit log)."""
    writer = (deliveries_manifest(files).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def _without_staged(files: DataFrame, name: str, target: StreamTarget) -> DataFrame:
    """The deliveries of which staging holds no rows, but for those of the batch ``name`` itself.

    Staging is its own ledger: a delivery's rows and their origin are written
    together. The column that names it is almost free to read, as it repeats for
    all rows of a file. The staged deliveries are written down first, so that the
    planner sees how few they are and doesn't shuffle file bodies.
    """
    spark, path = files.sparkSession, f"{target.verdicts_path}/staged={name}"
    staged = (spark.table(target.staging_table).where(F.col(BATCH_COLUMN) != name)
              .select(F.col(DELIVERY_COLUMN).alias("staged_delivery")))
    own = files.select(delivery_id(F.col("file_path"), F.col("modified_at")).alias("own"))
    own.join(staged, F.col("own") == F.col("staged_delivery"), "left_semi").write.mode("overwrite").parquet(path)
    known = spark.read.schema("own STRING").parquet(path)
    return files.join(known, delivery_id(files["file_path"], files["modified_at"]) == known["own"], "left_anti")


def stage_deliveries(files: DataFrame, name: str, target: StreamTarget, contract: FeedContract = ORDER_FEED,
                     check: Callable[..., DataFrame] = check_files) -> bool:
    """Validate, clean and stage file versions as the batch ``name``; returns whether any was accepted.

    Staging the same batch again replaces its own rows. ``check`` decides which
    files are accepted, and how their headers read.
    """
    spark, files = files.sparkSession, csv_files(files)
    if target.skip_staged and spark.catalog.tableExists(target.staging_table):
        files = _without_staged(files, name, target)
    checked = check(files, SMALL_FILE_SAMPLE, contract)
    verdicts_path = f"{target.verdicts_path}/batch={name}"
    checked.drop("body").write.mode("overwrite").parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    append_errors(rejected(verdicts), target.errors_path, name)
    if accepted(verdicts).isEmpty():
        return False
    rows = parse_records(accepted(checked), contract, ("file_path", "modified_at"), header_width(accepted(verdicts)))
    cleaned = drop_null_tokens_required(rows, contract).withColumns({
        "_batch": F.lit(name), DELIVERY_COLUMN: delivery_id(F.col("file_path"), F.col("modified_at"))})
    write_staging_batches(cleaned, target.staging_path, "_batch", contract, target.staging_table)
    return True


def rescue_deliveries(files: DataFrame, name: str, target: StreamTarget, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Stage files that were rejected for their delimiter or the spelling of their header names.

    Any delimiter that is detected will do, and names match whatever their case
    and outer blanks. Staging tells which deliveries it already holds, so files
    accepted before, and files rescued by an earlier batch, aren't staged again.
    Files that stay rejected are logged with their reason. Returns the added
    rows, with the ``file_path`` they came from.
    """
    spark = files.sparkSession
    lenient = replace(contract, allowed_delimiters=contract.candidate_delimiters)
    columns = ["file_path", *contract.staging_columns]
    if not stage_deliveries(files, name, replace(target, skip_staged=True), lenient, check_leniently):
        return spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in columns))
    added = spark.table(target.staging_table).where(F.col(BATCH_COLUMN) == name)
    return partition_text(added, contract).withColumn(
        "file_path", F.regexp_replace(DELIVERY_COLUMN, r"@-?[0-9]+\z", "")).select(*columns)


def ingest_batch(batch: DataFrame, batch_id: int, target: StreamTarget,
                 contract: FeedContract = ORDER_FEED) -> bool:
    """Stage one micro-batch of deliveries; returns whether any delivery was
    accepted (and then refreshes the models if configured)."""
    spark = batch.sparkSession
    stream = stream_id(spark, target.checkpoint)
    name = f"{stream}-{batch_id}"
    if not stage_deliveries(batch, name, target, contract):
        return False
    if target.database and target.refresh == "rebuild":
        staging = read_staging(spark, target.staging_path, contract, extra=(BATCH_COLUMN,))
        publish_models(build_models(staging), target.database, target.models_root)
    elif target.database:
        delta = read_staging(spark, target.staging_path, contract, extra=(BATCH_COLUMN,)) \
            .where(F.col(BATCH_COLUMN) == name).drop(BATCH_COLUMN)
        merge_batch(spark, delta, batch_id, target.database, target.models_root,
                    f"{target.models_root.rstrip('/')}/_parts", stream)
    return True


def start_file_ingest(files: DataFrame, target: StreamTarget, contract: FeedContract = ORDER_FEED,
                      available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``target.database`` set, the six models are
    brought up to date with all of staging after every batch that accepts a
    delivery: merged from the batch (default) or rebuilt from all of staging."""
    if target.database and target.refresh == "merge":
        create_models(files.sparkSession, target.database, target.models_root,
                            f"{target.models_root.rstrip('/')}/_parts")
    writer = (files.writeStream
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, target, contract))
              .option("checkpointLocation", target.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_streamed_staging(spark: SparkSession, path: str, contract: FeedContract = ORDER_FEED) -> DataFrame:
    return read_staging(spark, path, contract, extra=(BATCH_COLUMN,)).drop(BATCH_COLUMN)
