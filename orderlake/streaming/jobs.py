"""Streaming job entry points over a folder of input tables.

Each input table is read as a stream (its Parquet files are the arrivals),
processed until everything available is consumed
(``availableNow``), and the job returns what the stream wrote. Progress lives
in a checkpoint under the job's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.checks import duplicate_deliveries
from orderlake.operators.erasure import erase_records, erase_rows
from orderlake.operators.models import build_models
from orderlake.plans.jobs import file_versions, staging_from_feed, table
from orderlake.plans.pipeline import published_records
from orderlake.sinks.models import publish_models, read_published
from orderlake.sinks.partitions import withdraw_deliveries
from orderlake.sinks.staging import create_staging, read_staging_table
from orderlake.sources.landing import FILE_VERSION_COLUMNS, csv_files, latest_versions
from orderlake.streaming.events import (
    ROUTED_DDL,
    read_answers,
    start_event_routing,
    start_lookup_answers,
)
from orderlake.streaming.files import (
    StreamTarget,
    read_streamed_staging,
    rescue_deliveries,
    stage_deliveries,
    start_file_ingest,
    start_manifest_stream,
)
from orderlake.workspace import Workspace

MANIFEST_DDL = "path STRING, length BIGINT, modification_time TIMESTAMP"


def _stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table read as a stream, be it one Parquet file or a folder of them.

    Spark streams a path that is a single file only if it is written as a
    pattern; the base path keeps the columns of a partitioned table.
    """
    schema = spark.read.parquet(table(tables_dir, name)).schema
    return (spark.readStream.schema(schema).option("basePath", tables_dir)
            .parquet(table(tables_dir, f"[{name[0]}]{name[1:]}")))


def stream_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of delivered file versions read as a stream."""
    return _stream_table(spark, tables_dir, "landed_files").select(*FILE_VERSION_COLUMNS)


def stream_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every `.csv` file version once, as versions arrive."""
    ws = Workspace(spark, "stream_manifest")
    files = stream_deliveries(spark, tables_dir)
    start_manifest_stream(files, ws.path("manifest"), ws.path("checkpoints", "manifest")).awaitTermination()
    return spark.read.schema(MANIFEST_DDL).parquet(ws.path("manifest"))


def _stream_ingest(spark: SparkSession, tables_dir: str, ws: Workspace, publish: bool) -> StreamTarget:
    """Run the ingest stream over the delivered file versions until caught up."""
    target = StreamTarget(
        staging_path=ws.path("staging", "orders"), errors_path=ws.path("ingest_errors"),
        verdicts_path=ws.path("verdicts"), checkpoint=ws.path("checkpoints", "ingest"),
        database=ws.database("analytics") if publish else None,
        models_root=ws.path("models") if publish else None,
        staging_table=f"{ws.database('staging')}.orders",
    )
    create_staging(spark, target.staging_path)
    files = stream_deliveries(spark, tables_dir)
    start_file_ingest(files, target).awaitTermination()
    return target


def stream_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging built from each `.csv` version as it arrives (small-file rules)."""
    ws = Workspace(spark, "stream_ingest")
    target = _stream_ingest(spark, tables_dir, ws, publish=False)
    return read_streamed_staging(spark, target.staging_path)


def stream_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six published models, kept equal to all of staging after every accepting batch."""
    ws = Workspace(spark, "stream_refresh")
    target = _stream_ingest(spark, tables_dir, ws, publish=True)
    if not spark.catalog.tableExists(f"{target.database}.clients"):
        return spark.createDataFrame([], "model STRING, record STRING")
    return published_records(spark, target.database)


def stream_upload_event_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications routed to the small or large job as they arrive, each id once."""
    ws = Workspace(spark, "stream_routing")
    events = _stream_table(spark, tables_dir, "upload_events")
    start_event_routing(events, ws.path("routed"), ws.path("checkpoints", "routing")).awaitTermination()
    return spark.read.schema(ROUTED_DDL).parquet(ws.path("routed"))


def stream_lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models built from the cleaned feed, then answer the request
    stream against the published tables."""
    ws = Workspace(spark, "stream_lookups")
    database = ws.database("analytics")
    publish_models(build_models(staging_from_feed(spark, tables_dir)), database, ws.path("models"))
    requests = _stream_table(spark, tables_dir, "lookup_requests")
    start_lookup_answers(requests, read_published(spark, database), ws.path("answers"),
                         ws.path("checkpoints", "answers")).awaitTermination()
    return read_answers(spark, ws.path("answers"))


def withdraw_repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every delivery, take those out again that repeat an earlier one byte for byte, and
    publish the models from what remains, since each resend inflates sales and status counts."""
    ws = Workspace(spark, "withdraw_repeats")
    target = _stream_ingest(spark, tables_dir, ws, publish=False)
    if not spark.catalog.tableExists(target.staging_table):
        return spark.createDataFrame([], "model STRING, record STRING")
    withdraw_deliveries(spark, target.staging_table, duplicate_deliveries(file_versions(spark, tables_dir)))
    database = ws.database("analytics")
    publish_models(build_models(read_staging_table(spark, target.staging_table)), database, ws.path("models"))
    return published_records(spark, database)


def restage_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the landing files, then also those that were rejected only for their delimiter or the
    spelling of their header names; returns the rows that this adds."""
    ws = Workspace(spark, "restage_rejected")
    target = StreamTarget(
        staging_path=ws.path("staging", "orders"), errors_path=ws.path("ingest_errors"), verdicts_path=ws.path("verdicts"),
        checkpoint=ws.path("checkpoints"), staging_table=f"{ws.database('staging')}.orders")
    files = latest_versions(csv_files(file_versions(spark, tables_dir)))
    stage_deliveries(files, "accepted", target)
    return rescue_deliveries(files, "rescued", target)


def erase_clients(spark: SparkSession, tables_dir: str, client_ids: tuple[str, ...] = ("C00000003", "C00000007")) -> DataFrame:
    """Erase clients wherever they are kept: from staging and the published models, which this run
    makes first, and from every delivered file version, whose remaining text is returned."""
    ws = Workspace(spark, "erase_clients")
    target = _stream_ingest(spark, tables_dir, ws, publish=False)
    if spark.catalog.tableExists(target.staging_table):
        database = ws.database("analytics")
        publish = lambda: publish_models(build_models(read_staging_table(spark, target.staging_table)), database, ws.path("models"))
        publish()
        if erase_rows(spark, target.staging_table, client_ids, ws.path("remaining_rows")):
            publish()
    return erase_records(file_versions(spark, tables_dir), client_ids, ws.path("headers"))
