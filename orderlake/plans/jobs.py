"""Job entry points: each takes a session and the folder holding the input
tables (``feed_rows``, ``landed_files``, ``upload_events``, ``lookup_requests``
as Parquet) and returns the job's result as a DataFrame.

Jobs that write (staging, models, error tables) do so under a fresh
:class:`~orderlake.workspace.Workspace` and return a DataFrame that reads
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, SMALL_FILE_SAMPLE
from orderlake.operators import (baskets, checks, cleaning, clients, lookups, models, prices, publication, routing,
                                 validation)
from orderlake.plans.ingest import IngestTarget, ingest_landing, ingest_landing_folder
from orderlake.plans.pipeline import published_records, rebuild_models as rebuild_and_publish
from orderlake.sinks.errors import append_errors, read_errors
from orderlake.sinks.models import publish_models, read_published
from orderlake.sinks.staging import read_staging, write_staging
from orderlake.sources import csv_text, landing
from orderlake.sources.inference import infer_types
from orderlake.workspace import Workspace


def table(tables_dir: str, name: str) -> str:
    """Path of one input table (Parquet) in the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines as read from delivered CSV files, with the name of their file."""
    return spark.read.parquet(table(tables_dir, "feed_rows"))


def staging_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows as ingest leaves them: feed rows without the source file
    name and without rows lacking a mandatory value."""
    return cleaning.drop_null_required(feed_rows(spark, tables_dir)).select(*ORDER_FEED.staging_columns)


def file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file version of the landing folder, with its content."""
    return landing.read_file_versions(spark, table(tables_dir, "landed_files"))


def upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object notifications from the landing bucket, redeliveries included."""
    return spark.read.parquet(table(tables_dir, "upload_events"))


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged lookup requests against the published models."""
    return spark.read.parquet(table(tables_dir, "lookup_requests"))


def empty_staging(spark: SparkSession) -> DataFrame:
    """An empty staging frame, returned when a run stages nothing."""
    return spark.createDataFrame([], ORDER_FEED.staging_ddl)


def ingest_target(ws: Workspace, register: bool = True) -> IngestTarget:
    """Staging, error and verdict locations for one run in ``ws``."""
    staging_table = f"{ws.database('staging')}.orders" if register else None
    return IngestTarget(
        staging_path=ws.path("staging", "orders"), staging_table=staging_table,
        errors_path=ws.path("ingest_errors"), verdicts_path=ws.path("verdicts"), run_id=ws.run_id,
    )


# ---- landing files ---------------------------------------------------------

def csv_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV files present now (latest version per path): path, size, time."""
    return landing.csv_file_manifest(file_versions(spark, tables_dir))


def _current_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.latest_versions(landing.csv_files(file_versions(spark, tables_dir)))


def csv_delimiter_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected delimiter and header of each landing CSV file (2,048-character sample)."""
    detected = csv_text.detect_delimiter(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    return detected.select("file_path", "delimiter", "header")


def csv_delimiter_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landing CSV file's delimiter is one the feed allows."""
    return validation.delimiter_check(csv_text.detect_delimiter(_current_csv(spark, tables_dir)))


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required header names each landing CSV file lacks."""
    return validation.required_columns_check(csv_text.detect_delimiter(_current_csv(spark, tables_dir)))


def csv_scan_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of the accepted files, all text, columns matched by header name."""
    checked = validation.check_files(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    return csv_text.parse_records(validation.accepted(checked))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of the accepted files with inferred column types (after null tokens)."""
    checked = validation.check_files(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    rows = cleaning.null_tokens(csv_text.parse_records(validation.accepted(checked)))
    return infer_types(rows, keep=("file_path",))


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing CSV file: delimiter, verdict, records parsed, kept and dropped."""
    checked = validation.check_files(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    return checks.landing_file_report(checked)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions whose content repeats an earlier delivery byte for byte."""
    return checks.duplicate_deliveries(file_versions(spark, tables_dir))


def file_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose inferred type differs between delivered files."""
    checked = validation.check_files(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    rows = cleaning.null_tokens(csv_text.parse_records(validation.accepted(checked)))
    return checks.file_type_drift(rows)


def ingest_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every landing CSV and append the rejected ones to the error table."""
    ws = Workspace(spark, "ingest_error_log")
    checked = validation.check_files(_current_csv(spark, tables_dir), SMALL_FILE_SAMPLE)
    append_errors(validation.rejected(checked), ws.path("ingest_errors"), ws.run_id)
    return (read_errors(spark, ws.path("ingest_errors"))
            .where(F.col("run_id") == ws.run_id).select("file_path", "reason", "detail"))


def _ingest(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    ws = Workspace(spark, f"ingest_{mode}")
    target = ingest_target(ws)
    outcome = ingest_landing(spark, file_versions(spark, tables_dir), mode, target)
    if not outcome.staged:
        return empty_staging(spark)
    return read_staging(spark, target.staging_path)


def ingest_landing_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large-file ingest: accepted rows replace all of staging."""
    return _ingest(spark, tables_dir, "overwrite")


def ingest_landing_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-file ingest: null tokens become null and rows are appended to staging."""
    return _ingest(spark, tables_dir, "append")


def ingest_landing_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest routing each file by its size; the last large file replaces staging."""
    return _ingest(spark, tables_dir, "by_size")


def ingest_folder(spark: SparkSession, tables_dir: str, mode: str = "by_size") -> DataFrame:
    """Stage a folder of real CSV files; ``tables_dir`` is that folder."""
    target = ingest_target(Workspace(spark, "ingest_folder"))
    outcome = ingest_landing_folder(spark, tables_dir, mode, target)
    return read_staging(spark, target.staging_path) if outcome.staged else empty_staging(spark)


def pipeline_end_to_end(spark: SparkSession, tables_dir: str, mode: str = "append") -> DataFrame:
    """Validate, clean and stage the landing files under one ingest policy
    (``append`` by default, ``overwrite`` or ``by_size``), then rebuild and
    publish the six models. A rejected file contributes nothing; when every
    file is rejected nothing is published and the result is empty."""
    ws = Workspace(spark, f"pipeline_{mode}")
    target = ingest_target(ws)
    outcome = ingest_landing(spark, file_versions(spark, tables_dir), mode, target)
    if not outcome.staged:
        return spark.createDataFrame([], "model STRING, record STRING")
    database = ws.database("analytics")
    rebuild_and_publish(spark, target.staging_path, database, ws.path("models"))
    return published_records(spark, database)


def refresh_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the landing folder by the size rule, then rebuild and publish the models."""
    return pipeline_end_to_end(spark, tables_dir, "by_size")


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for a size-rule ingest of the landing folder: files seen, accepted,
    rejected per reason, rows staged and the write mode chosen."""
    ws = Workspace(spark, "ingest_summary")
    target = ingest_target(ws, register=False)
    outcome = ingest_landing(spark, file_versions(spark, tables_dir), "by_size", target)
    verdicts = spark.read.parquet(target.verdicts_path)
    per_file = (verdicts.groupBy().agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason") == "delimiter_undetected", 1)).alias("delimiter_undetected"),
        F.count(F.when(F.col("reason") == "delimiter_not_allowed", 1)).alias("delimiter_not_allowed"),
        F.count(F.when(F.col("reason") == "missing_columns", 1)).alias("missing_columns"),
    ))
    staged = read_staging(spark, target.staging_path).count() if outcome.staged else 0
    return per_file.select(
        "*", F.lit(staged).cast("bigint").alias("rows_staged"),
        F.lit(outcome.write_mode).cast("string").alias("write_mode"),
    )


# ---- staging and models from the feed ---------------------------------------

def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that carry all five mandatory values."""
    return cleaning.drop_null_required(feed_rows(spark, tables_dir))


def drop_null_tokens_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows after null tokens become null, without rows lacking a mandatory value."""
    return cleaning.drop_null_tokens_required(feed_rows(spark, tables_dir))


def quarantine_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ingest would drop, kept with the names of their missing columns in
    their own registered table."""
    ws = Workspace(spark, "quarantine")
    table = f"{ws.database('staging')}.quarantined_rows"
    (cleaning.quarantine_incomplete(feed_rows(spark, tables_dir))
        .write.mode("overwrite").format("parquet").option("path", ws.path("quarantine"))
        .saveAsTable(table))
    return spark.table(table)


def parquet_scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed as partitioned Parquet and read the folder back with its text intact."""
    ws = Workspace(spark, "staging_scan")
    path = ws.path("staging", "orders")
    write_staging(staging_from_feed(spark, tables_dir), path, "overwrite")
    return read_staging(spark, path)


def rebuild_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed, rebuild the six models from staging and publish them."""
    ws = Workspace(spark, "rebuild")
    staging_path = ws.path("staging", "orders")
    write_staging(staging_from_feed(spark, tables_dir), staging_path, "overwrite",
                  f"{ws.database('staging')}.orders")
    database = ws.database("analytics")
    rebuild_and_publish(spark, staging_path, database, ws.path("models"))
    return published_records(spark, database)


def model_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients model over the staged feed: distinct (id, name, channel)."""
    return models.model_clients(staging_from_feed(spark, tables_dir))


def model_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products model over the staged feed: distinct (id, description, price, ccf, volume)."""
    return models.model_products(staging_from_feed(spark, tables_dir))


def model_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders model over the staged feed: distinct (order, client, product, status)."""
    return models.model_orders(staging_from_feed(spark, tables_dir))


def model_orders_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct orders per client over the staged feed."""
    return models.model_orders_per_client(staging_from_feed(spark, tables_dir))


def model_sales_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of plain-number prices per product over the staged feed."""
    return models.model_sales_per_product(staging_from_feed(spark, tables_dir))


def model_orders_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staged rows per status."""
    return models.model_orders_status_summary(staging_from_feed(spark, tables_dir))


def approx_orders_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct orders per client, from one sketch per client."""
    return checks.approx_orders_per_client(staging_from_feed(spark, tables_dir))


def unparseable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price texts that add nothing to sales, per product, with their row counts."""
    return cleaning.unparseable_prices(staging_from_feed(spark, tables_dir))


def staging_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per (status, channel) partition."""
    return checks.staging_partition_counts(staging_from_feed(spark, tables_dir))


def conflicting_attributes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client and product ids published with more than one attribute variant."""
    staging = staging_from_feed(spark, tables_dir)
    return checks.conflicting_attributes(models.model_clients(staging), models.model_products(staging))


def model_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the models, then check the published tables."""
    ws = Workspace(spark, "consistency")
    staging_path = ws.path("staging", "orders")
    write_staging(staging_from_feed(spark, tables_dir), staging_path, "overwrite")
    published = rebuild_and_publish(spark, staging_path, ws.database("analytics"), ws.path("models"))
    return checks.model_consistency(read_staging(spark, staging_path), published)


def result_json_records(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    """Clients model rows as the JSON records the lookup API returns."""
    return lookups.result_json_records(models.model_clients(staging_from_feed(spark, tables_dir)), max_rows)


def lookup_model(spark: SparkSession, tables_dir: str, name: str, value: str | None) -> DataFrame:
    """Rows of one model whose key equals ``value``. The equality is pushed
    through the model's aggregation down to the Parquet scan of the feed."""
    return lookups.lookup(models.MODEL_BUILDERS[name](staging_from_feed(spark, tables_dir)), name, value)


def lookup_request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests the API refuses, with the reason."""
    return lookups.lookup_request_errors(lookup_requests(spark, tables_dir))


def serve_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status code and JSON records for every logged lookup request."""
    requests = lookup_requests(spark, tables_dir)
    asked = lookups.requested_models(staging_from_feed(spark, tables_dir), requests)
    return lookups.answer_requests(requests, lookups.keyed_records(asked))


def lookup_with_file_skipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the models, then answer the newest request of each path, reading only the files that may hold its key."""
    ws = Workspace(spark, "lookup_skipping")
    database = ws.database("analytics")
    publish_models(models.build_models(staging_from_feed(spark, tables_dir)), database, ws.path("models"))
    return lookups.answer_newest(lookup_requests(spark, tables_dir), read_published(spark, database))


# ---- clients, and publication of the models ----------------------------------

def client_channel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels each client was seen in, with first and last delivery file."""
    return clients.channel_history(cleaning.drop_null_required(feed_rows(spark, tables_dir)))


def client_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client behind the varying spellings of ids and names."""
    return clients.client_master(staging_from_feed(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often ordered with each product, for recommendations."""
    return baskets.bought_together(models.model_orders(staging_from_feed(spark, tables_dir)))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which price each product had from which day to which."""
    return prices.price_history(cleaning.drop_null_required(feed_rows(spark, tables_dir)))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged prices far from what the product usually costs, such as a lost decimal point."""
    return prices.price_outliers(staging_from_feed(spark, tables_dir))


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, clients and sales per month and channel, with subtotals and a grand total."""
    return prices.sales_report(cleaning.drop_null_required(feed_rows(spark, tables_dir)))


def stale_models_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published models that are older than the newest staging batch."""
    return publication.stale_models(spark.read.parquet(table(tables_dir, "table_writes")))


def model_publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each staged upload took to reach all six published models."""
    return publication.publication_lag(spark.read.parquet(table(tables_dir, "table_writes")))


# ---- upload notifications ----------------------------------------------------

def route_upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications that start an ingest run, with the job (small or large) they start."""
    return routing.route_upload_events(upload_events(spark, tables_dir))


def size_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mode per notification with a size: append below 500 MiB, else overwrite."""
    return routing.size_route(upload_events(spark, tables_dir))


def dedupe_upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each notification id: the earliest received."""
    return routing.dedupe_upload_events(upload_events(spark, tables_dir))


def by_size_retained_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose rows remain in staging under the size rule."""
    return routing.by_size_retained_uploads(upload_events(spark, tables_dir))


def cast_all_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notifications with every column as text (timestamps in UTC)."""
    return cleaning.cast_all_to_string(upload_events(spark, tables_dir).select(*routing.EVENT_COLUMNS))

