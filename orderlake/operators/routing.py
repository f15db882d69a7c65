"""Object notifications: which start an ingest run, which job runs, and
de-duplication of notifications that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.contract import LARGE_FILE_BYTES, RAW_BUCKET

EVENT_COLUMNS = ("event_id", "event_time", "received_at", "event_name", "bucket",
                 "object_key", "object_size", "etag")


def starts_run(bucket: str = RAW_BUCKET) -> Column:
    """An object created in the raw bucket under a key ending in `.csv` (case-sensitive)."""
    return (F.col("event_name").startswith("ObjectCreated:")
            & (F.col("bucket") == F.lit(bucket))
            & F.col("object_key").endswith(".csv"))


def job_for_size(size: Column, threshold: int = LARGE_FILE_BYTES) -> Column:
    return F.when(size < F.lit(threshold), F.lit("small")).otherwise(F.lit("large"))


def write_mode_for_size(size: Column, threshold: int = LARGE_FILE_BYTES) -> Column:
    return F.when(size < F.lit(threshold), F.lit("append")).otherwise(F.lit("overwrite"))


def route_upload_events(events: DataFrame, bucket: str = RAW_BUCKET,
                        threshold: int = LARGE_FILE_BYTES) -> DataFrame:
    """Every delivered notification that starts a run, with the job it starts."""
    return events.where(starts_run(bucket)).select(
        "event_id", "received_at", "object_key", "object_size",
        job_for_size(F.col("object_size"), threshold).alias("job"),
    )


def size_route(events: DataFrame, threshold: int = LARGE_FILE_BYTES) -> DataFrame:
    """Write mode per notification with a size: append below the threshold, else overwrite."""
    return events.where(F.col("object_size").isNotNull()).select(
        "event_id", "object_key", "object_size",
        write_mode_for_size(F.col("object_size"), threshold).alias("write_mode"),
    )


def dedupe_upload_events(events: DataFrame) -> DataFrame:
    """One copy per event_id: the earliest received, ties broken by the remaining
    columns in order, nulls first.

    A min over a struct is an aggregate with a map-side partial step, so an
    event id delivered many times is reduced inside each task, not in one group.
    """
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    first = events.groupBy("event_id").agg(F.min(F.struct("received_at", *rest)).alias("c"))
    return first.select("event_id", *[F.col(f"c.{c}").alias(c) for c in EVENT_COLUMNS[1:]])


def runs(events: DataFrame, bucket: str = RAW_BUCKET) -> DataFrame:
    """Uploads that start a run, one per notification id."""
    return dedupe_upload_events(events.where(starts_run(bucket)))


def by_size_retained_uploads(events: DataFrame, bucket: str = RAW_BUCKET,
                             threshold: int = LARGE_FILE_BYTES) -> DataFrame:
    """Uploads whose rows remain in staging under the size rule: from the last
    large upload (ordered by event time, key, id) onward, or all when none is large."""
    uploads = runs(events, bucket).select("event_id", "event_time", "object_key", "object_size")
    # Times travel to the driver and back as integers, so no time zone applies.
    order = F.struct(F.unix_micros("event_time").alias("t"), "object_key", "event_id")
    last_large = (uploads.where(F.col("object_size") >= F.lit(threshold))
                  .agg(F.max(order).alias("m")).collect()[0]["m"])
    if last_large is None:
        return uploads
    bound = F.struct(F.lit(last_large["t"]).alias("t"),
                     F.lit(last_large["object_key"]).alias("object_key"),
                     F.lit(last_large["event_id"]).alias("event_id"))
    return uploads.where(order >= bound)
