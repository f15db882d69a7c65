"""Streaming routing of upload notifications and streaming lookup answers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.contract import LARGE_FILE_BYTES, RAW_BUCKET
from orderlake.operators.lookups import answer_from_published
from orderlake.operators.routing import job_for_size, starts_run

FIRST_DDL = "event_id BIGINT, event_name STRING, bucket STRING, object_key STRING, object_size BIGINT"
FIRST_COLUMNS = ["event_id", "event_name", "bucket", "object_key", "object_size"]
ANSWER_DDL = "request_id BIGINT, status_code INT, record STRING"
ROUTED_DDL = "event_id BIGINT, object_key STRING, object_size BIGINT, job STRING"

# Columns that order the copies of one notification: earliest received first,
# then the remaining columns with nulls first.
COPY_ORDER = ("received_at", "event_time", "event_name", "bucket", "object_key", "object_size", "etag")


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest copy of each event id among the rows of one task."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held)
    keys = [(c, "ascending") for c in ("event_id", *COPY_ORDER)]
    rows = rows.take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start")).combine_chunks()
    ids = rows["event_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    yield from rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[:len(ids)])).select(FIRST_COLUMNS).to_batches()


def start_event_routing(events: DataFrame, output: str, checkpoint: str, bucket: str = RAW_BUCKET,
                        threshold: int = LARGE_FILE_BYTES, available_now: bool = True) -> StreamingQuery:
    """Route notifications that start a run, each event id once, as they arrive.

    The first received copy of a notification decides, as when copies are
    removed in batch; a later copy that differs starts nothing.

    The copies that arrive in one batch meet in one task, which keeps the first.
    Seen ids live in the checkpointed state store, so each batch costs work in
    proportion to its own rows, however long the stream has run; the Parquet
    file sink commits each batch exactly once.
    """
    firsts = (events.select("event_id", *COPY_ORDER).repartition("event_id")
              .mapInArrow(_first_copies, FIRST_DDL).dropDuplicates(["event_id"]))
    routed = firsts.where(starts_run(bucket)).select("event_id", "object_key", "object_size",
                           job_for_size(F.col("object_size"), threshold).alias("job"))
    writer = (routed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def start_lookup_answers(requests: DataFrame, published: dict[str, DataFrame], output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Answer requests as they arrive from the published models.

    A batch reads only the model rows that its requests ask for. Its answers are
    a partition of their own in ``output``, replaced when the batch is replayed,
    so every request is answered exactly once across restarts.
    """
    def write(answers: DataFrame, batch_id: int, mode: str) -> None:
        (answers.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode(mode)
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output))

    # An empty folder to read from, should no request arrive.
    write(requests.sparkSession.createDataFrame([], ANSWER_DDL), -1, "append")
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(answer_from_published(batch, published), batch_id, "overwrite"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(f"{ANSWER_DDL}, batch BIGINT").parquet(output).drop("batch")
