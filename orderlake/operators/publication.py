"""Whether the published models keep up with staging, from the log of table writes.

A write counts once it succeeded and its end was logged. A model write holds
what was staged by its start. All results are per deployment stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.models import MODEL_NAMES


def _counting(writes: DataFrame) -> DataFrame:
    return writes.where((F.col("state") == "SUCCEEDED") & F.col("finished_at").isNotNull())


def staging_writes(writes: DataFrame) -> DataFrame:
    return _counting(writes).where((F.col("database_name") == "staging_db") & (F.col("table_name") == "orders"))


def model_writes(writes: DataFrame) -> DataFrame:
    return (_counting(writes).where((F.col("database_name") == "analytics_db") & F.col("table_name").isin(*MODEL_NAMES))
            .select("stage", F.col("table_name").alias("model"), "started_at", "finished_at"))


def _each_model(df: DataFrame) -> DataFrame:
    return df.withColumn("model", F.explode(F.array(*[F.lit(m) for m in MODEL_NAMES])))


def stale_models(writes: DataFrame) -> DataFrame:
    """Models whose current version started before the newest staging batch ended, or
    that have none, with the number of staging batches they miss."""
    staged = staging_writes(writes).select("stage", "finished_at")
    newest = _each_model(staged.groupBy("stage").agg(F.max("finished_at").alias("staged_at")))
    # The version that finished last; of several, the one that started first.
    last = F.min(F.struct((-F.unix_micros("finished_at")).alias("order"), "started_at"))
    versions = model_writes(writes).groupBy("stage", "model").agg(last["started_at"].alias("model_as_of"))
    stale = (newest.join(versions, ["stage", "model"], "left")
             .where(F.col("model_as_of").isNull() | (F.col("model_as_of") < F.col("staged_at"))))
    missed = F.count(F.when(F.col("model_as_of").isNull() | (F.col("finished_at") > F.col("model_as_of")), 1))
    return (stale.join(staged, "stage").groupBy("stage", "model", "staged_at", "model_as_of")
            .agg(missed.alias("missed_batches")))


def publication_lag(writes: DataFrame) -> DataFrame:
    """Per staged upload: when all six models held it, and which ones never did.

    A model holds an upload after the earliest end of a write that started at or
    after the upload's. Those ends are running minima, taken inside each day
    and, over the few daily minima, across days, so no task sorts a whole stage.
    """
    uploads = staging_writes(writes).select("write_id", "stage", "object_key", F.col("finished_at").alias("staged_at"))
    moments = (_each_model(uploads).select("stage", "model", F.col("staged_at").alias("at"), "write_id",
                                           F.lit(None).cast("timestamp").alias("done"))
               .unionByName(model_writes(writes).select("stage", "model", F.col("started_at").alias("at"),
                                                        F.lit(None).cast("bigint").alias("write_id"),
                                                        F.col("finished_at").alias("done")))
               .withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy("stage", "model").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = (moments.groupBy("stage", "model", "day").agg(F.min("done").alias("first"))
             .select("stage", "model", "day", F.min("first").over(by_day).alias("later")))
    in_day = (Window.partitionBy("stage", "model", "day").orderBy(F.desc("at"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    held = (moments.withColumn("today", F.min("done").over(in_day)).where("write_id is not null")
            .join(later, ["stage", "model", "day"])
            .select("write_id", "model", F.least("today", "later").alias("held_at")))
    per_upload = held.groupBy("write_id").agg(
        F.max("held_at").alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("held_at").isNull(), F.col("model")))).alias("missing_models"))
    published = F.when(F.size("missing_models") == 0, F.col("last"))
    return uploads.join(per_upload, "write_id").select(
        "write_id", "stage", "object_key", "staged_at", published.alias("published_at"),
        ((F.unix_micros(published) - F.unix_micros("staged_at")) / 1e6).alias("lag_seconds"), "missing_models")
