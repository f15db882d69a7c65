"""Exact duplicates by stateful streaming.

Every document is announced to a stream as (digest, id, locator). The stream's
keyed state, held in RocksDB on disk and never expired, keeps one entry per
digest: how many documents had it and which of them, the one with the smallest
id, stays. Digests that were hit more than once are then checked on the full
bytes of all their texts.

A later run on the same folder continues the state: only its own documents are
announced, and they meet all earlier ones. One with a smaller id than the copy
that stayed so far takes its place. A run that was broken off can't be
continued; start anew with all documents in an empty folder.

Defined results: a null text is an empty text; rows repeating an id and text
are one document, so all of them are marked kept; a null id never stays unless
its whole group has null ids; rows that repeat an id with other texts are
documents of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import whole_text, write_and_read

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: The state is kept by RocksDB, in files that aren't allocated ahead of use.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Let Spark drop texts without a hit by a Bloom filter, whose size is bounded, before they are shuffled.
CHECK_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1024g",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for one step."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one blank."""
    return F.regexp_replace(whole_text(text), WHITE_SPACE, " ")


def digest(text: str = "text") -> Column:
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def keyed_state(announced: DataFrame) -> DataFrame:
    """A streaming aggregate: per digest the group's size and the entry that stays."""
    return announced.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))


def run_stream(spark: SparkSession, announced_path: str, schema, work: str) -> DataFrame:
    """Feed what is new in ``announced_path`` through the keyed state; one row per digest ever seen.

    Batches write to folders of their own, overwritten when a batch is
    replayed. Later batches repeat a digest with a larger size, so the row
    with the largest size is the current one.
    """
    # Without documents no batch runs: an empty one makes sure that there is a result.
    empty = keyed_state(spark.read.schema(schema).parquet(announced_path).limit(0))
    empty.write.mode("ignore").parquet(f"{work}/state/batch=-1")

    def publish(updated: DataFrame, batch: int) -> None:
        updated.write.mode("overwrite").parquet(f"{work}/state/batch={batch}")

    with settings(spark, STATE_SETTINGS):
        (keyed_state(spark.readStream.schema(schema).parquet(announced_path))
            .writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
            .start().awaitTermination())
    return (spark.read.schema(empty.schema).parquet(f"{work}/state").groupBy("digest")
            .agg(F.max_by("first", "group_size").alias("first"), F.max("group_size").alias("group_size")))


def differing_texts(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests hit more than once that stand for different texts, compared byte by byte.

    Equal texts collapse before they are shuffled to one another, so the copies
    of one text may be any share of all rows.
    """
    hits = groups.where("group_size > 1").select("doc_id", "digest").hint("merge")
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(hits, "doc_id")
            .groupBy("digest", normalised("text").alias("body")).agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"))


def earlier_texts(announced: DataFrame, run: str, doc_id: str, text: str) -> DataFrame | None:
    """Texts of earlier runs that this run's documents are taken to repeat, read from the Parquet files
    that held them; None without any. Documents that came from no file can't be read again."""
    own, old = announced.where(F.col("run") == run), announced.where((F.col("run") != run) & (F.col("locator") != ""))
    met = old.join(own.select("digest").distinct(), "digest", "left_semi")
    path = F.url_decode(F.replace("locator", F.lit("+"), F.lit("%2B"))).alias("path")
    files = [row.path for row in met.select(path).distinct().collect()]
    if not files:
        return None
    stored = announced.sparkSession.read.parquet(*files).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return stored.withColumn("digest", digest("text")).join(met.select("digest").distinct(), "digest", "left_semi")


def exact_groups(docs: DataFrame, work: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, digest`` (SHA-256 of the
    normalised text) and ``keep_locator``, the file that holds the text that
    stays. ``work`` is a folder on shared storage, empty or that of earlier
    runs, whose documents are then in the result too."""
    return _groups_and_unclear_ids(docs, work, doc_id, text)[0]


def _groups_and_unclear_ids(docs: DataFrame, work: str, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    spark, run = docs.sparkSession, uuid.uuid4().hex
    own = f"{work}/runs/{run}"
    new = docs.select(F.col(doc_id).alias("doc_id"), digest(text).alias("digest"), F.input_file_name().alias("locator"))
    new.write.parquet(f"{work}/announced/run={run}")
    schema = new.withColumn("run", F.lit("")).schema
    announced = spark.read.schema(schema).parquet(f"{work}/announced")
    hits = write_and_read(run_stream(spark, f"{work}/announced", schema, work)
                          .where("group_size > 1")
                          .select("digest", F.col("first.doc_id").alias("first_id"),
                                  F.col("first.locator").alias("first_locator"), "group_size"), f"{own}/hits")
    alone = F.col("group_size").isNull()
    groups = write_and_read(announced.join(hits, "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.coalesce(alone | (F.col("doc_id") == F.col("first_id")), F.col("first_id").isNull()).alias("kept"),
        "digest", F.coalesce("first_locator", "locator").alias("keep_locator")), f"{own}/groups")
    unclear = unclear_ids(groups, own)
    earlier = earlier_texts(announced, run, doc_id, text)
    by_digest = hits.withColumn("doc_id", F.col("digest"))
    if earlier is not None:
        texts = docs.select(digest(text).alias("doc_id"), F.col(text).alias("text"))
        differing = differing_texts(texts.union(earlier.select("digest", "text")), by_digest)
    elif unclear.isEmpty():
        differing = differing_texts(docs, groups, doc_id, text)
    else:  # ids don't lead to one text each, so the texts are found by their digests
        differing = differing_texts(docs.withColumn(doc_id, digest(text)), by_digest, doc_id, text)
    with settings(spark, CHECK_SETTINGS):
        if not differing.isEmpty():
            raise ValueError("different texts share a SHA-256 digest")
    return groups, unclear


def unclear_ids(groups: DataFrame, work: str) -> DataFrame:
    """``unclear_id``: ids on more than one row, and the null id if there is one."""
    ids = groups.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    return write_and_read(ids.select(F.col("doc_id").alias("unclear_id")), f"{work}/unclear")


def first_copies(docs: DataFrame, work: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; rows repeating an id and text stay once."""
    groups, unclear = _groups_and_unclear_ids(docs, work, doc_id, text)
    rest = docs.join(groups.where(~F.col("kept")).select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti")
    if unclear.isEmpty():
        return rest
    # Such an id doesn't tell which of its rows stay; their digests do.
    stay = groups.where("kept").select(F.col("doc_id").alias("stay_id"), F.col("digest").alias("stay_digest"))
    once = docs.join(unclear, docs[doc_id].eqNullSafe(unclear["unclear_id"]), "left_semi").withColumn("_digest", digest(text))
    once = once.join(stay, once[doc_id].eqNullSafe(stay["stay_id"]) & (once["_digest"] == stay["stay_digest"]), "left_semi")
    return (rest.join(unclear, rest[doc_id].eqNullSafe(unclear["unclear_id"]), "left_anti")
            .unionByName(once.dropDuplicates([doc_id, "_digest"]).drop("_digest")))
