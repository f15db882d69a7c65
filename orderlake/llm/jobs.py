"""Jobs over the text tables (``documents``, ``labels``, ``benchmark``, ``pages``).

Each takes a session and the folder that holds the tables as Parquet, reads
every row and whole text, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (decontamination, exact_dedup, packing, personal_data, quality_classifier, quality_rules,
                           secret_scan, simhash_dedup, suffix_dedup, url_filter, vector_codes, warc)
from orderlake.llm.common import read_table
from orderlake.workspace import Workspace


def held_out() -> Column:
    """One id in three is held out: nothing is learnt from its labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality_classifier.quality_scorer(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def span_report(found: DataFrame, kinds: tuple[str, ...], learnt: str) -> DataFrame:
    """Counts per kind, a digest of the rules' spans, and all spans as text."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in kinds],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != learnt)).cast("binary"), 256)
                        .alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    groups = exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"),
                                      Workspace(spark, "exact_duplicates").path())
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"),
                                         Workspace(spark, "near_duplicates").path())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the trees."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of bounded size, near copies apart."""
    docs = read_table(spark, tables_dir, "documents")
    groups = simhash_dedup.near_groups(docs, Workspace(spark, "packed_sequences").path())
    return packing.pack(docs, clusters=groups.withColumnRenamed("root", "cluster"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts per kind and where they are."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"), Workspace(spark, "secrets").path())
    return span_report(found, secret_scan.KINDS, secret_scan.LEARNT)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind and where it is."""
    found = personal_data.find(read_table(spark, tables_dir, "documents"), Workspace(spark, "private_spans").path())
    return span_report(found, personal_data.KINDS, personal_data.LEARNT)


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    work = Workspace(spark, "web_archive").path()
    files = warc.write_archive(read_table(spark, tables_dir, "pages"), work)
    records = warc.read_archive(files)
    return records.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    cleaned = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"),
                                          Workspace(spark, "repeated_passages").path())
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed limits on length and repetition, and the learnt rule on wording."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge(docs, quality_rules.learn_wording(docs, read_table(spark, tables_dir, "labels")))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as a code of 16 bytes, with the error that the code makes."""
    coded = vector_codes.compress(read_table(spark, tables_dir, "embeddings"),
                                  Workspace(spark, "compressed_vectors").path())
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
