"""From raw documents to training sequences.

``run(spark, tables_dir)`` takes the ``documents`` table through all stages.
Each stage gets what the one before kept, written as Parquet and read again;
all but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import decontamination, exact_dedup, jobs, packing, quality_classifier, simhash_dedup
from orderlake.llm.common import read_table, without_rows, write_and_read
from orderlake.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_classifier.quality_scorer(docs, read_table(spark, tables_dir, "labels"), ~jobs.held_out())
    return docs.where(score("text") >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    return exact_dedup.first_copies(docs, Workspace(spark, "drop_exact_copies").path())


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by SimHash, the one with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs, Workspace(spark, "drop_near_copies").path())
    return without_rows(docs, groups.where("not (doc_id <=> component_id)"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark questions or answers."""
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return without_rows(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as training sequences of bounded size."""
    return packing.pack(docs.withColumn("text_digest", exact_dedup.digest()), cluster="text_digest")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), work.path(f"stage-{number}"))
    return docs
