"""Near duplicates by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits, one per bit position that is set in over half of
the text's shingle hashes. Two fingerprints link when at most three bits
differ. Cut into two segments of 32 bits, one segment then differs in at most
one bit, so the two share a signature: that segment with one bit wildcarded.
Signatures are joined on equality and the candidates verified on all bits.

Only distinct fingerprints are indexed, so copies cost nothing. Links are kept
only as far as they connect a group, so their number grows with the
fingerprints and not with the square of a group's size.

Defined results: a null or blank text has fingerprint zero and links like any
other; rows that repeat an id are judged by their own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import text_version, write_and_read
from orderlake.llm.components import smallest_reachable

MAX_BITS = 3
SEGMENT_BITS = 32
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased words' shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-size]])
    spans = zip(starts.tolist(), (ends[size - 1:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, version, bits)``: the fingerprint of each whole text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bits.view(np.int64))],
                                             ["doc_id", "version", "bits"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_version(text).alias("version"))
    return chosen.mapInArrow(run, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, version bigint, bits bigint")


def shared_signatures(bits: DataFrame) -> DataFrame:
    """Signatures that at least two of the distinct fingerprints have: ``signature, bits`` and
    ``head``, the signature's smallest fingerprint.

    A fingerprint has one signature per segment and wildcard bit: the segment
    with that bit cleared, and in front of it the numbers of both.
    """
    part = F.expr(f"shiftrightunsigned(bits, segment * {SEGMENT_BITS}) & {(1 << SEGMENT_BITS) - 1}L")
    signature = (part.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, wildcard)")))
                 .bitwiseOR(F.expr(f"shiftleft(segment * {SEGMENT_BITS}L + wildcard, {SEGMENT_BITS})")))
    signed = (bits.select("bits", F.explode(F.array(F.lit(0), F.lit(1))).alias("segment"))
              .withColumn("wildcard", F.explode(F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1))))
              .select(signature.alias("signature"), "bits"))
    same = Window.partitionBy("signature")
    return (signed.withColumns({"head": F.min("bits").over(same), "last": F.max("bits").over(same)})
            .where("head < last").drop("last"))


def linked_groups(bits: DataFrame, work: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``(node, root)`` for each fingerprint that differs from another in at most ``max_bits`` (up to
    three) bits: the smallest fingerprint of its group.

    Listing all links would cost the square of a group's size. So each
    fingerprint first links to one other alone, the smallest head of a signature
    that is near enough. The signature join then only looks for links between the
    groups found that way, of which few are left.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one wildcard find pairs of up to three differing bits")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits
    shared = write_and_read(shared_signatures(bits), f"{work}/signatures")
    heads = (shared.where((F.col("bits") != F.col("head")) & near("bits", "head"))
             .groupBy(F.col("bits").alias("a")).agg(F.min("head").alias("b")))
    first = smallest_reachable(heads, f"{work}/heads")
    placed = shared.join(first, shared.bits == first.node, "left").select(
        "signature", "bits", F.coalesce("root", "bits").alias("root"))
    same = Window.partitionBy("signature")
    mixed = write_and_read(placed.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)})
                           .where("low < high").select("signature", "bits", "root"), f"{work}/mixed")
    links = (mixed.alias("l").join(mixed.alias("r"), (F.col("l.signature") == F.col("r.signature"))
                                   & (F.col("l.root") < F.col("r.root")) & near("l.bits", "r.bits"))
             .select(F.col("l.root").alias("a"), F.col("r.root").alias("b")).distinct())
    second = smallest_reachable(links, f"{work}/groups").select(F.col("node").alias("group"), F.col("root").alias("top"))
    known = first.union(second.join(first, second.group == first.node, "left_anti").select("group", "group"))
    return known.join(second, known.root == second.group, "left").select("node", F.coalesce("top", "root").alias("root"))


def near_groups(docs: DataFrame, work: str, shingle: int = 3, max_bits: int = MAX_BITS,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, version, bits, component_id`` as in ``near_duplicates``, and
    ``root``, a fingerprint that names the group even if none of its documents has an id."""
    prints = write_and_read(fingerprints(docs, shingle, doc_id, text), f"{work}/fingerprints")
    distinct = write_and_read(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), f"{work}/distinct")
    roots = linked_groups(distinct.select("bits"), work, max_bits)
    placed = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = write_and_read(placed.join(smallest, "root").select("bits", "component_id", "root"), f"{work}/labels")
    return prints.join(labels, "bits")


def near_duplicates(docs: DataFrame, work: str, shingle: int = 3, max_bits: int = MAX_BITS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, fingerprint`` (16 hex digits), ``component_id``, the
    smallest id reachable over links, and ``version`` (the text's hash, for tables
    that repeat an id). ``work`` is an empty folder on shared storage."""
    return near_groups(docs, work, shingle, max_bits, doc_id, text).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "version")
