"""Vector code compression: each vector as one byte per part, by exact integer arithmetic.

Vectors become whole numbers (``floor(scale * x)``) and are cut into equal
consecutive parts. Each part position has a codebook; a part is stored as the
index of the nearest entry. Codebooks start as the parts of the smallest ids'
vectors and are improved by rounds of assigning all parts and averaging them.

Distances come from exact matrix products (see ``integer_vectors``), so the
result doesn't depend on how the rows are spread. Tasks send sums per entry,
never vectors; only the codebooks pass through the driver.

Defined results: vectors that are null, empty, or hold null or non-finite
components take no part, nor do vectors of another length than that of the
smallest id; repeated rows count as often as they occur; null ids come last; an
empty table gives an empty result. Components of about a million or more are
an error, since their squared distances would not fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import write_and_read
from orderlake.llm.integer_vectors import complete, dot_products, whole_components


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, errors)``, a column per part: nearest entry (the first of equals) and squared distance."""
    parts, _, width = codebooks.shape
    codes, errors = np.zeros((2, len(vectors), parts), np.int64)
    for part, entries in enumerate(codebooks):
        own = vectors[:, part * width:(part + 1) * width]
        relative = (entries * entries).sum(1) - 2 * dot_products(own, entries)
        codes[:, part] = relative.argmin(1)
        errors[:, part] = np.take_along_axis(relative, codes[:, part, None], 1)[:, 0] + (own * own).sum(1)
    return codes, errors


def entry_sums(vectors: np.ndarray, codes: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per codebook entry: how many parts it got, and their componentwise sum."""
    parts, entries, width = codebooks.shape
    place = (codes + np.arange(parts) * entries).reshape(-1)
    counts = np.bincount(place, minlength=parts * entries)
    sums = np.zeros((parts * entries, width), np.int64)
    np.add.at(sums, place, vectors.reshape(-1, width))
    return counts.reshape(parts, entries), sums.reshape(codebooks.shape)


def improved(kept: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks after one round: each used entry becomes the floored mean of its parts."""
    width = codebooks.shape[2]
    fields = ["place", "n", *[f"s{i}" for i in range(width)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            vectors = whole_components(batch.column("vector"), scale)
            if len(vectors):
                n, total = entry_sums(vectors, nearest(vectors, codebooks)[0], codebooks)
                counts, sums = counts + n, sums + total
        used = np.flatnonzero(counts)
        columns = [used, counts.reshape(-1)[used], *sums.reshape(-1, width)[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], fields)

    found = kept.select("vector").mapInArrow(run, ", ".join(f"{f} bigint" for f in fields))
    better = codebooks.copy().reshape(-1, width)
    for row in found.groupBy("place").agg(*[F.sum(f).alias(f) for f in fields[1:]]).collect():
        better[row.place] = [row[f"s{i}"] // row.n for i in range(width)]
    return better.reshape(codebooks.shape)


def compress(vectors: DataFrame, work: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: ``vec_id, label, code`` (two hex digits per part), ``error`` (squared
    distance to its code), ``label_error`` (errors summed over the label, nulls being one)
    and ``codebooks_sha256``. ``work`` is an empty folder on shared storage."""
    if not 0 < entries <= 256:
        raise ValueError("a part's code is one byte")
    kept = vectors.where(complete(vector)).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries)
    start = [row.vector for row in first.select("vector").collect()]
    length = len(start[0]) if start else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    start = whole_components(pa.array([v for v in start if len(v) == length], pa.list_(pa.float64())), scale)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, length // parts).transpose(1, 0, 2))
    for _ in range(rounds if len(start) else 0):
        codebooks = improved(kept, codebooks, scale)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest(whole_components(batch.column("vector"), scale), codebooks)
                text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()),
                                                  pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])

    types = {f: kept.schema[f].dataType.simpleString() for f in ("vec_id", "label")}
    coded = write_and_read(kept.mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"), f"{work}/codes")
    totals = write_and_read(coded.groupBy(F.col("label").alias("total_label")).agg(F.sum("error").alias("label_error")),
                            f"{work}/label_errors")
    return coded.join(totals, coded["label"].eqNullSafe(totals["total_label"])).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
