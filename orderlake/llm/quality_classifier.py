"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts are described by their wording (runs of four characters, case ignored,
which tell words apart) and by their writing: short patterns of character
classes (lower, upper, digit, blank, each punctuation mark) and repetitions of
words. A bounded sample of labelled texts is weighted by inverse document
frequency and reduced to latent dimensions; its vectors and labels are
broadcast. Every document then gets its exact cosine with all of them, block
by block, and its nearest neighbours vote with their similarity.

Defined results: null texts are empty texts; an empty text has only its length
as a term and so is compared like any other; without labelled texts every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that are fitted on, at most; chosen by a hash of their id.
REFERENCE_ROWS = 6_000
TERMS = 2048
LATENT = 48
NEIGHBOURS = 15
#: Classes of bytes: letters and all non-ASCII bytes are one class per case.
CLASSES = np.array([1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57
                    else 4 if b in (9, 32) else 5 if b in (10, 13) else 6 + b % 58 for b in range(256)], np.uint32)
#: The last terms count repeated words and the length; the others are hashed runs of
#: four, first of character classes, then of characters, which together weigh less.
OWN_TERMS = 32
PATTERNS = 992
WORDING = TERMS - OWN_TERMS - PATTERNS
WORDING_WEIGHT = 0.3
BLOCK_BYTES = 4 << 20


def blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts with about ``BLOCK_BYTES`` bytes together."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def runs_of_four(symbols: np.ndarray, row: np.ndarray, texts: int, terms: int) -> np.ndarray:
    """How often each text has each hashed run of four symbols; ``row`` is the text of each symbol."""
    code = ((symbols[:-3] * np.uint32(257) + symbols[1:-2]) * np.uint32(257) + symbols[2:-1]) * np.uint32(257) + symbols[3:]
    code = (code * np.uint32(2654435761) >> np.uint32(12)) % np.uint32(terms)
    inside = row[:-3] == row[3:]
    return np.bincount(row[:-3][inside] * terms + code[inside], minlength=texts * terms).reshape(texts, terms)


def term_counts(texts: list[bytes]) -> np.ndarray:
    """A row of ``TERMS`` weights per text: roots of the terms' shares."""
    n, hashed = len(texts), TERMS - OWN_TERMS
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.zeros((n, TERMS), np.float32)
    data = np.frombuffer(b"".join(texts), np.uint8)
    row = np.repeat(np.arange(n), lengths)
    if len(data) > 3:
        counts[:, :PATTERNS] = runs_of_four(CLASSES[data], row, n, PATTERNS)
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
        counts[:, PATTERNS:hashed] = runs_of_four(lower, row, n, WORDING) * WORDING_WEIGHT
    counts[:, :hashed] /= np.maximum(lengths, 1)[:, None]
    for i, text in enumerate(texts):
        words = text.split()
        repeated = sum(a == b for a, b in zip(words, words[1:])) / max(len(words) - 1, 1)
        varied = len(set(words)) / max(len(words), 1)
        counts[i, hashed + int(repeated * 9.99)] = 0.05
        counts[i, hashed + 10 + int(varied * 9.99)] = 0.01
        counts[i, hashed + 20 + min(int(np.log2(len(words) + 1)), 11)] = 0.01
    return np.sqrt(counts)


@dataclass
class Reference:
    """What is broadcast: term weights, latent axes, and the labelled vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        latent = (counts * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for block in blocks(texts):
            vectors = self.place(term_counts(block))
            for at in range(0, len(vectors), 256):
                cosine = vectors[at:at + 256] @ self.vectors.T
                k = min(NEIGHBOURS, cosine.shape[1])
                near = np.argpartition(cosine, -k, axis=1)[:, -k:]
                weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** 8
                scores.append((weight * self.labels[near]).sum(1) / weight.sum(1))
        return np.concatenate(scores) if scores else np.zeros(0)


def fit(counts: np.ndarray, labels: np.ndarray) -> Reference:
    """Latent-semantic analysis of the labelled texts' terms."""
    if not len(labels):
        return Reference(np.ones(TERMS, np.float32), np.eye(TERMS, LATENT, dtype=np.float32),
                         np.zeros((0, LATENT), np.float32), labels)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = counts * weights
    _, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    reference = Reference(weights, vectors[:, :-LATENT - 1:-1].astype(np.float32), np.zeros(0), labels)
    reference.vectors = reference.place(counts)
    return reference


def reference_texts(docs: DataFrame, labels: DataFrame, usable: Column, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents for which ``usable`` holds."""
    chosen = (labels.where(usable & F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def quality_scorer(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = REFERENCE_ROWS,
                   doc_id: str = "doc_id", text: str = "text", label: str = "quality"):
    """A function from a text column to its score: 0 to 1, higher for texts like those labelled 1.

    ``usable`` restricts the labelled ``doc_id`` that may be learnt from;
    ``rows`` bounds how many are, and so what is broadcast.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(0)]
            packed = [row.astype(np.float16).tobytes() for block in blocks(texts) for row in term_counts(block)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["terms", "label"])

    sample = (reference_texts(chosen, marked, F.lit(True) if usable is None else usable, rows)
              .mapInArrow(describe, "terms binary, label int").toPandas().sort_values(["terms", "label"]))
    counts = np.frombuffer(b"".join(sample["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(fit(counts, sample["label"].to_numpy(np.float64)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([(t or "").encode() for t in texts]))

    return score
