"""Quality rules: fixed limits on length and repetition, and a learnt one on wording.

The learnt rule is a logistic regression over hashed n-grams of words and of
bytes. It is fitted on a bounded sample of labelled texts, of which one in four
only serves to calibrate: there the regression's scores are mapped to the share
of good texts. Texts are then measured and scored in Arrow batches, and kept if
they pass the fixed limits and their probability reaches a fixed threshold.

Defined results: null texts are empty texts and have no words, so they fail;
without labels of both kinds the fixed limits decide alone; labels that are
null or belong to no document are ignored; every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.quality_classifier import reference_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
#: Labelled texts that are fitted and calibrated on, at most; chosen by a hash of their id.
SAMPLE_ROWS = 4_000
#: Hashed counts: half for words and pairs of words, half for strings of four bytes.
BUCKETS = 4096
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BLOCK = 1 << 20


@dataclass
class Measures:
    """What the fixed limits look at, and the words as numbers for the n-grams."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    codes: np.ndarray
    vocabulary: list[bytes]

    @property
    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def repeated_words(codes: np.ndarray, size: int) -> int:
    """Words inside windows of three that the text has at least twice."""
    if len(codes) < 3:
        return 0
    _, pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)
    _, windows, count = np.unique(pairs[:-1] * size + codes[2:], return_inverse=True, return_counts=True)
    again, covered = count[windows] > 1, np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> Measures:
    """Counts over the whole text. Words end at ASCII blanks only."""
    words = text.encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return Measures(len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(codes, len(numbers)), codes, list(numbers))


def ngram_shares(text: str, measures: Measures) -> np.ndarray:
    """Roots of the n-grams' shares, per bucket: a vector of length one at most."""
    half, found = BUCKETS // 2, np.zeros(BUCKETS)
    hashes = np.array([xxhash.xxh32_intdigest(word) for word in measures.vocabulary], np.uint32)[measures.codes]
    pairs = hashes[:-1] * np.uint32(31) + hashes[1:]
    found[:half] = np.bincount(np.concatenate([hashes, pairs]) % half, minlength=half)
    data = np.frombuffer(text.encode(), np.uint8)
    for at in range(0, max(len(data) - 3, 0), BLOCK):
        part = data[at:at + BLOCK + 3].astype(np.uint32)
        code = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        found[half:] += np.bincount((code * np.uint32(2654435761) >> 16) % half, minlength=half)
    for part in (found[:half], found[half:]):
        part /= 2 * max(part.sum(), 1)
    return np.sqrt(found)


def logistic(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 150) -> np.ndarray:
    """Weights (the last one constant) of a regularised logistic regression, by accelerated gradient steps."""
    features, labels = features.astype(np.float32), labels.astype(np.float32)
    weights = ahead = np.zeros(features.shape[1], np.float32)
    norm = np.linalg.norm(features, axis=1).max() ** 2
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ ahead, -30, 30)))
        gradient = features.T @ (chance - labels) / np.float32(len(labels)) + np.float32(penalty) * ahead
        new = ahead - gradient / np.float32(norm / 4 + penalty)
        weights, ahead = new, new + np.float32(step / (step + 3)) * (new - weights)
    return weights


@dataclass
class Wording:
    """The fitted regression and its calibration: the log odds are ``slope * score + shift``."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, shares: np.ndarray) -> float:
        score = float(shares @ self.weights[:-1] + self.weights[-1])
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30))))


def fit(shares: np.ndarray, labels: np.ndarray) -> Wording | None:
    """Fit on three rows of four and calibrate on the fourth; None without rows of both labels in each part."""
    held = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        return None
    features = np.hstack([shares, np.ones((len(shares), 1), np.float32)])
    weights = logistic(features[~held], labels[~held], 1e-4)
    scores = features[held] @ weights
    spread = max(scores.std(), 1e-9)
    slope, shift = logistic(np.column_stack([scores / spread, np.ones(held.sum())]), labels[held], 1e-3)
    return Wording(weights, slope / spread, shift)


def learn_wording(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> Wording | None:
    """The learnt rule from at most ``rows`` labelled documents."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            shares = [ngram_shares(t, measure(t)).astype(np.float16).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(shares, pa.binary()), batch.column("label")], ["shares", "label"])

    sample = (reference_texts(chosen, marked, F.lit(True), rows).mapInArrow(describe, "shares binary, label int")
              .toPandas().sort_values(["shares", "label"]))
    shares = np.frombuffer(b"".join(sample["shares"]), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(shares, sample["label"].to_numpy(np.float64))


def judge(docs: DataFrame, wording: Wording | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the measures, ``base_failed`` by the fixed limits, ``kept``, and the ``probability``
    that its wording is good (null if it failed before or nothing was learnt)."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                own = measure(value.as_py() or "")
                chance = None if own.failed or wording is None else wording.probability(ngram_shares(value.as_py(), own))
                rows.append({c: getattr(own, c) for c in counts} | {
                    "base_failed": own.failed, "kept": not own.failed and (chance is None or chance >= KEEP_FROM),
                    "probability": chance})
            table = pa.Table.from_pylist(rows, pa.schema([(c, pa.int64()) for c in counts] + [
                ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("probability", pa.float64())]))
            yield from table.add_column(0, "doc_id", pa.chunked_array([batch.column("doc_id")])).to_batches()

    return chosen.mapInArrow(run, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, "
                             + ", ".join(f"{c} bigint" for c in counts)
                             + ", base_failed boolean, kept boolean, probability double")
