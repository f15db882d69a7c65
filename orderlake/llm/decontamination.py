"""Benchmark decontamination with one Aho-Corasick automaton.

The benchmark's questions and answers are cut into windows of consecutive
words. All windows go into one automaton whose symbols are words, and each
document is read through it once, whatever the number of windows. Words keep
their place in the original text, so hits map back to it.

Defined results: null texts have no words; an item shorter than a window is
one window; repeated items and items with a null id count as hits, and an id
counts once; a document without words is never contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import text_version, whole_text

WINDOW_WORDS = 13
#: Benchmark bytes per automaton, which takes 150 times as much memory in each worker;
#: a larger benchmark is scanned in several parts.
PART_BYTES = 2 << 20
#: A-Z to lower case; every other ASCII character that is no letter or digit to a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))

#: A run of hit words: the numbers of its first word and of the word after it, and its characters.
RUN = "struct<first: bigint, last: bigint, start: bigint, end: bigint>"


class Windows:
    """The automaton over the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int = WINDOW_WORDS):
        self.codes: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes) + 1) for w in text.translate(FOLD).split()]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                found.setdefault(tuple(words[at:at + size]), set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, owners in found.items():
            self.automaton.add_word(window, (len(window), owners))
        self.any = bool(found)
        if self.any:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs ``(first, end)`` of hit words, items with a hit."""
        words = text.translate(FOLD).split()
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if self.any and words:
            code = self.codes.get
            for last, (length, owners) in self.automaton.iter(tuple([code(w, 0) for w in words])):
                first = last - length + 1
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, last + 1))
                items |= owners
        return len(words), runs, items


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, counted in characters of the original text."""
    folded = np.frombuffer(b" " + text.translate(FOLD) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff((folded != 32).astype(np.int8)))
    lead = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return lead[edges[::2]], lead[edges[1::2]]


def parts(benchmark: DataFrame, item_id: str, text: str, part_bytes: int) -> Iterator[list]:
    """The benchmark's items in lists of about ``part_bytes`` bytes of text."""
    part, size = [], 0
    for item, body in benchmark.select(F.col(item_id).cast("string"), whole_text(text)).toLocalIterator():
        part.append((item, body.encode()))
        size += len(part[-1][1])
        if size >= part_bytes:
            yield part
            part, size = [], 0
    yield part


def scan_part(docs: DataFrame, items: list, window: int) -> DataFrame:
    """One pass over all documents with the automaton of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shared.value, window)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = (value.as_py() or "").encode()
                n_words, runs, found = windows.scan(text)
                starts, ends = word_offsets(text) if runs else ([], [])
                rows.append({"n_words": n_words, "items": sorted(found), "runs": [
                    {"first": a, "last": b, "start": int(starts[a]), "end": int(ends[b - 1])} for a, b in runs]})
            place = pa.struct([(f, pa.int64()) for f in ("first", "last", "start", "end")])
            table = pa.RecordBatch.from_pylist(rows, pa.schema([
                ("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("runs", pa.list_(place))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *table.columns],
                                             ["doc_id", "version", *table.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, version bigint, n_words bigint, items array<string>, runs array<{RUN}>")


def united(runs: Column) -> Column:
    """Runs of words with those that overlap or touch made one, in order."""
    def add(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last["last"] >= run["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(F.array_sort(runs), F.array().cast(f"array<{RUN}>"), add)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit`` (words inside benchmark windows),
    ``items`` (sorted ids of the items found), ``hits`` (character ranges of the
    original text), ``contaminated`` (at least a twentieth of the words is hit) and
    ``version`` (the text's hash, for tables that repeat an id).

    An automaton holds a bounded part of the benchmark, and each part takes a pass
    over the documents. What the parts find is united per document in the same way
    whatever their number.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_version(text).alias("version"))
    found = [scan_part(chosen, part, window) for part in parts(benchmark, item_id, "text", part_bytes)]
    per_document = reduce(DataFrame.union, found).groupBy("doc_id", "version", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        united(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
        (F.count(F.lit(1)) / len(found)).cast("int").alias("rows"))
    # Rows that repeat a document were united as well; here they part again.
    return (per_document.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
            .withColumn("n_hit", F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"]))
            .select("doc_id", "n_words", "n_hit", "items",
                    F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("hits"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "version"))
