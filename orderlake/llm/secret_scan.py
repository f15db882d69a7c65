"""Secrets in texts: fixed credential rules, plus formats learnt from what they find.

Credentials that the rules label are written as strings of character classes.
From them one probabilistic automaton per kind is inferred, and every other
token is scored by how much likelier an automaton makes it than ordinary
tokens are. Tokens as likely as the labelled credentials are reported as
``format`` spans, beside the rules' own.

Defined results: null texts are empty; documents without secrets have an empty
list; without labelled credentials only the rules report.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import floor, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.automata import Automaton
from orderlake.llm.common import write_and_read

KINDS = ("assign", "access", "hex")
LEARNT = "format"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_MARKS = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
#: Tokens that the automata judge: of the characters and length that an assigned value has.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")

#: Labelled credentials per kind that the automata are inferred from, at most.
EXAMPLES = 500
#: Steps that the overall frequency of classes counts for.
PRIOR = 100
#: Tokens whose verdict a task remembers.
REMEMBERED = 1 << 17
#: Share of the labelled credentials that the learnt threshold lets pass.
RECALL = 0.95
CLASSES = str.maketrans({c: k for k, chars in {
    "d": "0123456789", "h": "abcdef", "l": "ghijklmnopqrstuvwxyz", "H": "ABCDEF", "U": "GHIJKLMNOPQRSTUVWXYZ",
    "p": "+/_=-."}.items() for c in chars})

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, credential)`` of the fixed rules, by start, then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"1" * 24 in text.encode().translate(HEX_MARKS):
        found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def other_tokens(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[int, int, str]]:
    """Tokens that overlap no span found by the rules (sorted by start)."""
    tokens, at, reached = [], 0, 0
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] < m.end():
            reached = max(reached, taken[at][2])
            at += 1
        if reached <= m.start():
            tokens.append((*m.span(), m[0]))
    return tokens


def steps(token: str) -> list[tuple[str, str]]:
    """Pairs of neighbouring character classes, with the token's start and end."""
    shape = token.translate(CLASSES)
    return list(zip("^" + shape, shape + "$"))


class Formats:
    """Automata per kind, and how classes follow each other in ordinary tokens."""

    def __init__(self, credentials: dict[str, list[str]], ordinary: Counter):
        """``ordinary`` counts the ``steps`` of ordinary tokens."""
        shapes = {kind: [c.translate(CLASSES) for c in texts] for kind, texts in credentials.items() if texts}
        self.automata = [Automaton(texts) for texts in shapes.values()]
        after = Counter("dhlHUp$")
        before = Counter()
        for (a, b), n in ordinary.items():
            before[a] += n
            after[b] += n
        # Steps from a rare class are mostly judged by how common the next class is.
        self.usual = {(a, b): log((ordinary[a, b] + PRIOR * after[b] / after.total()) / (before[a] + PRIOR))
                      for a in "^dhlHUp" for b in "dhlHUp$"}

    def score(self, token: str) -> float:
        """Log-likelihood ratio per character against ordinary tokens."""
        shape = token.translate(CLASSES)
        likely = max((a.log_likelihood(shape, 6) for a in self.automata), default=-1e9)
        return (likely - sum(self.usual[step] for step in steps(token))) / max(len(shape), 1)


def read_tokens(docs: DataFrame) -> DataFrame:
    """The distinct ``(kind, token)`` of all texts: credentials that the rules find, and other tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = set()
            for value in batch.column(1):
                text = value.as_py() or ""
                found = rule_spans(text)
                tokens.update((kind, token) for kind, _, _, token in found)
                tokens.update((LEARNT, token) for _, _, token in other_tokens(text, found))
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in tokens], pa.string()) for i in (0, 1)],
                                             ["kind", "token"])

    return docs.mapInArrow(run, "kind string, token string").distinct()


def examples(tokens: DataFrame, kind: str, limit: int) -> list[str]:
    """Up to ``limit`` tokens of a kind, chosen by hash."""
    return [r["token"] for r in tokens.where(F.col("kind") == kind)
            .orderBy(F.xxhash64("token"), "token").limit(limit).collect()]


def count_steps(tokens: DataFrame) -> Counter:
    """The ``steps`` of all ordinary tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(step for token in batch.column(0).to_pylist() for step in steps(token))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.string()), pa.array(
                [b for _, b in found], pa.string()), pa.array(found.values(), pa.int64())], ["a", "b", "n"])

    counted = tokens.where(F.col("kind") == LEARNT).select("token").mapInArrow(run, "a string, b string, n bigint")
    return Counter({(r["a"], r["b"]): r["total"] for r in counted.groupBy("a", "b").agg(F.sum("n").alias("total")).collect()})


def threshold(tokens: DataFrame, formats: Formats) -> float:
    """The score that ``RECALL`` of all labelled credentials reach, to a thousandth, and at least 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [floor(formats.score(token) * 1000) for token in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bands, pa.int64())], ["band"])

    scored = tokens.where(F.col("kind") != LEARNT).select("token").mapInArrow(run, "band bigint")
    bands = sorted((r["band"], r["count"]) for r in scored.groupBy("band").count().collect())
    below = int(sum(n for _, n in bands) * (1 - RECALL))
    for band, n in bands:
        if below < n:
            return max(band / 1000, 0.0)
        below -= n
    return float("inf")


def scan(docs: DataFrame, work: str, limit: int = EXAMPLES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, spans``, each ``(kind, start, end)`` in characters, by
    start, then kind. ``work`` is an empty folder on shared storage."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = write_and_read(read_tokens(chosen), f"{work}/tokens")
    formats = Formats({kind: examples(tokens, kind, limit) for kind in KINDS}, count_steps(tokens))
    least = threshold(tokens, formats)
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    order = {kind: i for i, kind in enumerate([*KINDS, LEARNT])}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats = shared.value
        likely = lru_cache(REMEMBERED)(lambda token: formats.score(token) >= least)
        for batch in batches:
            spans = []
            for value in batch.column(1):
                body = value.as_py() or ""
                found = rule_spans(body)
                kept = [s[:3] for s in found] + [(LEARNT, a, b) for a, b, t in other_tokens(body, found) if likely(t)]
                spans.append([dict(zip(("kind", "start", "end"), s))
                              for s in sorted(kept, key=lambda s: (s[1], order[s[0]]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    return chosen.mapInArrow(judge, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
