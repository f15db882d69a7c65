"""Hard negatives: for an anchor and each of its nearest rows of the same label, the
nearest rows of other labels whose score lies in a window below that row's.

Scores are dot products of whole numbers (``floor(scale * x)``), found by a
threshold join. Rows lie in blocks of bounded size, and the anchors, a stated
query set, visit every block in batches. Within a block:

1. an inverted index lists the rows per group of dimensions. It omits the last
   dimensions of a row once the norm of what remains can't reach the threshold;
2. partial scores are accumulated over the index and pairs pruned whose partial
   score plus the product of the remaining norms stays below the threshold;
3. surviving pairs are scored exactly;
4. anchors whose windows aren't full are searched again with a lower threshold,
   down to the window's end.

Each block returns the best few rows per window, and the best of all blocks stay.

Defined results: rows with a null id or label, or a vector that is null, empty
or holds null or non-finite components, take no part, nor do vectors of another
length than most; of rows that repeat an id the first by label, then vector,
counts; higher scores come first, equal ones by id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import write_and_read
from orderlake.llm.integer_vectors import complete, whole_components

#: Rows in a block: one task holds them as numbers, twice (64 dimensions: 200 MB).
BLOCK_ROWS = 1 << 18
#: Partial scores held at once.
TILE = 1 << 22
#: Dimensions that share a list of rows in the index.
GROUP = 8
#: How far thresholds go down from a window's top to its end, step by step.
STEPS = (0.375, 0.75, 1.0)
#: Partial scores are rounded; this share of the largest score covers the error.
SLACK = 1e-4


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of the components from each group of dimensions on; the last column is zero."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], GROUP), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([tails, np.zeros((len(vectors), 1))]))


@dataclass
class Index:
    """Rows sorted by how many groups of dimensions are indexed for them, most first,
    so that a group's list is the first ``lists[group]`` rows."""

    order: np.ndarray
    lists: np.ndarray
    indexed: np.ndarray
    vectors: np.ndarray
    rest: np.ndarray


def build_index(vectors: np.ndarray, tails: np.ndarray, reach: float) -> Index:
    """Index for queries of norm one and thresholds from ``reach`` up."""
    indexed = (tails[:, :-1] >= reach).sum(1)
    order = np.argsort(-indexed, kind="stable")
    indexed = indexed[order]
    lists = np.searchsorted(-indexed, -np.arange(tails.shape[1] - 1), "left")
    return Index(order, lists, indexed, vectors[order].astype(np.float32), tails[order, indexed])


def pairs_above(queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray, tails: np.ndarray):
    """All ``(query, row, score)`` with a score of at least the query's threshold."""
    own = tail_norms(queries)
    norms = np.maximum(own[:, 0], 1e-9)
    slack = SLACK * norms * tails[:, 0].max()
    index = build_index(vectors, tails, ((thresholds - slack) / norms).min())
    single, found = queries.astype(np.float32), []
    for at in range(0, len(queries), max(1, TILE // len(vectors))):
        tile = slice(at, at + max(1, TILE // len(vectors)))
        partial = np.zeros((len(single[tile]), len(vectors)), np.float32)
        for group, rows in enumerate(index.lists):
            dims = slice(group * GROUP, (group + 1) * GROUP)
            partial[:, :rows] += single[tile, dims] @ index.vectors[:rows, dims].T
        partial += own[tile][:, index.indexed] * index.rest
        query, row = np.nonzero(partial >= (thresholds - slack)[tile, None])
        query, row = query + at, index.order[row]
        for part in range(0, len(query), TILE // 64):
            q, r = query[part:part + TILE // 64], row[part:part + TILE // 64]
            score = np.einsum("ij,ij->i", queries[q], vectors[r])
            reached = score >= thresholds[q]
            found.append((q[reached], r[reached], score[reached]))
    return [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def best_in_windows(query, score, ids, windows, high, low, keep: int):
    """``(window, pair)`` of the first ``keep`` pairs of each window's query with a score from ``high`` down to ``low``.

    Pairs and windows are sorted together, each window just before the first pair it can take.
    """
    n = len(query)
    marks = np.r_[np.ones(n, bool), np.zeros(len(windows), bool)]
    order = np.lexsort((np.r_[ids, np.zeros(len(windows), np.int64)], marks, -np.r_[score, high], np.r_[query, windows]))
    is_pair = order < n
    sorted_pairs = order[is_pair]
    window = order[~is_pair] - n
    place = np.cumsum(is_pair)[~is_pair][:, None] + np.arange(keep)
    pair = sorted_pairs[np.minimum(place, n - 1)] if n else np.zeros(place.shape, np.int64)
    taken = (place < n) & (query[pair] == windows[window, None]) & (score[pair] >= low[window, None]) if n else place < 0
    return np.repeat(window, keep)[taken.reshape(-1)], pair[taken]


def fill_windows(queries: np.ndarray, query_ids, query_labels, vectors: np.ndarray, ids, labels, same: bool,
                 windows, high, low, keep: int):
    """``(window, row, score)``: the best ``keep`` rows per window, of the query's own label or of others.

    ``windows`` holds each window's query, ``high`` and ``low`` its ends (inclusive).
    """
    tails, own = tail_norms(vectors), tail_norms(queries)[:, 0]
    limit = np.ceil(own * tails[:, 0].max())[windows].astype(np.int64) + 1
    high, low = np.minimum(high, limit), np.maximum(low, -limit)
    waiting, results = np.flatnonzero(low <= high), []
    for step in STEPS:
        if not len(waiting):
            break
        floor = low if step == 1 else np.ceil(high - (high - low) * step).astype(np.int64)
        thresholds = np.full(len(queries), np.iinfo(np.int64).max)
        np.minimum.at(thresholds, windows[waiting], floor[waiting])
        asked = np.unique(windows[waiting])
        query, row, score = pairs_above(queries[asked], thresholds[asked], vectors, tails)
        query = asked[query]
        right = (query_labels[query] == labels[row]) == same
        right &= query_ids[query] != ids[row]
        query, row, score = query[right], row[right], score[right]
        window, pair = best_in_windows(query, score, ids[row], windows[waiting], high[waiting], floor[waiting], keep)
        full = (np.bincount(window, minlength=len(waiting)) == keep) | (step == 1)
        done = full[window]
        results.append((waiting[window[done]], row[pair[done]], score[pair[done]]))
        waiting = waiting[~full]
    return [np.concatenate(column) for column in zip(*results)] if results else [np.zeros(0, np.int64)] * 3


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Parts of sorted batches that share ``(block, is_query)``."""
    for batch in batches:
        block, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "is_query"))
        cuts = np.flatnonzero((block[1:] != block[:-1]) | (query[1:] != query[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(block)]):
            if a < b:
                yield (int(block[a]), bool(query[a])), batch.slice(a, b - a)


def search(rows: DataFrame, queries: DataFrame, blocks: int, keep: int, scale: int, percent: tuple[int, int] | None):
    """``(anchor_id, positive_id, positive_score, row_id, score)``: the best ``keep`` rows per window over all blocks.

    Without ``percent`` an anchor has one window, all rows of its label. With it,
    it has one per positive it carries: rows of other labels whose score is in
    that range of percents of the positive's.
    """
    def columns(part: pa.RecordBatch):
        return (part.column("vec_id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False),
                whole_components(part.column("vector"), scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held = None, [], None
        for (at, is_query), part in runs(batches):
            if at != block:
                block, parts, held = at, [], None
            if not is_query:
                parts.append(columns(part))
                continue
            if parts:
                held, parts = [np.concatenate(c) for c in zip(*parts)], []
            if held is None:
                continue
            ids, labels, vectors = columns(part)
            if percent is None:
                windows, positive, goal = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
                high, low = np.full(len(ids), 1 << 62), np.full(len(ids), -(1 << 62))
            else:
                lists = part.column("positives")
                windows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
                positive, goal = (lists.flatten().field(i).to_numpy() for i in (0, 1))
                high, low = percent[1] * goal // 100, -(-percent[0] * goal // 100)
            if percent is None:
                found = [[], [], []]
                for label in np.unique(labels):
                    asked, there = np.flatnonzero(labels == label), np.flatnonzero(held[1] == label)
                    if len(there):
                        window, row, score = fill_windows(
                            vectors[asked], ids[asked], labels[asked], held[2][there], held[0][there], held[1][there],
                            True, np.arange(len(asked)), high[asked], low[asked], keep)
                        for column, values in zip(found, (asked[window], there[row], score)):
                            column.append(values)
                window, row, score = (np.concatenate([np.zeros(0, np.int64), *c]) for c in found)
            else:
                window, row, score = fill_windows(vectors, ids, labels, held[2], held[0], held[1], False,
                                                  windows, high, low, keep)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (ids[windows[window]], positive[window], goal[window], held[0][row], score)],
                ["anchor_id", "positive_id", "positive_score", "row_id", "score"])

    placed = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "is_query": F.lit(False)})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "is_query": F.lit(True)})
    found = (placed.unionByName(asked, allowMissingColumns=True).repartition(blocks, "block")
             .sortWithinPartitions("block", "is_query")
             .mapInArrow(run, "anchor_id bigint, positive_id bigint, positive_score bigint, row_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, anchors: Column, work: str, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256, block_rows: int = BLOCK_ROWS,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` tells by ``vec_id`` (a whole number) which rows are anchors.
    Each anchor's first ``positives`` rows of its label are its positives; each
    of those gets the first ``negatives`` rows of other labels that score between
    the two ``percent`` of the positive's score. ``work`` is an empty folder on
    shared storage.
    """
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & complete(vector))
    kept = (usable.select(F.col(vec_id).cast("bigint").alias("vec_id"),
                          F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = write_and_read(kept, f"{work}/rows")
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length")
    common = lengths.first()
    if common is None:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                     "positive_score bigint, negative_score bigint")
    rows = rows.where(F.size("vector") == common.length)
    # As many blocks as tasks can run at once, and more where blocks would grow too large.
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-common.n // block_rows))
    asked = rows.where(anchors)
    near = write_and_read(search(rows, asked, blocks, positives, scale, None).select("anchor_id", "row_id", "score"),
                          f"{work}/positives")
    goals = near.groupBy("anchor_id").agg(F.collect_list(F.struct("row_id", "score")).alias("positives"))
    found = search(rows, asked.join(goals, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), blocks,
                   negatives, scale, percent)
    return found.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
