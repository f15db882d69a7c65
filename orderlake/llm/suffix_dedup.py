"""Removing passages that an earlier document already has.

A byte is removed if it lies in a string of 50 bytes that also starts in a
document with a smaller id. All such strings ("windows") are compared through
suffix sorting, but only where a match is possible:

0. Documents that repeat an earlier one as a whole are set aside: all their
   windows start in it. They take part only when bytes are cut out.
1. The other texts are dealt into chunks of bounded size. Each window is represented by
   one of its grams of 19 bytes, the one with the smallest hash, so that equal
   windows have the same gram. Neighbouring windows mostly share it.
2. Grams that occur in one document only are dropped; a chunk reports a gram
   once, however many of its texts have it.
3. Around the other grams, the bytes of all windows are sent to the gram's
   partition, again once per chunk for equal passages. There all windows are
   suffix-sorted; equal ones lie together and the smallest id keeps its bytes.
4. The matches go back to the chunks, which cut them out.

Defined results: a null text is empty; rows that repeat an id don't remove each
other's bytes; null ids count as the largest; matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import shard_count, whole_text, write_and_read
from orderlake.llm.suffix_sort import equal_suffixes, gram_hashes

MATCH_BYTES = 50
GRAM_BYTES = 19
GRAMS = MATCH_BYTES - GRAM_BYTES + 1
CHUNK_BYTES = 8 << 20
#: Positions looked at together; their number takes the low bits of a gram's rank.
SLICE = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
#: Bytes of passages that are suffix-sorted together, unless one gram has more.
SORT_BYTES = 1 << 20
LEAD_BITS = 6
LAST = np.iinfo(np.int64).max

#: ``origin`` is the chunk and, in its low bits, how far into the passage its gram is.
#: Rows without a body are matches, with start and end in ``starts``.
PASSAGE = pa.schema([("gram", pa.int64()), ("origin", pa.int64()), ("doc", pa.int64()),
                     ("starts", pa.list_(pa.int32())), ("body", pa.binary())])
PASSAGE_DDL = "gram bigint, origin bigint, doc bigint, starts array<int>, body binary"
MATCH = pa.schema([("chunk", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])


class Chunk:
    """The texts of one chunk behind one another, in an order that doesn't depend on arrival."""

    def __init__(self, table: pa.Table, others: pa.Table):
        """``others`` names, besides other rows, the documents that repeat an earlier one."""
        texts = [t.encode() for t in table["text"].to_pylist()]
        ids = table["doc_id"].to_pylist()
        ranks = [LAST if i is None else i for i in ids]
        named = others.filter(pc.is_valid(others["copy"]))
        known = set(zip(named["copy"].to_pylist(), named["mark"].to_pylist()))
        copy = [mark in known for mark in zip(ranks, table["mark"].to_pylist())] if known else [False] * len(ids)
        self.copies = [(ids[i], texts[i]) for i in range(len(texts)) if copy[i]]
        self.rows = sorted((i for i in range(len(texts)) if not copy[i]), key=lambda i: (ranks[i], texts[i]))
        self.ids = [ids[i] for i in self.rows]
        self.docs = np.array([ranks[i] for i in self.rows], np.int64)
        self.sizes = np.array([len(texts[i]) for i in self.rows], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(b"".join(texts[i] for i in self.rows), np.uint8)

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that share a gram: row, start, number of windows, place and hash of the gram."""
        found = []
        row_of = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        for at in range(0, len(self.data) - MATCH_BYTES + 1, SLICE):
            data = self.data[at:at + SLICE + MATCH_BYTES - 1]
            gram = gram_hashes(data, GRAM_BYTES)
            gram ^= gram >> np.uint64(31)
            gram *= np.uint64(0xBF58476D1CE4E5B9)
            gram ^= gram >> np.uint64(29)
            least = (gram & ~PLACE) | np.arange(len(gram), dtype=np.uint64)
            span = 1
            while span < GRAMS:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            place = (least & PLACE).astype(np.int64)
            row = row_of[at:at + len(place)]
            valid = row == row_of[at + MATCH_BYTES - 1:at + MATCH_BYTES - 1 + len(place)]
            new = valid.copy()
            new[1:] &= (place[1:] != place[:-1]) | (row[1:] != row[:-1])
            start = np.flatnonzero(new)
            if len(start):
                count = np.add.reduceat(valid.astype(np.int64), start)
                found.append((row[start], start + at, count, place[start] + at, gram[place[start]].view(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros((5, 0), np.int64))


def report_grams(key: tuple, table: pa.Table, copies: pa.Table) -> pa.Table:
    """Each gram of a chunk once, and whether more than one of its documents has it."""
    if not table.num_rows:
        return pa.table({"gram": pa.array([], pa.int64()), "seen": pa.array([], pa.int64())})
    chunk = Chunk(table, copies)
    row, _, _, _, gram = chunk.passages()
    doc = chunk.docs[row]
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
    last = np.append(first[1:], len(gram))[:len(first)] - 1
    return pa.table({"gram": gram[first], "seen": 2 * key[0].as_py() + (doc[first] != doc[last]).astype(np.int64)})


def shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(chunk, gram)`` for the grams of a partition that several documents have."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return
    gram, seen = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(gram, kind="stable")
    gram, seen = gram[order], seen[order]
    near = gram[1:] == gram[:-1]
    shared = np.append(near, False) | np.append(False, near) | (seen & 1).astype(bool)
    yield pa.RecordBatch.from_arrays([pa.array(seen[shared] >> 1), pa.array(gram[shared])], ["chunk", "gram"])


def send_passages(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
    """Passages around shared grams. Of equal ones in a chunk the smallest id's is
    sent; the others match it and are sent as matches, without their bytes."""
    if not table.num_rows:
        return PASSAGE.empty_table()
    chunk = Chunk(table, shared)
    row, start, count, place, gram = chunk.passages()
    wanted = np.isin(gram, shared["gram"].drop_null().to_numpy())
    row, start, count, place, gram = (x[wanted] for x in (row, start, count, place, gram))
    if not len(gram):
        return PASSAGE.empty_table()
    size = count + MATCH_BYTES - 1
    bodies = np.array([chunk.data[a:a + n].tobytes() for a, n in zip(start.tolist(), size.tolist())], object)
    doc = chunk.docs[row]
    groups: dict[tuple, list[int]] = {}
    matched = []
    for i, passage in enumerate(zip(gram.tolist(), (place - start).tolist(), bodies)):  # by rising id
        same = groups.setdefault(passage, [])
        if same and doc[same[0]] != doc[i]:
            matched.append(i)
        else:
            same.append(i)
    known = [(start[i], start[i] + size[i]) for i in matched]
    known = merge(np.array([a for a, _ in known], np.int64), np.array([b for _, b in known], np.int64))
    number = key[0].as_py()
    first = [same[0] for same in groups.values()]
    sent = pa.table([
        pa.array(gram[first]), pa.array((number << LEAD_BITS) + (place - start)[first]), pa.array(doc[first]),
        pa.array([start[same] for same in groups.values()], pa.list_(pa.int32())),
        pa.array(bodies[first], pa.binary())], schema=PASSAGE)
    n = len(known[0])
    spread = (known[0] * 0x9E3779B1 + number).astype(np.int64)  # any partition can pass a match on
    matches = pa.table([
        pa.array(spread), pa.array(np.full(n, number << LEAD_BITS)), pa.nulls(n, pa.int64()),
        pa.array(np.stack(known, 1).tolist(), pa.list_(pa.int32())), pa.nulls(n, pa.binary())], schema=PASSAGE)
    return pa.concat_tables([sent, matches])


def merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite ranges that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.append(True, start[1:] > end[:-1])[:len(start)]
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(start))[:len(first)] - 1]


def compare_windows(rows: pa.Table) -> pa.RecordBatch:
    """Suffix-sort the windows of passages, which come sorted by gram, and report those
    that a smaller id has.

    Equal windows have their gram at the same place. So one place is looked at after
    the other, with one window of each passage at most, which bounds the memory
    that a gram of very many passages takes.
    """
    body = rows["body"].combine_chunks()
    data = np.frombuffer(body.buffers()[2], np.uint8)
    bounds = np.frombuffer(body.buffers()[1], np.int32)[body.offset:body.offset + len(body) + 1].astype(np.int64)
    windows = np.diff(bounds) - MATCH_BYTES + 1
    gram, doc, origin = (rows[c].to_numpy() for c in ("gram", "doc", "origin"))
    found = []
    for lead in range(GRAMS):
        offset = (origin & ((1 << LEAD_BITS) - 1)) - lead
        passage = np.flatnonzero((offset >= 0) & (offset < windows))
        if not len(passage):
            continue
        offset, ids, grams = offset[passage], doc[passage], gram[passage]
        new = np.append(True, grams[1:] != grams[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        end = np.append(first[1:], len(passage))
        place, same = equal_suffixes(data, bounds[passage] + offset, first[group], end[group], MATCH_BYTES)
        smallest = np.minimum.reduceat(ids[place], np.flatnonzero(~same))[np.cumsum(~same) - 1]
        hit = place[ids[place] > smallest]
        found.append((passage[hit], offset[hit]))
    passage, offset = (np.concatenate(x) for x in zip(*found))
    back = np.lexsort((offset, passage))
    passage, offset = passage[back], offset[back]
    new = np.append(True, (passage[1:] != passage[:-1]) | (offset[1:] != offset[:-1] + 1))[:len(passage)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(passage))[:len(first)] - 1
    starts = rows["starts"].combine_chunks()
    at = starts.offsets.to_numpy().astype(np.int64)
    times = (at[1:] - at[:-1])[passage[first]]
    which = np.repeat(at[:-1][passage[first]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat((origin >> LEAD_BITS)[passage[first]], times)),
        pa.array((starts.values.to_numpy()[which] + np.repeat(offset[first], times)).astype(np.int32)),
        pa.array(np.repeat(offset[last] - offset[first] + MATCH_BYTES, times).astype(np.int32))], schema=MATCH)


def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches among the passages of a partition, which arrive sorted by gram."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        known = table.filter(pc.is_null(table["body"]))
        bounds = known["starts"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(known["origin"].to_numpy() >> LEAD_BITS), pa.array(bounds[:, 0]),
                                          pa.array(bounds[:, 1] - bounds[:, 0])], schema=MATCH)
        table = table.filter(pc.is_valid(table["body"]))
        if not table.num_rows:
            continue
        gram = table["gram"].to_numpy()
        cut = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on
        if cut and sum(t.nbytes for t in held) + table.nbytes >= SORT_BYTES:
            yield compare_windows(pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks())
            held, table = [], table.slice(cut)
        held.append(table)
    if held:
        yield compare_windows(pa.concat_tables(held).combine_chunks())


def cut_out(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
    """The rows of a chunk without what was matched."""
    rows = []
    if table.num_rows:
        chunk = Chunk(table, found)
        found = found.filter(pc.is_valid(found["start"]))
        start = found["start"].to_numpy().astype(np.int64)
        depth = np.zeros(len(chunk.data) + 1, np.int32)
        np.add.at(depth, start, 1)
        np.add.at(depth, start + found["size"].to_numpy(), -1)
        removed = np.cumsum(depth[:-1]) > 0
        for i, a, b in zip(chunk.ids, chunk.starts[:-1].tolist(), chunk.starts[1:].tolist()):
            gone = removed[a:b]
            rows.append((i, b - a, int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                         chunk.data[a:b][~gone].tobytes()))
        rows += [(i, len(t), len(t), 1, b"") if len(t) >= MATCH_BYTES else (i, len(t), 0, 0, t) for i, t in chunk.copies]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def later_copies(texts: DataFrame) -> DataFrame:
    """``(chunk, copy, mark)`` of the documents whose whole text a smaller id has."""
    rank = F.coalesce("doc_id", F.lit(LAST))
    digests = texts.select("chunk", rank.alias("copy"), "mark", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("copy").alias("first"), F.max("copy").alias("last")).where("first < last")
    return digests.join(firsts, "digest").where("copy > first").select("chunk", "copy", "mark")


def remove_repeats(docs: DataFrame, work: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and
    ``kept``, the remaining bytes. Ids are whole numbers; ``work`` is an empty
    folder on shared storage."""
    chosen = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), whole_text(text).alias("text"))
    chunks = shard_count(chosen, F.octet_length("text") + 64, CHUNK_BYTES)
    marked = (chosen.withColumn("mark", F.xxhash64("text"))
              .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "mark"), F.lit(chunks))))
    copies = write_and_read(later_copies(marked), f"{work}/copies")
    texts = marked.repartition(chunks, "chunk").groupBy("chunk")
    shared = (texts.cogroup(copies.groupBy("chunk")).applyInArrow(report_grams, "gram bigint, seen bigint")
              .repartition(chunks, "gram").mapInArrow(shared_grams, "chunk bigint, gram bigint"))
    passages = (texts.cogroup(shared.unionByName(copies, allowMissingColumns=True).groupBy("chunk"))
                .applyInArrow(send_passages, PASSAGE_DDL).repartition(chunks, "gram").sortWithinPartitions("gram"))
    matches = passages.mapInArrow(find_matches, "chunk bigint, start int, size int")
    return texts.cogroup(matches.unionByName(copies, allowMissingColumns=True).groupBy("chunk")).applyInArrow(
        cut_out, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
