"""Packing documents into fixed-size training sequences by constrained best fit.

Open sequences ("bins") are ordered by the room they have left. A document
goes to the tightest bin that has room and no conflict: a bin never holds two
documents of one source, nor two of one duplicate cluster. Each bin carries
bitmaps of its sources and clusters; the search starts at the tightest bin and
moves on to the next until one is compatible.

Documents are dealt into shards of bounded size by a hash, so a source that
holds a third of all rows is spread evenly, and each shard is packed by one task.

Defined results: texts longer than a sequence are cut into pieces, at character
boundaries; null and empty texts take no room and conflict with nothing; a null
source or cluster conflicts with nothing; every row is packed exactly once;
documents of equal size are taken in the order of their ids.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import shard_count, text_version, whole_text

#: Bytes of text in a sequence (about 2,000 tokens of a usual vocabulary).
SEQUENCE_BYTES = 8192
SHARD_BYTES = 16 << 20


def best_fit(items: list[tuple[int, int]], capacity: int) -> list[list[int]]:
    """Bins as lists of item positions, for items ``(size, conflict bitmap)``."""
    room: list[tuple[int, int]] = []  # (free, bin), tightest first
    bins: list[list[int]] = []
    taken: list[int] = []
    for item in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, conflicts = items[item]
        at = bisect_left(room, (size, -1))
        while at < len(room) and taken[room[at][1]] & conflicts:
            at += 1
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = capacity, len(bins)
            bins.append([])
            taken.append(0)
        bins[chosen].append(item)
        taken[chosen] |= conflicts
        insort(room, (free - size, chosen))
    return bins


def pieces(text: bytes, capacity: int) -> list[tuple[int, int]]:
    """``(start, end)`` of consecutive pieces that fit, never inside a character."""
    cuts = [0]
    while len(text) - cuts[-1] > capacity:
        cut = cuts[-1] + capacity
        while text[cut] & 0xC0 == 0x80:
            cut -= 1
        cuts.append(cut)
    return list(zip(cuts, [*cuts[1:], len(text)]))


def bitmaps(values: list, first_bit: int) -> tuple[list[int], int]:
    """One bit per value that occurs more than once; other values need none."""
    seen: dict = {}
    for value in values:
        seen[value] = seen.get(value, 0) + 1
    bits = {v: 1 << (first_bit + i) for i, v in enumerate(v for v, n in seen.items() if n > 1 and v is not None)}
    return [bits.get(v, 0) for v in values], first_bit + len(bits)


def pack(docs: DataFrame, capacity: int = SEQUENCE_BYTES, doc_id: str = "doc_id", text: str = "text",
         source: str = "source", cluster: str | Column | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """One row per sequence: ``sequence_id, n_bytes`` and ``pieces``, an array of
    ``(doc_id, start, text)`` where ``start`` is the piece's byte offset in its document.

    Duplicate clusters are a column of ``docs`` (``cluster``), or a table
    ``clusters`` of ``doc_id, version`` (the text's hash) and ``cluster``, which
    meets the texts in their shard, so that they are moved only once.
    """
    if capacity < 4:
        raise ValueError("a sequence must have room for any character")
    group = F.lit(None).cast("string") if cluster is None else F.col(cluster) if isinstance(cluster, str) else cluster
    chosen = docs.select(F.col(doc_id).alias("doc_id"), text_version(text).alias("version"), whole_text(text).alias("text"),
                         F.col(source).alias("source"), group.alias("cluster"))
    shards = shard_count(chosen, F.octet_length("text") + 64, SHARD_BYTES)
    shard = F.pmod(F.xxhash64("doc_id", "version"), F.lit(shards)).alias("shard")
    id_type = chosen.schema["doc_id"].dataType.simpleString()

    def run(key: tuple, table: pa.Table, named: pa.Table | None = None) -> pa.Table:
        # In the order of ids, so that ties of size are packed alike in every run.
        table = table.sort_by([(column, "ascending") for column in ("doc_id", "text", "source")])
        texts = [t.encode() for t in table["text"].to_pylist()]
        sources, used = bitmaps(table["source"].to_pylist(), 0)
        own = table["cluster"].to_pylist()
        if named is not None:
            known = dict(zip(zip(named["doc_id"].to_pylist(), named["version"].to_pylist()), named["cluster"].to_pylist()))
            own = [known.get(row) for row in zip(table["doc_id"].to_pylist(), table["version"].to_pylist())]
        repeated, _ = bitmaps(own, used)
        cut = [(row, a, b) for row, t in enumerate(texts) for a, b in pieces(t, capacity)]
        own = [sources[row] | repeated[row] if texts[row] else 0 for row in range(len(texts))]
        ids = table["doc_id"].to_pylist()
        shard, rows = key[0].as_py(), []
        for number, found in enumerate(best_fit([(b - a, own[row]) for row, a, b in cut], capacity)):
            parts = [{"doc_id": ids[cut[i][0]], "start": cut[i][1], "text": texts[cut[i][0]][cut[i][1]:cut[i][2]].decode()}
                     for i in found]
            rows.append({"sequence_id": (shard << 32) + number, "pieces": parts,
                         "n_bytes": sum(cut[i][2] - cut[i][1] for i in found)})
        part = pa.struct([("doc_id", table.schema.field("doc_id").type), ("start", pa.int64()), ("text", pa.string())])
        return pa.Table.from_pylist(rows, pa.schema([
            ("sequence_id", pa.int64()), ("n_bytes", pa.int64()), ("pieces", pa.list_(part))]))

    schema = f"sequence_id bigint, n_bytes bigint, pieces array<struct<doc_id: {id_type}, start: bigint, text: string>>"
    sharded = chosen.select("*", shard).groupBy("shard")
    if clusters is None:
        return sharded.applyInArrow(lambda key, table: run(key, table), schema)
    named = clusters.select("doc_id", "version", "cluster", shard).groupBy("shard")
    return sharded.cogroup(named).applyInArrow(lambda key, table, named: run(key, table, named), schema)
