"""Exact, near and passage duplicates against brute force."""

import hashlib
import itertools
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from texts import SCHEMA, documents, odd_texts, prose

from orderlake.llm import exact_dedup, simhash_dedup, suffix_dedup
from orderlake.llm.suffix_sort import equal_suffixes


def normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_exact_groups_continue(spark, root):
    texts, stored = odd_texts(random.Random(2)), f"{root}/a b+c%20"
    first = {i: t for i, t in texts.items() if i % 2}
    documents(spark, first).write.parquet(stored)
    exact_dedup.exact_groups(spark.read.parquet(stored), root + "/w")
    later = {i: t for i, t in texts.items() if not i % 2} | {1: texts[15], 2: "new", 30: texts[13]}
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, later), root + "/w").collect()}
    texts |= later
    assert set(rows) == set(texts)
    for i, text in texts.items():
        same = [j for j in texts if normal(texts[j]) == normal(text)]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (min(same), len(same), i == min(same))
    left = exact_dedup.first_copies(documents(spark, {40: texts[13], 41: "newer", 42: None}), root + "/w")
    assert [r.doc_id for r in left.collect()] == [41]


def test_later_texts_are_compared_with_earlier_bytes(spark, root, monkeypatch):
    documents(spark, {1: "one text"}).write.parquet(root + "/a")
    monkeypatch.setattr(exact_dedup, "digest", lambda text="text": F.lit(b"all alike"))
    exact_dedup.exact_groups(spark.read.parquet(root + "/a"), root + "/w")
    with pytest.raises(ValueError, match="share a SHA-256"):
        exact_dedup.exact_groups(documents(spark, {2: "another"}), root + "/w")


def test_exact_groups(spark, root):
    texts = odd_texts(random.Random(1))
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(documents(spark, texts), root + "/w").collect()}
    for i, text in texts.items():
        same = [j for j in texts if normal(texts[j]) == normal(text)]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (min(same), len(same), i == min(same))
        assert bytes(rows[i].digest) == hashlib.sha256(normal(text).encode()).digest()


def test_first_copies_keep_columns_and_repeated_rows_once(spark, root):
    docs = documents(spark, [(1, "a  b"), (1, "a  b"), (2, "a b"), (3, "c"), (None, "c"), (None, "d")])
    left = exact_dedup.first_copies(docs, root + "/w")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "d"), (1, "a  b"), (3, "c")]


def test_an_id_with_several_texts_loses_only_copies(spark, root):
    docs = documents(spark, [(5, "a x"), (5, "b y"), (6, "a  x"), (2, "a x"), (5, "c"), (7, "c"), (None, "c"), (None, "e")])
    left = exact_dedup.first_copies(docs, root + "/w")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "e"), (2, "a x"), (5, "b y"), (5, "c")]


def test_bytes_of_hits_are_compared(spark):
    docs = documents(spark, {1: "a", 2: "a", 3: "b", 4: "c"})
    groups = lambda same: spark.createDataFrame([(i, b"x", 3) for i in same], "doc_id bigint, digest binary, group_size bigint")
    assert exact_dedup.differing_texts(docs, groups([1, 2])).isEmpty()
    assert exact_dedup.differing_texts(docs, groups([1, 2, 3])).first().texts == 2


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, root):
    rng = random.Random(2)
    texts = odd_texts(rng)
    base = prose(rng, 2500).split()
    for i in range(30, 42):  # a chain of small edits
        base[rng.randrange(len(base))] = "edit"
        texts[i] = " ".join(base)
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(spark, texts), root + "/w").collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.permutations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                component[a] = min(component[a], component[b])
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", component[i]) for i in texts}
    assert len({component[i] for i in range(30, 42)}) < 12


def near_fingerprints(rng, starts, copies, flips):
    """Random fingerprints, each with copies that differ in some bits from one made before."""
    bits = set()
    for _ in range(starts):
        family = [rng.getrandbits(64)]
        for _ in range(copies):
            changed = rng.choice(family)
            for bit in rng.sample(range(64), rng.randint(1, flips)):
                changed ^= 1 << bit
            family.append(changed)
        bits |= set(family)
    return sorted(b - (1 << 64) if b >> 63 else b for b in bits)


@pytest.mark.parametrize("most,starts,copies,flips", [(0, 9, 9, 2), (1, 9, 12, 3), (2, 12, 12, 4), (3, 15, 12, 5),
                                                      (3, 1, 400, 3), (3, 40, 12, 4)])
def test_groups_match_all_pairs(spark, root, most, starts, copies, flips):
    bits = near_fingerprints(random.Random(3), starts, copies, flips)
    values = np.array(bits, np.int64)
    linked = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= most
    expected = np.arange(len(bits))  # positions follow the fingerprints' order
    while True:
        lowest = np.where(linked, expected, len(bits)).min(1)
        if (lowest == expected).all():
            break
        expected = lowest
    found = simhash_dedup.linked_groups(spark.createDataFrame([(b,) for b in bits], "bits bigint"), root + "/w", most)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(dict(rows))
    assert {b: b for b in bits} | dict(rows) == {b: bits[e] for b, e in zip(bits, expected)}


def slow_repeats(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone, own = [False] * len(data), set()
        for at in range(len(data) - 49):
            if data[at:at + 50] in seen:
                gone[at:at + 50] = [True] * 50
            own.add(data[at:at + 50])
        seen |= own
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 4000])
def test_repeated_passages(spark, root, monkeypatch, chunk_bytes):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(4)
    texts = odd_texts(rng)
    passages = [prose(rng, n) for n in (8, 9, 12, 60)]
    for i in range(100, 140):
        texts[i] = prose(rng, rng.randrange(30)) + rng.choice(passages)[rng.randrange(9):] + prose(rng, 5)
    rows = suffix_dedup.remove_repeats(documents(spark, texts), root + "/w").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == slow_repeats(texts)


def test_rows_of_one_id_keep_their_bytes(spark, root):
    text = prose(random.Random(5), 40)
    rows = suffix_dedup.remove_repeats(documents(spark, [(1, text), (1, text), (None, text)]), root + "/w").collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in rows) == [(1, 0), (1, 0), (9, len(text.encode()))]


def test_suffixes_are_sorted_in_groups():
    rng = np.random.default_rng(6)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.integers(0, 2900, 700)
    first = np.repeat([0, 1, 300], [1, 299, 400])
    end = np.repeat([1, 300, 700], [1, 299, 400])
    order, same = equal_suffixes(data, starts, first, end, 12)
    text = data.tobytes()
    for a, b in ((0, 1), (1, 300), (300, 700)):
        got = [text[starts[i]:starts[i] + 12] for i in order[a:b]]
        assert sorted(order[a:b]) == list(range(a, b)) and got == sorted(got)
        assert same[a:b].tolist() == [k > 0 and got[k] == got[k - 1] for k in range(len(got))]


def test_a_passage_of_very_many_documents_takes_little_time_and_memory():
    n = 60_000
    bodies = np.full((n, 81), ord("a"), np.uint8)  # one gram in the middle, other bytes around it
    bodies[:, :31] = np.random.default_rng(7).integers(97, 99, (n, 31))
    rows = pa.table([
        np.zeros(n, np.int64), np.full(n, 31), np.arange(n), pa.array([[0]] * n, pa.list_(pa.int32())),
        pa.array([b.tobytes() for b in bodies], pa.binary())], schema=suffix_dedup.PASSAGE)
    began = time.process_time()
    tracemalloc.start()
    found = suffix_dedup.compare_windows(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert time.process_time() - began < 15 and most < 2000 * n
    first, expected = {}, {}
    for i, body in enumerate(map(bytes, bodies)):
        if gone := [k for k in range(32) if first.setdefault((k, body[k:k + 50]), i) < i]:
            expected[gone[0], 81 - gone[0]] = expected.get((gone[0], 81 - gone[0]), 0) + 1
    assert Counter(zip(found["start"].to_pylist(), found["size"].to_pylist())) == expected


def test_empty_tables(spark, root):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.first_copies(empty, root + "/a").isEmpty()
    assert simhash_dedup.near_duplicates(empty, root + "/b").isEmpty()
    assert suffix_dedup.remove_repeats(empty, root + "/c").isEmpty()
