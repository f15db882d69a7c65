"""Vector codes, hard negatives and quality rules, against brute force on made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import documents, odd_texts, prose

from orderlake.llm import quality_rules
from orderlake.llm.hard_negatives import hard_negatives
from orderlake.llm.integer_vectors import dot_products
from orderlake.llm.vector_codes import compress

NAN, INF = float("nan"), float("inf")
DDL = "vec_id bigint, embedding array<double>, label int, error string, block string, row string"


def vectors(spark, rows):
    """A table of vectors with extra columns whose names operators might use."""
    return spark.createDataFrame([(i, v, l, "x", "y", "z") for i, v, l in rows], DDL)


def made_up(rng, count, labels=4, scale=1.0):
    """Vectors with repeated components and rows, and some that must take no part."""
    rows = [(i, [round(rng.gauss(0, scale), 1) for _ in range(8)], rng.randrange(labels)) for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i][2]) for i in range(20)]
    bad = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [NAN], [-INF] + [1.0] * 7]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(bad)] + [(2000, [0.0] * 8, None), (2001, [0.5] * 8, None)]


def whole(rows, labelled=False):
    ok = [(i, l, [int(np.floor(256 * x)) for x in v]) for i, v, l in rows
          if v and all(x is not None and np.isfinite(x) for x in v) and not (labelled and l is None)]
    return sorted(ok, key=lambda r: r[0])


def slow_codes(rows, parts, entries, rounds):
    kept = whole(rows)
    width = 8 // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, _, v in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(near(c[p], book), []).append(c[p])
            for e, members in groups.items():
                book[e] = [sum(column) // len(members) for column in zip(*members)]
    codes = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(distance(c[p], books[p][e]) for p, e in enumerate(code)) for c, code in zip(cut, codes)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for e in code), error, sum(e for e, r in zip(errors, kept) if r[1] == label), digest)
            for (i, label, _), code, error in zip(kept, codes, errors)]


@pytest.mark.parametrize("scale,count", [(1.0, 150), (3000.0, 40), (1.0, 3)])
def test_codes_match_brute_force(spark, root, scale, count):
    rows = made_up(random.Random(count), max(count, 20), scale=scale)
    rows = rows if count > 3 else rows[:3]
    got = compress(vectors(spark, rows).repartition(5), f"{root}/codes", parts=4, entries=6)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in got.collect()) == slow_codes(rows, 4, 6, 2)


def test_products_beyond_floating_point():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**28, 2**28, (2, 30, 60))
    assert (dot_products(a, b) == np.array([[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a])).all()


def test_vectors_of_an_empty_table(spark, root):
    empty = vectors(spark, [(1, None, 2)])
    assert compress(empty, f"{root}/codes").collect() == []
    assert hard_negatives(empty, F.col("vec_id") > 0, f"{root}/negatives").collect() == []


def slow_negatives(rows, every, positives=5, negatives=3):
    kept, out = whole(rows, labelled=True), []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in kept:
        if anchor % every:
            continue
        ranked = sorted((-dot(vector, v), i, l) for i, l, v in kept if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("labels,scale", [(4, 1.0), (2, 0.1), (60, 1.0), (3, 4000.0)])
def test_negatives_match_brute_force(spark, root, labels, scale):
    rows = made_up(random.Random(labels), 200, labels, scale)
    # Repeated rows count once.
    found = hard_negatives(vectors(spark, rows + rows[:30]).repartition(4), F.col("vec_id") % 10 == 0, f"{root}/negatives",
                           block_rows=70)
    assert sorted(map(tuple, found.collect())) == slow_negatives(rows, 10)


def slow_rules(text):
    words, lines, seen, dup = (text or "").encode().split(), (text or "").split("\n"), set(), 0
    for line in lines:
        if line.encode().split():
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 2 * len(inside) > len(words)
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), dup,
            len(inside), failed)


def test_rule_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) | {40: "a b a b a b c\nx\n x\nx\n\n\nx ", 41: "  \x85 \x1c#|é", 42: "one two three " * 40,
                              43: prose(rng, 60) + "\r\n" + "Same line & more\n" * 2}
    rows = quality_rules.judge(documents(spark, texts), None).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: slow_rules(t) for i, t in texts.items()}
    assert all(r.kept != r.base_failed and r.probability is None for r in rows)


def test_wording_of_held_out_documents(spark):
    rng = random.Random(5)
    good = {i: prose(rng, rng.randrange(60, 200)) for i in range(300)}
    # Made-up bad texts: marks behind words, or one ending on every word.
    bad = {i: " ".join(w + rng.choice(["$$$", "!!"]) if i % 2 else w + "zzq" for w in prose(rng, 90).split())
           for i in range(300, 450)}
    docs = documents(spark, good | bad)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450) if i % 3] + [(7, None), (9999, 1)],
                                   "doc_id bigint, quality int")
    verdicts = quality_rules.judge(docs, quality_rules.learn_wording(docs, labels)).where("not base_failed").collect()
    held = [r for r in verdicts if r.doc_id % 3 == 0]
    assert len(held) > 120 and sum(r.kept == (r.doc_id < 300) for r in held) >= 0.97 * len(held)


def test_no_wording_without_both_labels(spark):
    docs = documents(spark, {i: prose(random.Random(i), 60) for i in range(8)})
    labels = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id bigint, quality int")
    assert quality_rules.learn_wording(docs, labels) is None
    assert quality_rules.learn_wording(docs, labels.where("false")) is None
