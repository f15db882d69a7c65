"""Quality scores, URL verdicts, web archives and the pipeline."""

import codecs
import hashlib
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from texts import SCHEMA, documents, odd_texts, prose

import corpus_pipeline
from orderlake.llm import jobs, quality_classifier, url_filter, warc


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    texts = {i: prose(rng, rng.randrange(5, 200)) for i in range(400)}
    for i in range(0, 400, 4):
        texts[i] = texts[i].upper().replace(" ", "!! ") if i % 8 else texts[i].replace(" ", " | ")
    docs = documents(spark, texts | {1000: None, 1001: "", 1002: "xy " * 50000})
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in texts] + [(5, None)], "doc_id bigint, quality int")
    score = quality_classifier.quality_scorer(docs, labels, ~jobs.held_out())
    rows = docs.select("doc_id", jobs.held_out().alias("out"), score("text").alias("value")).collect()
    assert len(rows) == 403 and all(0 <= r.value <= 1 for r in rows)
    held = [r for r in rows if r.out and r.doc_id < 1000]
    assert len(held) > 80 and sum((r.value >= 0.5) == (r.doc_id % 4 > 0) for r in held) >= 0.97 * len(held)


def test_quality_sees_words(spark):
    """Two kinds of text with the same form: prose, and prose with every letter moved by 13 places."""
    rng = random.Random(4)
    texts = {i: prose(rng, rng.randrange(20, 150)) for i in range(400)}
    coded = {i: codecs.encode(t, "rot13") if i % 2 else t for i, t in texts.items()}
    plain, moved = quality_classifier.term_counts([texts[1].encode(), coded[1].encode()])
    assert abs(plain - moved).max() > 0.01
    docs = documents(spark, coded)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in coded], "doc_id bigint, quality int")
    score = quality_classifier.quality_scorer(docs, labels, ~jobs.held_out())
    held = docs.where(jobs.held_out()).select("doc_id", score("text").alias("value")).collect()
    assert len(held) > 80 and sum((r.value >= 0.5) == (r.doc_id % 2 == 0) for r in held) >= 0.95 * len(held)


def test_quality_without_labels(spark):
    docs = documents(spark, {1: "a", 2: None})
    score = quality_classifier.quality_scorer(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r[0] for r in docs.select(score("text")).collect()] == [0.5, 0.5]


def slow_url(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(d + p, v) for d, p, v in url_filter.RULES if (host == d or host.endswith("." + d)) and path.startswith(p)]
    return host, path, *max(fits, key=lambda r: len(r[0]), default=(None, None))


def test_url_rules(spark):
    urls = [None, "", "no host", "http://", "http://A.Net/x", "https://net/", "http://a.net", "http://a.net?x=/",
            "http://www.example.net/en/1", "http://example.net/enx", "http://xexample.com/de/", "http://b.example.com/de/?q#f",
            "http://a.org/fr/", "http://É.ORG/fr/x\ny#z", "a://b://c.net/", "http://x.org#/fr/", "http://u@h.com:80/p/q?a=1&b=2"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls * 2)], "page_id bigint, url string, rule string")
    rows = url_filter.judge_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = slow_url(urls[r.page_id % len(urls)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_trees_learn_url_forms(spark):
    rng = random.Random(2)
    spam = lambda host: f"http://{host}/{'-'.join(str(rng.randrange(10**6)) for _ in range(5))}?a=1&b=2&c={rng.random()}"
    rows = [spam(f"x{i}.net") for i in range(150)] + [f"http://x{i}.org/fr/page" for i in range(150)]
    rows += [spam("a.info"), "http://a.info/fr/page"]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string")).collect()}
    assert (got[300], got[301]) == ("block", "allow")


@pytest.mark.parametrize("split", [50, 3000, 1 << 20])
def test_archive_round_trip(spark, root, split):
    rng = random.Random(3)
    bodies = [t for t in odd_texts(rng).values()] + [prose(rng, 40)] * 5 + ["short"] * 3
    bodies += ["".join(chr(rng.randrange(1, 256)) for _ in range(9000)) for _ in range(3)]
    rows = [(100 - i, f"http://x/{i} \r\né", b, "z") for i, b in enumerate(bodies)] + [(None, None, "no id")]
    rows = [(*r, "z")[:4] for r in rows]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    got = warc.read_archive(warc.write_archive(pages, root + "/w"), split).withColumns(
        {"page": warc.page_of("record_id"), "first": warc.page_of("refers_to")}).collect()
    assert len(got) == len(rows)
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        body = texts[r.page]
        first = min(i for i in texts if i and texts[i] == body) if len(body) >= 100 else r.page
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.first) == (("response", None) if first == r.page else ("revisit", first))
        assert r.payload == (body if first == r.page else None)


def test_empty_pages(spark, root):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert url_filter.judge_urls(empty).isEmpty()
    assert warc.read_archive(warc.write_archive(empty, root + "/w")).isEmpty()


def test_pipeline_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        longest = before.where("doc_id is not null").orderBy(F.length("text").desc(), "doc_id").limit(1)
        near = longest.withColumns({"doc_id": F.lit(10**9).cast("bigint"), "text": F.concat("text", F.lit(" end"))})
        more = before.union(near) if name == "SimHash near-dedup" else before
        after = stage(spark, more, folder)
        assert after.columns == docs.columns, name
        assert 0 < after.count() < more.count(), name
        before = after
    packed = corpus_pipeline.run(spark, folder)
    ids = {p.doc_id for r in packed.collect() for p in r.pieces}
    assert ids == {r.doc_id for r in before.collect()}


def test_stages_judge_rows_that_repeat_an_id_by_their_texts(spark):
    folder = data_dir("odd")
    rng = random.Random(9)
    item = spark.read.parquet(folder + "/benchmark.parquet").where("length(text) > 80").first().text
    clean, copied = prose(rng, 300), prose(rng, 300)
    docs = documents(spark, [(1, copied), (5, clean), (5, copied + "."), (None, copied + "!"), (6, item), (8, clean[:99]), (8, item)])
    texts = lambda df: sorted((r.doc_id, r.text) for r in df.collect())
    assert texts(corpus_pipeline.drop_near_copies(spark, docs.where("doc_id is null or doc_id < 6"), folder)) == [
        (1, copied), (5, clean)]
    assert texts(corpus_pipeline.drop_contaminated(spark, docs.where("doc_id > 5"), folder)) == [(8, clean[:99])]


def test_pipeline_without_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("odd")).isEmpty()
