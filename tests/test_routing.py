"""Upload notifications: run routing, size rule, de-duplication, retained uploads."""

import pytest

from conftest import data_dir
from orderlake.operators import routing

KEYS = ("event_time", "event_name", "bucket", "object_key", "object_size", "etag")


@pytest.fixture(scope="module")
def events(spark):
    return spark.read.parquet(data_dir("odd") + "/upload_events.parquet")


def _first_copies(rows):
    best = {}
    for r in rows:
        key = (r.received_at,) + tuple((r[k] is not None, r[k]) for k in KEYS)
        if r.event_id not in best or key < best[r.event_id][0]:
            best[r.event_id] = (key, r)
    return {e: v[1] for e, v in best.items()}


def _starts(r):
    return (r.event_name.startswith("ObjectCreated:") and r.bucket == "orders-raw-landing-prd"
            and r.object_key.endswith(".csv"))


def test_dedupe_matches_python(spark, events):
    got = {r.event_id: tuple(r) for r in routing.dedupe_upload_events(events).collect()}
    exp = {e: tuple(r[c] for c in routing.EVENT_COLUMNS) for e, r in _first_copies(events.collect()).items()}
    assert got == exp


def test_route_and_size_boundaries(spark):
    rows = [(1, "ObjectCreated:Put", "orders-raw-landing-prd", "a.csv", 524_287_999),
            (2, "ObjectCreated:Copy", "orders-raw-landing-prd", "b.csv", 524_288_000),
            (3, "ObjectCreated:Put", "orders-raw-landing-prd", "c.CSV", 10),
            (4, "ObjectRemoved:Delete", "orders-raw-landing-prd", "d.csv", None),
            (5, "ObjectCreated:Put", "orders-raw-landing-dev", "e.csv", 10),
            (6, "ObjectCreated:Put", "orders-raw-landing-prd", "f.csv.gz", 0)]
    df = spark.createDataFrame(rows, "event_id BIGINT, event_name STRING, bucket STRING, object_key STRING, "
                                     "object_size BIGINT").selectExpr("*", "current_timestamp() AS received_at")
    jobs = {r.event_id: r.job for r in routing.route_upload_events(df).collect()}
    assert jobs == {1: "small", 2: "large"}
    modes = {r.event_id: r.write_mode for r in routing.size_route(df).collect()}
    assert modes == {1: "append", 2: "overwrite", 3: "append", 5: "append", 6: "append"}


def test_retained_uploads_match_python(spark, events):
    firsts = [r for r in _first_copies([r for r in events.collect() if _starts(r)]).values()]
    firsts.sort(key=lambda r: (r.event_time, r.object_key, r.event_id))
    large = [i for i, r in enumerate(firsts) if r.object_size is not None and r.object_size >= 524_288_000]
    exp = firsts[large[-1]:] if large else firsts
    got = {r.event_id for r in routing.by_size_retained_uploads(events).collect()}
    assert got == {r.event_id for r in exp}
