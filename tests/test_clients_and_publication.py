"""Client reports and the publication log against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from orderlake.operators.models import MODEL_NAMES
from orderlake.plans import jobs


def staged_rows(scale):
    rows = pq.read_table(data_dir(scale) + "/feed_rows.parquet").to_pylist()
    return [r for r in rows if all(r[c] is not None for c in brute.MANDATORY)]


def test_client_channel_history(spark):
    files = defaultdict(list)
    for r in staged_rows("odd"):
        files[r["client_id"], r["point_of_sale_channel"]].append(r["source_file"])
    got = [tuple(r) for r in jobs.client_channel_history(spark, data_dir("odd")).collect()]
    assert sorted(got, key=str) == sorted(((*k, min(v), max(v)) for k, v in files.items()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_client_master(spark, scale):
    seen = defaultdict(lambda: (set(), Counter(), set(), set()))
    for r in staged_rows(scale):
        key = "".join(c.upper() if "a" <= c <= "z" else c for c in r["client_id"].strip(" "))
        key = "C" + key if re.fullmatch("[0-9]{8}", key) else key
        ids, names, channels, orders = seen[key]
        ids.add(r["client_id"])
        orders.add(r["order_id"])
        name = unicodedata.normalize("NFC", r["client_name"] or "").strip(" ")
        names.update([name] if name else [])
        channel = "".join(c.lower() if "A" <= c <= "Z" else c for c in (r["point_of_sale_channel"] or "").strip(" "))
        channels.update([channel] if channel else [])
    got = {r.client_id: tuple(r)[1:] for r in jobs.client_master(spark, data_dir(scale)).collect()}
    assert got == {k: (len(ids), min(names, key=lambda n: (-names[n], n)) if names else None, sorted(channels), len(orders))
                   for k, (ids, names, channels, orders) in seen.items()}


def log(spark, scale):
    """Counting writes of staging and of the models."""
    rows = [r for r in spark.read.parquet(data_dir(scale) + "/table_writes.parquet").collect()
            if r.state == "SUCCEEDED" and r.finished_at]
    return ([r for r in rows if (r.database_name, r.table_name) == ("staging_db", "orders")],
            [r for r in rows if r.database_name == "analytics_db" and r.table_name in MODEL_NAMES])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stale_models(spark, scale):
    staged, published = log(spark, scale)
    expected = set()
    for stage in {r.stage for r in staged}:
        ends = [r.finished_at for r in staged if r.stage == stage]
        for model in MODEL_NAMES:
            versions = [r for r in published if (r.stage, r.table_name) == (stage, model)]
            last = max((r.finished_at for r in versions), default=None)
            as_of = min((r.started_at for r in versions if r.finished_at == last), default=None)
            if as_of is None or as_of < max(ends):
                expected.add((stage, model, max(ends), as_of, sum(as_of is None or e > as_of for e in ends)))
    assert {tuple(r) for r in jobs.stale_models_check(spark, data_dir(scale)).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_publication_lag(spark, scale):
    staged, published = log(spark, scale)
    rows = {r.write_id: r for r in jobs.model_publication_lag(spark, data_dir(scale)).collect()}
    assert set(rows) == {r.write_id for r in staged}
    for w in staged:
        held = {m: min((r.finished_at for r in published if (r.stage, r.table_name) == (w.stage, m)
                        and r.started_at >= w.finished_at), default=None) for m in MODEL_NAMES}
        missing = sorted(m for m, t in held.items() if t is None)
        done = None if missing else max(held.values())
        r = rows[w.write_id]
        assert (r.published_at, r.missing_models, r.object_key, r.staged_at) == (done, missing, w.object_key, w.finished_at)
        assert r.lag_seconds == (None if missing else pytest.approx((done - w.finished_at).total_seconds()))
