"""Audit jobs checked against plain-Python versions on the test tables."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from orderlake.plans import jobs


def versions(scale):
    import pyarrow.parquet as pq
    return pq.read_table(data_dir(scale) + "/landed_files.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_file_report(spark, scale):
    got = {r.file_path: tuple(r) for r in jobs.landing_file_report(spark, data_dir(scale)).collect()}
    current = brute.latest([v for v in versions(scale) if v["file_path"].endswith(".csv")])
    assert set(got) == {v["file_path"] for v in current}
    for v in current:
        d, h = brute.detect(v["body"])
        reason, _ = brute.verdict(d, h)
        if reason == "accepted":
            rows = brute.parse(v["body"], d, h)
            kept = len(brute.clean(rows, tokens=False))
            exp = (v["file_path"], v["size_bytes"], d, "accepted", len(rows), kept, len(rows) - kept)
        else:
            exp = (v["file_path"], v["size_bytes"], d, reason, None, None, None)
        assert got[v["file_path"]] == exp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_error_log(spark, scale):
    got = {tuple(r) for r in jobs.ingest_error_log(spark, data_dir(scale)).collect()}
    exp = set()
    for v in brute.latest([v for v in versions(scale) if v["file_path"].endswith(".csv")]):
        reason, detail = brute.verdict(*brute.detect(v["body"]))
        if reason != "accepted":
            exp.add((v["file_path"], reason, detail))
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicate_deliveries(spark, scale):
    got = Counter(tuple(r) for r in jobs.duplicate_deliveries(spark, data_dir(scale)).collect())
    groups = defaultdict(set)
    for v in versions(scale):
        if v["file_path"].endswith(".csv") and v["body"] != "":
            naive = v["modified_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            groups[v["body"]].add((naive, v["file_path"]))
    exp = Counter()
    for members in groups.values():
        ordered = sorted(members)
        for t, p in ordered[1:]:
            exp[(p, t, ordered[0][1])] += 1
    assert got == exp


def _type_of(values):
    vals = [x.strip(" ") for x in values]
    if all(brute.re.match(r"^[+-]?[0-9]+$", x) and -2**63 <= int(x) < 2**63 for x in vals):
        return "bigint"
    if all(brute.NUMBER.match(x) for x in vals):
        return "double"
    if all(x.lower() in ("true", "false") for x in vals):
        return "boolean"
    return "string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_type_drift(spark, scale):
    got = {r.column_name: (list(r.types), r.files) for r in jobs.file_type_drift(spark, data_dir(scale)).collect()}
    per_col = defaultdict(list)
    for v in brute.latest([v for v in versions(scale) if v["file_path"].endswith(".csv")]):
        d, h = brute.detect(v["body"])
        if brute.verdict(d, h)[0] != "accepted":
            continue
        rows = brute.parse(v["body"], d, h)
        for c in brute.STAGING:
            vals = [r[c] for r in rows if r[c] is not None and r[c] not in brute.NULL_TOKENS]
            if vals:
                per_col[c].append(_type_of(vals))
    exp = {c: (sorted(set(ts)), len(ts)) for c, ts in per_col.items() if len(set(ts)) >= 2}
    assert got == exp


def test_approx_orders_within_bound(spark):
    from orderlake.operators import checks
    staging = jobs.staging_from_feed(spark, data_dir("odd"))
    approx = {r.client_id: r.total_orders for r in checks.approx_orders_per_client(staging).collect()}
    exact = {r.client_id: int(r.total_orders) for r in jobs.model_orders_per_client(spark, data_dir("odd")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n), k


def test_cast_all_to_string(spark):
    import pyarrow.parquet as pq
    rows = pq.read_table(data_dir("odd") + "/upload_events.parquet").to_pylist()

    def text(v):
        if v is None:
            return None
        if isinstance(v, dt.datetime):
            v = v.astimezone(dt.timezone.utc)
            s = v.strftime("%Y-%m-%d %H:%M:%S")
            return s + ("." + f"{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
        return str(v)

    cols = ["event_id", "event_time", "received_at", "event_name", "bucket", "object_key", "object_size", "etag"]
    exp = Counter(tuple(text(r[c]) for c in cols) for r in rows)
    got = Counter(tuple(r) for r in jobs.cast_all_to_string(spark, data_dir("odd")).collect())
    assert got == exp


def test_scan_inferred_types(spark):
    df = jobs.csv_scan_inferred(spark, data_dir("sf0.001"))
    types = dict(df.dtypes)
    assert types["file_path"] == "string" and types["client_id"] == "string"
    assert df.count() == jobs.csv_scan_strings(spark, data_dir("sf0.001")).count()


def test_hash_grouping_is_exact_on_tables():
    for scale in ("sf0.001", "odd"):
        bodies = {v["body"] for v in versions(scale)}
        digests = {hashlib.sha256(b.encode()).hexdigest() for b in bodies}
        assert len(digests) == len(bodies)


def test_model_consistency_flags_broken_models(spark):
    from pyspark.sql import functions as F

    from orderlake.operators import checks, models
    staging = jobs.staging_from_feed(spark, data_dir("odd"))
    built = models.build_models(staging)
    ok = {r.check: (r.violations, r.ok) for r in checks.model_consistency(staging, built).collect()}
    assert ok == {c: (0, True) for c in
                  ("status_total", "clients_match", "products_match", "orders_clients", "order_counts")}
    # a made-up broken publication: one client's count is off and one status row is missing
    broken = dict(built)
    broken["orders_per_client"] = built["orders_per_client"].withColumn(
        "total_orders", F.when(F.col("client_id") == "C00000007", F.lit("0")).otherwise(F.col("total_orders")))
    broken["orders_status_summary"] = built["orders_status_summary"].where(F.col("status") != "delivered")
    bad = {r.check: r.violations for r in checks.model_consistency(staging, broken).collect()}
    assert bad["order_counts"] == 1 and bad["status_total"] == 1 and bad["clients_match"] == 0
