"""Values that are easy to lose: odd prices, quotes, times and empty partition text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from orderlake.contract import LOOKUP_ROUTES, ORDER_FEED
from orderlake.functions.text import utc_text
from orderlake.operators import models
from orderlake.plans import jobs
from orderlake.sinks.staging import read_staging, write_staging
from orderlake.sources import csv_text, landing


@pytest.mark.parametrize("prices, total", [
    (["1e30", "1"], 1e30), (["1e-11"], 1e-11), (["0.1", "0.2"], 0.3), (["12.50\n"], None), ([" 12.50 ", "abc"], 12.5)])
def test_sales_count_every_plain_number(spark, prices, total):
    staging = spark.createDataFrame([("p", p) for p in prices], "product_id string, product_price string")
    got = models.model_sales_per_product(staging).first().total_sales
    assert got is None if total is None else float(got) == pytest.approx(total, rel=1e-12)


def test_text_after_a_closing_quote_is_kept(spark):
    header = list(ORDER_FEED.required)
    body = ",".join(header) + '\n"Alba"Smith,"a ""b""","x,y",4,"l1\r\nl2",6,"", 8 ,9\n'
    files = spark.createDataFrame([("f", body, ",", header)], "file_path string, body string, delimiter string, header array<string>")
    row = csv_text.parse_records(files).first()
    assert [row[c] for c in header] == ['"Alba"Smith', 'a "b"', "x,y", "4", "l1\r\nl2", "6", None, " 8 ", "9", None]


def test_times_are_utc_in_sessions_with_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.sql("select timestamp_micros(1772937000500000) t").select(utc_text(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2026-03-08 02:30:00.5"


def test_empty_partition_text_reads_back(spark, root):
    rows = [("a", "", "01"), ("b", None, ""), ("c", "web/app", " ")]
    write_staging(spark.createDataFrame(rows, "client_id string, point_of_sale_channel string, status string"), root + "/s", "overwrite")
    got = read_staging(spark, root + "/s").select("client_id", "point_of_sale_channel", "status").collect()
    assert sorted(tuple(r) for r in got) == rows


def test_file_bodies_are_not_shuffled_for_version_selection(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        current = landing.latest_versions(jobs.file_versions(spark, data_dir("sf0.01")))
        plan = current._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_checks(spark, scale):
    versions = [r.asDict() for r in jobs.file_versions(spark, data_dir(scale)).collect()]
    found = {v["file_path"]: brute.detect(v["body"]) for v in brute.latest([v for v in versions if v["file_path"].endswith(".csv")])}
    delimiters = {r.file_path: r for r in jobs.csv_delimiter_check(spark, data_dir(scale)).collect()}
    assert {p: r.delimiter for p, r in delimiters.items()} == {p: d for p, (d, _) in found.items()}
    columns = {r.file_path: r for r in jobs.required_columns_check(spark, data_dir(scale)).collect()}
    assert set(columns) == set(found)
    for path, (delimiter, header) in found.items():
        assert delimiters[path].delimiter_ok == (delimiter in (",", ";", "|"))
        if header is not None:
            assert sorted(set(ORDER_FEED.required) - set(header)) == sorted(columns[path].missing_columns)


def staged(scale):
    import pyarrow.parquet as pq
    rows = pq.read_table(data_dir(scale) + "/feed_rows.parquet").to_pylist()
    return [r for r in rows if all(r[c] is not None for c in brute.MANDATORY)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unparseable_prices(spark, scale):
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    expected = Counter((r["product_id"], r["product_price"]) for r in staged(scale)
                       if not number.fullmatch(r["product_price"].strip(" ")))
    got = {(r.product_id, r.product_price): r["rows"] for r in jobs.unparseable_prices(spark, data_dir(scale)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_staging_partition_counts(spark, scale):
    expected = Counter((r["status"], r["point_of_sale_channel"]) for r in staged(scale))
    got = {(r.status, r.point_of_sale_channel): r["rows"] for r in jobs.staging_partition_counts(spark, data_dir(scale)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_conflicting_attributes(spark, scale):
    variants = {(kind, r[columns[0]], tuple(r[c] for c in columns)) for r in staged(scale) for kind, columns in (
        ("client", models.MODEL_COLUMNS["clients"]), ("product", models.MODEL_COLUMNS["products"]))}
    expected = {k: n for k, n in Counter((kind, key) for kind, key, _ in variants).items() if n > 1}
    got = {(r.entity, r.id): r.variants for r in jobs.conflicting_attributes_report(spark, data_dir(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lookup_request_errors(spark, scale):
    expected = set()
    for r in jobs.lookup_requests(spark, data_dir(scale)).collect():
        route = LOOKUP_ROUTES.get(r.path)
        reason = ("bad_method" if r.http_method != "GET" else "unknown_path" if route is None else
                  "missing_parameter" if route[1] not in [p.name for p in r.query_params or []] else None)
        if reason:
            expected.add((r.request_id, r.path, reason))
    assert {tuple(r) for r in jobs.lookup_request_errors(spark, data_dir(scale)).collect()} == expected


def test_quarantined_rows_name_their_missing_columns(spark):
    import pyarrow.parquet as pq
    rows = pq.read_table(data_dir("odd") + "/feed_rows.parquet").to_pylist()
    expected = Counter()
    for r in rows:
        missing = sorted(c for c in brute.MANDATORY if r[c] is None)
        if missing:
            expected[r["source_file"], r["order_id"], tuple(missing)] += 1
    got = jobs.quarantine_incomplete_rows(spark, data_dir("odd"))
    assert Counter((r.source_file, r.order_id, tuple(r.missing_columns)) for r in got.collect()) == expected
