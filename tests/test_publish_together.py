"""Switching all models at once, and lookups that skip files."""

import threading

import pytest
from pyspark.sql import functions as F

import brute
from orderlake.contract import ORDER_FEED
from orderlake.operators.lookups import answer_newest, lookup
from orderlake.operators.models import MODEL_NAMES, build_models
from orderlake.sinks import models as sink
from orderlake.sinks.models import publish_models, publish_together, read_published
from orderlake.workspace import Workspace


def staging(spark, count):
    return spark.range(count).select(*[
        F.concat(F.lit(c[:2]), F.col("id").cast("string")).alias(c) if c != "product_price" else F.lit("2.5").alias(c)
        for c in ORDER_FEED.staging_columns])


def rows_read(df):
    """Rows in the row groups that the scan of a plan with one scan didn't skip."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_skips_files_by_their_bloom_filters(spark, root):
    ws = Workspace(spark, "skipping", root=root)
    database = ws.database("analytics")
    # Ids are long and all different, so that no dictionary of them is kept, and each file spans the whole key range.
    orders = spark.range(0, 80_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("order_id"), *[F.lit("x").alias(c) for c in ("client_id", "product_id", "status")])
    few = {name: model.limit(0) for name, model in build_models(staging(spark, 1)).items()}
    publish_models(few | {"orders": orders}, database, ws.path("models"))
    key = orders.where("id = 4321").first().order_id
    orders.sortWithinPartitions("order_id").write.parquet(ws.path("plain"))
    found = lookup(read_published(spark, database)["orders"], "orders", key)
    assert [r.order_id for r in found.collect()] == [key]
    assert rows_read(lookup(spark.read.parquet(ws.path("plain")), "orders", key)) == 80_000
    assert rows_read(found) <= 20_000


def test_newest_request_of_each_path(spark, root):
    ask = lambda i, path, name, value, method="GET": (f"r{i}", f"2026-01-01 00:00:{i:02}", method, path, [(name, value)])
    requests = spark.createDataFrame([
        ask(1, "/clients", "client_id", "cl1"), ask(2, "/clients", "client_id", "cl2"), ask(3, "/clients", "client_id", "cl1", "PUT"),
        ask(4, "/orders", "order_id", "it's none"), ask(5, "/orders_status_summary", "status_id", "st0"), ask(6, "/else", "x", "y"),
    ], "request_id string, requested_at string, http_method string, path string, query_params array<struct<name:string,value:string>>")
    got = {tuple(r) for r in answer_newest(requests, build_models(staging(spark, 4))).collect()}
    assert got == {
        ("r2", "/clients", "cl2", '{"client_id":"cl2","client_name":"cl2","point_of_sale_channel":"po2"}'),
        ("r4", "/orders", "it's none", None), ("r5", "/orders_status_summary", "st0", '{"status":"st0","total":"1"}')}
    assert answer_newest(requests.limit(0), {}).isEmpty()


def test_models_are_written_side_by_side(spark, root, monkeypatch):
    ws = Workspace(spark, "t", root=root)
    rows = spark.createDataFrame([("C1", "Ana", "O1", "P1", "d", "1.0", "1", "1", "web", "new", None)], ORDER_FEED.staging_ddl)
    all_started, writer = threading.Barrier(len(MODEL_NAMES), timeout=30), sink.model_writer

    class Waiting:
        def __init__(self, df, name):
            self.writer = writer(df, name)

        def save(self, path):
            all_started.wait()
            self.writer.save(path)

    monkeypatch.setattr(sink, "model_writer", Waiting)
    publish_together(build_models(rows), ws.database("analytics"), ws.path("models"))
    assert all(df.count() == 1 for df in read_published(spark, ws.database("analytics")).values())
