"""Staging writes and reads: overwrite, append, new columns, batches, partition text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED
from orderlake.sinks.models import publish_models, read_published
from orderlake.operators import models
from orderlake.sinks.staging import (
    read_staging,
    read_staging_merged,
    write_staging,
    write_staging_batches,
)
from orderlake.workspace import Workspace

COLS = list(ORDER_FEED.staging_columns)


@pytest.fixture()
def rows(spark):
    # Made-up staging rows with partition values that must survive as text.
    data = [
        ("C1", "Ana", "O1", "P1", "d", "1.0", "1", "1", "web", "01", None),
        ("C1", "Ana", "O1", "P1", "d", "1.0", "1", "1", "web", "01", None),
        ("C2", "Bo", "O2", "P2", "d", "2.0", "1", "1", "web/app", "delivered", None),
        ("C3", "Cy", "O3", "P3", "d", "3.0", "1", "1", None, " Delivered ", "n1"),
        ("C4", "Di", "O4", "P4", "d", "4.0", "1", "1", "store", "shipped", "n2"),
    ]
    return spark.createDataFrame(data, ORDER_FEED.staging_ddl)


def bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_round_trip_keeps_text(spark, root, rows):
    path = Workspace(spark, "t", root=root).path("staging")
    write_staging(rows, path, "overwrite")
    assert bag(read_staging(spark, path)) == bag(rows)


def test_overwrite_removes_old_partitions(spark, root, rows):
    ws = Workspace(spark, "t", root=root)
    table, path = f"{ws.database('staging')}.orders", ws.path("staging")
    write_staging(rows, path, "overwrite", table)
    write_staging(rows.where(F.col("status") == "shipped"), path, "overwrite", table)
    spark.catalog.refreshTable(table)
    assert bag(spark.table(table)) == bag(rows.where(F.col("status") == "shipped"))


def test_append_keeps_duplicates_and_adds_columns(spark, root, rows):
    ws = Workspace(spark, "t", root=root)
    table, path = f"{ws.database('staging')}.orders", ws.path("staging")
    without_note = [c for c in COLS if c != "note"]
    write_staging(rows.where(F.col("note").isNull()), path, "overwrite", table, columns=without_note)
    assert "note" not in spark.table(table).columns
    write_staging(rows, path, "append", table)
    spark.catalog.refreshTable(table)
    got = bag(spark.table(table))
    exp = bag(rows.where(F.col("note").isNull()).withColumn("note", F.lit(None).cast("string"))) + bag(rows)
    assert got == exp
    assert bag(read_staging_merged(spark, path)) == exp


def test_replayed_batches_add_nothing(spark, root, rows):
    path = Workspace(spark, "t", root=root).path("staging")
    batched = rows.withColumn("b", F.when(F.col("client_id") < "C3", "x").otherwise("y"))
    write_staging_batches(batched, path, "b")
    write_staging_batches(batched.where(F.col("b") == "y"), path, "b")
    write_staging_batches(batched, path, "b")
    assert bag(read_staging(spark, path, extra=("ingest_batch",))) == bag(rows)


def test_publish_replaces_tables(spark, root, rows):
    ws = Workspace(spark, "t", root=root)
    db = ws.database("analytics")
    publish_models(models.build_models(rows), db, ws.path("models"))
    publish_models(models.build_models(rows.where(F.col("status") == "shipped")), db, ws.path("models"))
    published = read_published(spark, db)
    assert [tuple(r) for r in published["clients"].collect()] == [("C4", "Di", "store")]
    assert all(f.dataType.simpleString() == "string" for df in published.values() for f in df.schema.fields)
