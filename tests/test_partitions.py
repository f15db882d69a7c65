"""Withdrawing deliveries from staging, merging its small files, and its ledger of deliveries."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from helpers import assert_models, records_by_model
from orderlake.contract import ORDER_FEED
from orderlake.sinks.staging import create_staging, read_staging_table, write_staging
from orderlake.sources.landing import FILE_VERSION_DDL, read_file_versions
from orderlake.streaming import jobs
from orderlake.streaming.files import StreamTarget, stage_deliveries
from orderlake.workspace import Workspace

COLS = list(ORDER_FEED.staging_columns)
HEADER = ",".join(brute.REQUIRED)
# Made-up channels and statuses whose names need care in folders and in SQL.
CHANNELS = ["web", "web/app", None, "", "it's 50%+1", "a=b\\c", " store "]


def bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def staged(spark, root):
    """A staging table built by six appends, with repeated rows."""
    ws = Workspace(spark, "t", root=root)
    table = f"{ws.database('staging')}.orders"
    for upload in range(6):
        rows = [(f"C{i}", "Ana", f"O{i}", "P1", "d", "1.0", "1", "1", CHANNELS[i % 7], f"s{i % 2}", None)
                for i in range(upload, 40)]
        write_staging(spark.createDataFrame(rows, ORDER_FEED.staging_ddl), ws.path("staging"), "append", table)
    return ws, table


def version(path, day, body):
    return path, datetime(2026, 1, day, tzinfo=timezone.utc), len(body), body


def test_repeated_deliveries_no_longer_count(spark, root):
    folder, rows, seen = data_dir("sf0.01"), [], set()
    versions = read_file_versions(spark, f"{folder}/landed_files.parquet")
    again = versions.limit(5).select(F.concat(F.lit("again/"), "file_path").alias("file_path"),
                                     (F.col("modified_at") + F.expr("interval 90 days")).alias("modified_at"), "size_bytes", "body")
    versions.union(again).write.parquet(f"{root}/landed_files.parquet")
    for v in versions.collect():
        delimiter, header = brute.detect(v.body)
        if v.file_path.endswith(".csv") and v.body not in seen and brute.verdict(delimiter, header)[0] == "accepted":
            rows += brute.clean(brute.parse(v.body, delimiter, header), tokens=True)
            seen.add(v.body)
    assert_models(records_by_model(jobs.withdraw_repeated_deliveries(spark, root)), brute.models(rows))


def test_staged_deliveries_are_skipped_by_others_but_not_by_a_replay(spark, root):
    ws = Workspace(spark, "t", root=root)
    table = f"{ws.database('staging')}.orders"
    target = StreamTarget(ws.path("staging"), ws.path("errors"), ws.path("verdicts"), ws.path("none"), staging_table=table,
                          skip_staged=True)
    body = HEADER + "\n" + "C1,Alba,O1,P1,Water,10.50,6,500,web,new\n"
    files = spark.createDataFrame([version(f"{i}.csv", 1 + i, body) for i in range(4)], FILE_VERSION_DDL)
    create_staging(spark, target.staging_path)
    for name, upto in (("bulk", 2), ("bulk", 2), ("stream", 3), ("stream", 3), ("other", 4)):
        stage_deliveries(files.where(F.dayofmonth("modified_at") <= upto), name, target)
        assert read_staging_table(spark, table).count() == upto
