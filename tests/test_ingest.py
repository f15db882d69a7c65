"""Ingest policies and the end-to-end refresh against a plain-Python run."""

from collections import Counter

import pytest

import brute
from conftest import data_dir
from helpers import assert_models, records_by_model
from orderlake.sinks.staging import read_staging
from orderlake.sources import landing


def versions(spark, scale):
    files = landing.read_file_versions(spark, data_dir(scale) + "/landed_files.parquet")
    return files, [r.asDict() for r in files.collect()]


def staged(spark, t):
    return Counter(tuple(r) for r in read_staging(spark, t.staging_path).collect())


def test_pipeline_end_to_end_append_matches_python(spark):
    from orderlake.plans import jobs
    got = records_by_model(jobs.pipeline_end_to_end(spark, data_dir("sf0.001")))
    exp_rows, _ = brute.ingest(versions(spark, "sf0.001")[1], "append")
    assert_models(got, brute.models(exp_rows))


def test_ingest_run_summary(spark):
    from orderlake.plans import jobs
    row = jobs.ingest_run_summary(spark, data_dir("odd")).first()
    files, vs = versions(spark, "odd")
    exp_rows, exp_errors = brute.ingest(vs, "by_size")
    assert row.rows_staged == len(exp_rows)
    assert row.files - row.accepted == len(exp_errors)
    assert row.missing_columns == sum(1 for e in exp_errors if e[1] == "missing_columns")


def test_folder_ingest_takes_file_names_literally(spark, tmp_path):
    # Made-up deliveries whose names hold blanks, patterns and escapes.
    from orderlake.plans.jobs import ingest_folder

    header = "client_id,client_name,order_id,product_id,product_description,product_price,product_ccf,product_volume,point_of_sale_channel,status"
    names = ["a b.csv", "a [1].csv", "a%20b.csv", "a*.csv", "a{x,y}?.csv", "ñ+#.csv", "plain.csv"]
    for i, name in enumerate(names):
        (tmp_path / name).write_text(f"{header}\nC{i},n,o,p,d,1,c,v,web,sent\n")
    rows = ingest_folder(spark, str(tmp_path)).collect()
    assert sorted(r.client_id for r in rows) == [f"C{i}" for i in range(len(names))]
