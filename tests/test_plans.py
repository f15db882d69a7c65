"""Physical plans: pruned scans, pushed filters, no Python on the row path."""

import pytest

from conftest import data_dir
from orderlake.operators import cleaning, lookups, models
from orderlake.plans import jobs
from orderlake.sources import csv_text, landing
from orderlake.operators import validation


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(models.MODEL_BUILDERS))
def test_models_prune_columns_and_stay_in_jvm(spark, name):
    staging = jobs.staging_from_feed(spark, data_dir("sf0.001"))
    p = plan(models.MODEL_BUILDERS[name](staging))
    assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "source_file" not in read_schema
    if name == "orders_status_summary":
        assert "client_name" not in read_schema and "product_description" not in read_schema


def test_mandatory_filter_pushed_to_scan(spark):
    p = plan(jobs.staging_from_feed(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(client_id), IsNotNull(order_id)" in p


def test_parsing_has_no_python(spark):
    files = landing.read_file_versions(spark, data_dir("sf0.001") + "/landed_files.parquet")
    p = plan(csv_text.parse_records(validation.accepted(validation.check_files(files))))
    assert "EvalPython" not in p and "MapInPandas" not in p


def test_request_answers_join_on_keys(spark):
    staging = cleaning.drop_null_required(spark.read.parquet(data_dir("sf0.001") + "/feed_rows.parquet"))
    requests = spark.read.parquet(data_dir("sf0.001") + "/lookup_requests.parquet")
    p = plan(lookups.answer_requests(requests, lookups.keyed_records(models.build_models(staging))))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_models_are_reduced_before_they_meet_requests(spark):
    staging = jobs.staging_from_feed(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many requests
    try:
        asked = lookups.requested_models(staging, jobs.lookup_requests(spark, data_dir("sf0.001")))
        for name in ("clients", "orders_per_client", "orders_status_summary"):
            p = plan(asked[name])
            assert p.index("SortMergeJoin") < p.index("HashAggregate"), name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_orders_are_shuffled_once_and_before_they_are_collapsed(spark):
    p = plan(models.model_orders(jobs.staging_from_feed(spark, data_dir("sf0.001"))))
    assert p.count("Exchange") == 1 and "HashAggregate" not in p[p.index("Exchange"):]


def test_lookups_of_an_order_filter_the_scan(spark):
    p = plan(jobs.lookup_model(spark, data_dir("sf0.001"), "orders", "SO0000000001"))
    assert "EqualTo(order_id,SO0000000001)" in p[p.index("PushedFilters"):]


def test_file_bodies_are_parsed_by_many_tasks(spark):
    files = landing.read_file_versions(spark, data_dir("sf0.001") + "/landed_files.parquet")
    p = plan(csv_text.parse_records(validation.accepted(validation.check_files(files))))
    assert "hashpartitioning(file_path" in p[p.index("Generate explode"):]


def test_sales_report_copies_no_row_for_its_levels(spark):
    assert "Expand" not in plan(jobs.sales_report(spark, data_dir("sf0.001")))
