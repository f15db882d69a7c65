"""The six models, on a small made-up feed and on the test tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from helpers import assert_models, records_by_model
from orderlake.contract import ORDER_FEED
from orderlake.operators import cleaning, models

# A made-up feed: duplicates, two prices for one product, bad prices, null tokens,
# and rows missing a mandatory value.
GOLDEN = [
    ("C1", "Alba", "O1", "P1", "Water", "10.50", "6", "500", "web", "delivered"),
    ("C1", "Alba", "O1", "P1", "Water", "10.50", "6", "500", "web", "delivered"),
    ("C1", "Alba", "O1", "P2", "Juice, orange", "4.25", "12", "250", "web", "delivered"),
    ("C1", "Alba", "O2", "P1", "Water", "11.00", "6", "500", "store", "cancelled"),
    ("007", None, "O3", "P2", "Juice, orange", "4.25", "12", "250", None, "pending"),
    ("C3", "Peña", "O4", "P3", "Tea", "abc", "1", "100", "web", "pending"),
    ("C3", "Peña", "O5", "P3", "Tea", "N/A", "1", "100", "web", "pending"),
    (None, "Nobody", "O6", "P1", "Water", "10.50", "6", "500", "web", "delivered"),
    ("C4", "Dara", None, "P1", "Water", "10.50", "6", "500", "web", "delivered"),
    ("C4", "Dara", "O7", None, "Water", "10.50", "6", "500", "web", "delivered"),
    ("C4", "Dara", "O8", "P1", "Water", None, "6", "500", "web", "delivered"),
    ("C4", "Dara", "O9", "P1", "Water", "10.50", "6", "500", "web", None),
    ("C5", "Eve", "O10", "P4", "Salt", " 1e3", "1", "1", "web", "01"),
    ("C5", "Eve", "O10", "P4", "Salt", "-2.50", "1", "1", "web", "Delivered"),
]


@pytest.fixture()
def golden(spark):
    ddl = ", ".join(f"{c} STRING" for c in ORDER_FEED.required)
    return spark.createDataFrame(GOLDEN, ddl).withColumn("note", F.lit(None).cast("string"))


def test_golden_default_nulls(spark, golden):
    staging = cleaning.drop_null_required(golden)
    assert staging.count() == 9
    built = models.build_models(staging)
    got = records_by_model(models.model_records(built))
    assert got["orders_per_client"] == Counter({("C1", "2"): 1, ("007", "1"): 1, ("C3", "2"): 1, ("C5", "1"): 1})
    sales = dict(got["sales_per_product"])
    assert {k: v for (k, v) in sales} == {"P1": 32.0, "P2": 8.5, "P3": None, "P4": 997.5}
    status = {k: v for (k, v) in got["orders_status_summary"]}
    assert status == {"delivered": "3", "cancelled": "1", "pending": "3", "01": "1", "Delivered": "1"}
    assert sum(got["clients"].values()) == 5 and sum(got["products"].values()) == 7


def test_golden_null_tokens(spark, golden):
    staging = cleaning.drop_null_tokens_required(golden)
    assert staging.count() == 8
    status = {r.status: r.total for r in models.model_orders_status_summary(staging).collect()}
    assert status["pending"] == "2"


def test_json_records_keep_nulls(spark, golden):
    built = models.build_models(cleaning.drop_null_required(golden))
    recs = [r.record for r in models.model_records(built).where("model = 'clients'").collect()]
    assert '{"client_id":"007","client_name":null,"point_of_sale_channel":null}' in recs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_models_match_python(spark, scale):
    feed = spark.read.parquet(data_dir(scale) + "/feed_rows.parquet")
    staging = cleaning.drop_null_required(feed)
    rows = [r.asDict() for r in staging.collect()]
    got = records_by_model(models.model_records(models.build_models(staging)))
    assert_models(got, brute.models(rows))


def test_invariants(spark):
    feed = spark.read.parquet(data_dir("odd") + "/feed_rows.parquet")
    staging = cleaning.drop_null_required(feed)
    n = staging.count()
    totals = models.model_orders_status_summary(staging).agg(F.sum(F.col("total").cast("bigint"))).first()[0]
    assert totals == n
    quarantined = cleaning.quarantine_incomplete(feed)
    assert quarantined.count() + n == feed.count()
    assert quarantined.where(F.size("missing_columns") == 0).count() == 0
    # loading the same rows twice doubles sums and counts but not distinct models
    twice = staging.unionByName(staging)
    a = {r.status: int(r.total) for r in models.model_orders_status_summary(staging).collect()}
    b = {r.status: int(r.total) for r in models.model_orders_status_summary(twice).collect()}
    assert b == {k: 2 * v for k, v in a.items()}
    assert models.model_clients(twice).count() == models.model_clients(staging).count()
    assert (models.model_orders_per_client(twice).collect()
            and sorted(models.model_orders_per_client(twice).collect())
            == sorted(models.model_orders_per_client(staging).collect()))
