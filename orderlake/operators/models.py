"""The six published models, each read straight from staging.

Three are distinct projections (clients, products, orders) and three are
aggregates (distinct orders per client, sales per product, rows per status).
The aggregates see repeated staging rows. Every published column is text.

All six are built-in aggregations. All but orders have a partial (map-side)
step, so a hot client or product is collapsed inside each task before the
shuffle; the exact distinct count shuffles on (client, order) first, which
spreads a hot client over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import json_record, price_parts, total_to_text

MODEL_COLUMNS = {
    "clients": ("client_id", "client_name", "point_of_sale_channel"),
    "products": ("product_id", "product_description", "product_price", "product_ccf", "product_volume"),
    "orders": ("order_id", "client_id", "product_id", "status"),
    "orders_per_client": ("client_id", "total_orders"),
    "sales_per_product": ("product_id", "total_sales"),
    "orders_status_summary": ("status", "total"),
}

MODEL_KEYS = {
    "clients": "client_id",
    "products": "product_id",
    "orders": "order_id",
    "orders_per_client": "client_id",
    "sales_per_product": "product_id",
    "orders_status_summary": "status",
}

MODEL_NAMES = tuple(MODEL_COLUMNS)


def model_clients(staging: DataFrame) -> DataFrame:
    return staging.select(*MODEL_COLUMNS["clients"]).distinct()


def model_products(staging: DataFrame) -> DataFrame:
    return staging.select(*MODEL_COLUMNS["products"]).distinct()


def model_orders(staging: DataFrame) -> DataFrame:
    """Nearly every staging row is a row of this model. So rows are shuffled first: a map-side
    step would collapse hardly any, and spill to disk where a task reads many."""
    columns = MODEL_COLUMNS["orders"]
    return staging.select(*columns).repartition(*columns).distinct()


def model_orders_per_client(staging: DataFrame) -> DataFrame:
    return staging.groupBy("client_id").agg(
        F.count_distinct("order_id").cast("string").alias("total_orders")
    )


def sales_totals(staging: DataFrame) -> DataFrame:
    """Sum of the plain-number prices per product: ``total``, exact, and ``wide`` for
    prices with more digits than the exact type (both null when none counts)."""
    exact, wide = price_parts(F.col("product_price"))
    return staging.groupBy("product_id").agg(F.sum(exact).alias("total"), F.sum(wide).alias("wide"))


def model_sales_per_product(staging: DataFrame) -> DataFrame:
    return sales_totals(staging).select("product_id", total_to_text(F.col("total"), F.col("wide")).alias("total_sales"))


def model_orders_status_summary(staging: DataFrame) -> DataFrame:
    return staging.groupBy("status").agg(F.count(F.lit(1)).cast("string").alias("total"))


MODEL_BUILDERS = {
    "clients": model_clients,
    "products": model_products,
    "orders": model_orders,
    "orders_per_client": model_orders_per_client,
    "sales_per_product": model_sales_per_product,
    "orders_status_summary": model_orders_status_summary,
}


def build_models(staging: DataFrame) -> dict[str, DataFrame]:
    """All six models from one staging DataFrame, as lazy plans."""
    return {name: build(staging) for name, build in MODEL_BUILDERS.items()}


def model_records(models: dict[str, DataFrame], null_as_empty: bool = False) -> DataFrame:
    """One row per model row: the model name and the row as a JSON object of text."""
    out = None
    for name in MODEL_NAMES:
        part = models[name].select(
            F.lit(name).alias("model"), json_record(MODEL_COLUMNS[name], null_as_empty).alias("record")
        )
        out = part if out is None else out.unionByName(part)
    return out


def model_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``model, change, record``: the rows that only one of two publications holds, ``removed`` or
    ``added``. A changed total is one of each. Nulls are equal, and each model is shuffled once."""
    changed = {}
    for name, columns in MODEL_COLUMNS.items():
        sides = before[name].withColumn("side", F.lit("removed")).unionByName(after[name].withColumn("side", F.lit("added")))
        changed[name] = (sides.groupBy(*columns).agg(F.min("side").alias("change"), F.max("side").alias("last"))
                         .where(F.col("change") == F.col("last")))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("model"), "change", json_record(MODEL_COLUMNS[name]).alias("record"))
        for name, rows in changed.items()])
