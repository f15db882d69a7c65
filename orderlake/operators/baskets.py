"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTNERS = 10


def bought_together(orders: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """Per product, the products that most orders hold with it.

    ``share`` is the part of the product's orders that hold the partner too.
    Orders are counted per pair before the ranking, which keeps only the first
    ``partners`` rows of each product ahead of its shuffle.
    """
    lines = orders.select("order_id", "product_id").distinct()
    others = lines.select("order_id", F.col("product_id").alias("partner_id"))
    pairs = (lines.join(others, "order_id").where("product_id <> partner_id")
             .groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders")))
    ranking = Window.partitionBy("product_id").orderBy(F.desc("orders"), "partner_id")
    first = pairs.withColumn("position", F.row_number().over(ranking)).where(F.col("position") <= partners)
    totals = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    return first.join(totals, "product_id").select(
        "product_id", "position", "partner_id", "orders", (F.col("orders") / F.col("product_orders")).alias("share"))
