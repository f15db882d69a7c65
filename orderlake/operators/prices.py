"""What products cost: prices over time, prices far off, and sales by month and channel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import price_parts
from orderlake.operators.clients import LOWER, UPPER

#: Delivery files lie in folders named by their day.
DAY_REGEX = r"^landing/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
MONTH_REGEX = r"^landing/([0-9]{4})/([0-9]{2})/"


def priced(rows: DataFrame) -> DataFrame:
    """Rows whose price is a number above zero, with its ``value``; equal values are equal whatever their text."""
    exact, wide = price_parts(F.col("product_price"))
    return rows.withColumn("value", F.coalesce(exact.cast("double"), wide)).where("value > 0")


def price_history(feed: DataFrame) -> DataFrame:
    """``product_id, valid_from, valid_to, price``: the periods of each product's price.

    The price of a day is the one most rows carry, the lower of equals. A period
    lasts until the day before the next one; the last has no end.
    """
    day = F.concat_ws("-", *[F.regexp_extract("source_file", DAY_REGEX, i) for i in (1, 2, 3)]).try_cast("date")
    counts = (priced(feed).withColumn("day", day).where("day is not null")
              .groupBy("product_id", "day", "value").agg(F.count(F.lit(1)).alias("n")))
    daily = counts.groupBy("product_id", "day").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("price"))
    product = Window.partitionBy("product_id").orderBy("day")
    changes = daily.withColumn("was", F.lag("price").over(product)).where("was is null or was <> price")
    return changes.select("product_id", F.col("day").alias("valid_from"),
                          F.date_sub(F.lead("day").over(product), 1).alias("valid_to"), "price")


def _ten_times(more: Column, less: Column) -> Column:
    """``more > 10 * less`` in decimal arithmetic, so that exactly ten times is not more."""
    small = "decimal(35,10)"
    return F.coalesce(more.try_cast(small) > less.try_cast(small) * F.lit(10).cast("decimal(2,0)"), more > 10 * less)


def price_outliers(staging: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``product_id, product_price, rows, typical_price``: price texts over ten times the product's
    median, or under a tenth of it.

    Medians come from sketches that tasks merge before the shuffle; their rank is
    off by one part in ``accuracy`` at most.
    """
    numbers = priced(staging)
    typical = numbers.groupBy("product_id").agg(F.percentile_approx("value", 0.5, accuracy).alias("typical_price"))
    texts = numbers.groupBy("product_id", "product_price", "value").agg(F.count(F.lit(1)).alias("rows"))
    value, usual = F.col("value"), F.col("typical_price")
    return (texts.join(typical, "product_id").where(_ten_times(value, usual) | _ten_times(usual, value))
            .select("product_id", "product_price", "rows", "typical_price"))


def _at_levels(rows: DataFrame) -> DataFrame:
    """Each row once per ``level`` of the sales report, with null for what the level doesn't use."""
    month, channel, unused = F.col("month"), F.col("channel"), F.lit(None).cast("string")
    levels = {"month_channel": (month, channel), "month": (month, unused), "channel": (unused, channel), "all": (unused, unused)}
    others = [c for c in rows.columns if c not in ("month", "channel")]
    return rows.select(*others, F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), m.alias("month"), c.alias("channel")) for level, (m, c) in levels.items()])))


def _distinct_per_level(rows: DataFrame, column: str) -> DataFrame:
    """The number of distinct values of an id per level, month and channel.

    Repeated values go before rows are copied for the levels. All copies of a
    value then lie in one task, so that only counts are shuffled once more. The
    number of tasks is given, since Spark would else merge them by their size before
    rows are copied, and need much memory for each.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = rows.select(column, "month", "channel").distinct().repartition(tasks, column)
    return _at_levels(once).distinct().groupBy("level", "month", "channel").agg(F.count(column).alias("n"))


def sales_report(feed: DataFrame) -> DataFrame:
    """``level, month, channel, orders, clients, sales`` per month and channel, with subtotals and a grand total."""
    month = F.when(F.col("source_file").rlike(MONTH_REGEX), F.concat_ws(
        "-", F.substring("source_file", 9, 4), F.substring("source_file", 14, 2)))
    channel = F.nullif(F.translate(F.trim("point_of_sale_channel"), UPPER, LOWER), F.lit(""))
    exact, wide = price_parts(F.col("product_price"))
    rows = feed.select(month.alias("month"), channel.alias("channel"), "order_id", "client_id")
    sums = [F.sum("exact").alias("exact"), F.sum("wide").alias("wide")]
    by_file = (feed.select("source_file", "point_of_sale_channel", exact.alias("exact"), wide.alias("wide"))
               .groupBy("source_file", "point_of_sale_channel").agg(*sums))
    sales = _at_levels(by_file.select(month.alias("month"), channel.alias("channel"), "exact", "wide"))
    parts = [sales.groupBy("level", "month", "channel").agg(*sums), _distinct_per_level(rows, "order_id").withColumnRenamed("n", "orders"),
             _distinct_per_level(rows, "client_id").withColumnRenamed("n", "clients")]
    totals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("level", "month", "channel").agg(
        *[F.max(c).alias(c) for c in ("orders", "clients", "exact", "wide")])
    return totals.select("level", "month", "channel", "orders", "clients", F.coalesce(
        F.col("exact").cast("double") + F.col("wide"), F.col("exact").cast("double"), "wide").alias("sales"))
