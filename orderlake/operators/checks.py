"""Reports over landing files, staging and the models: audits a data team runs
to find broken deliveries, skew and inconsistent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, FeedContract
from orderlake.functions.text import PLAIN_INTEGER_REGEX, PLAIN_NUMBER_REGEX
from orderlake.operators.validation import verdict
from orderlake.sources.csv_text import parse_records


def staging_partition_counts(staging: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Rows per staging partition (status, then channel; a null channel is its own)."""
    return staging.groupBy(*contract.partition_by).agg(F.count(F.lit(1)).alias("rows"))


def conflicting_attributes(clients: DataFrame, products: DataFrame) -> DataFrame:
    """Ids that the unkeyed client and product models carry in several variants."""
    c = (clients.groupBy("client_id").agg(F.count(F.lit(1)).alias("variants"))
         .select(F.lit("client").alias("entity"), F.col("client_id").alias("id"), "variants"))
    p = (products.groupBy("product_id").agg(F.count(F.lit(1)).alias("variants"))
         .select(F.lit("product").alias("entity"), F.col("product_id").alias("id"), "variants"))
    return c.unionByName(p).where(F.col("variants") >= 2)


def _symmetric_difference_count(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Number of distinct keys present in exactly one of the two frames, as a one-row frame."""
    left = a.select(F.col(key).alias("k")).distinct().withColumn("in_a", F.lit(1))
    right = b.select(F.col(key).alias("k")).distinct().withColumn("in_b", F.lit(1))
    joined = left.join(right, "k", "full_outer")
    return joined.agg(F.count(F.when(F.col("in_a").isNull() | F.col("in_b").isNull(), 1)).alias("v"))


def model_consistency(staging: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """Five checks of the models against staging and each other, one row each."""
    totals = models["orders_status_summary"].select(
        F.col("total").cast("bigint").alias("t"), F.lit(0).cast("bigint").alias("n"))
    staged = staging.select(F.lit(0).cast("bigint").alias("t"), F.lit(1).cast("bigint").alias("n"))
    status_total = (
        totals.unionByName(staged).agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
        .select(F.lit("status_total").alias("check"),
                F.when(F.coalesce(F.col("t"), F.lit(0)) == F.coalesce(F.col("n"), F.lit(0)), 0)
                .otherwise(1).cast("bigint").alias("violations"))
    )
    clients_match = _symmetric_difference_count(models["clients"], models["orders_per_client"], "client_id") \
        .select(F.lit("clients_match").alias("check"), F.col("v").alias("violations"))
    products_match = _symmetric_difference_count(models["products"], models["sales_per_product"], "product_id") \
        .select(F.lit("products_match").alias("check"), F.col("v").alias("violations"))
    orders_clients = _symmetric_difference_count(models["orders"], models["orders_per_client"], "client_id") \
        .select(F.lit("orders_clients").alias("check"), F.col("v").alias("violations"))
    counted = models["orders"].groupBy("client_id").agg(F.count_distinct("order_id").alias("n"))
    per_client = models["orders_per_client"].select("client_id", F.col("total_orders").cast("bigint").alias("t"))
    order_counts = (
        counted.join(per_client, "client_id", "full_outer")
        .agg(F.count(F.when(~F.col("n").eqNullSafe(F.col("t")), 1)).alias("v"))
        .select(F.lit("order_counts").alias("check"), F.col("v").alias("violations"))
    )
    out = status_total.unionByName(clients_match).unionByName(products_match) \
        .unionByName(orders_clients).unionByName(order_counts)
    return out.withColumn("ok", F.col("violations") == 0)


def landing_file_report(checked: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """One line per landing CSV: delimiter, verdict, records, kept and dropped rows.

    Record counts are aggregated per file from the parsed rows (partial
    aggregation per task), then joined back to the file list.
    """
    rows = parse_records(checked.where(F.col("reason").isNull()), contract, keep=("file_path",))
    mandatory_ok = F.lit(True)
    for c in contract.mandatory:
        mandatory_ok = mandatory_ok & F.col(c).isNotNull()
    counts = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(mandatory_ok, 1)).alias("kept"),
    )
    files = checked.select("file_path", "size_bytes", "delimiter", verdict(F.col("reason")).alias("verdict"))
    joined = files.join(counts, "file_path", "left")
    ok = F.col("verdict") == "accepted"
    return joined.select(
        "file_path", "size_bytes", "delimiter", "verdict",
        F.when(ok, F.coalesce(F.col("records"), F.lit(0))).alias("records"),
        F.when(ok, F.coalesce(F.col("kept"), F.lit(0))).alias("kept"),
        F.when(ok, F.coalesce(F.col("records"), F.lit(0)) - F.coalesce(F.col("kept"), F.lit(0))).alias("dropped"),
    )


def value_type(value: F.Column) -> F.Column:
    """Per-value type class: 3 bigint, 2 double, 1 boolean, 0 text (null for null)."""
    t = F.trim(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(t.rlike(PLAIN_INTEGER_REGEX) & t.try_cast("bigint").isNotNull(), F.lit(3))
            .when(t.rlike(PLAIN_NUMBER_REGEX), F.lit(2))
            .when(F.lower(t).isin("true", "false"), F.lit(1))
            .otherwise(F.lit(0)))


def file_column_types(rows: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """``file_path, column_name, type``: the narrowest of bigint, double, boolean, string that all
    non-null trimmed values of a column in a file fit; a column with no value there has no row."""
    names = list(contract.staging_columns)
    long = rows.select("file_path", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), value_type(F.col(c)).alias("t")) for c in names
    ])).alias("v")).select("file_path", "v.column_name", "v.t").where(F.col("t").isNotNull())
    per_file = long.groupBy("file_path", "column_name").agg(
        F.min(F.when(F.col("t") >= 2, F.col("t"))).alias("num"),
        F.bool_and(F.col("t") >= 2).alias("all_num"),
        F.bool_and(F.col("t") == 1).alias("all_bool"),
    )
    return per_file.select(
        "file_path", "column_name",
        F.when(F.col("all_num") & (F.col("num") == 3), F.lit("bigint"))
        .when(F.col("all_num"), F.lit("double"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string")).alias("type"),
    )


def file_type_drift(rows: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Columns whose inferred type differs between files. ``rows``: parsed records with ``file_path``."""
    per_column = file_column_types(rows, contract).groupBy("column_name").agg(
        F.array_sort(F.collect_set("type")).alias("types"),
        F.count(F.lit(1)).alias("files"),
    )
    return per_column.where(F.size("types") >= 2)


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """File versions whose body repeats an earlier delivery byte for byte.

    Versions are grouped by a 256-bit hash of the body, so bodies never move
    through the shuffle; within a group the first version by (modified_at,
    file_path) is found with a min aggregate and every later one is reported.
    """
    versions = files.where(F.col("file_path").endswith(".csv") & (F.col("body") != "")).select(
        "file_path", "modified_at", F.sha2(F.col("body"), 256).alias("digest"),
        F.length("body").alias("n"),
    ).distinct()
    first = versions.groupBy("digest", "n").agg(F.min(F.struct("modified_at", "file_path")).alias("f"))
    joined = versions.join(first, ["digest", "n"])
    later = F.struct("modified_at", "file_path") > F.col("f")
    return joined.where(later).select("file_path", "modified_at", F.col("f.file_path").alias("first_path"))


def approx_orders_per_client(staging: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated number of distinct orders per client.

    Every client gets a sketch that starts small and grows with its orders up to
    2^``log_size`` registers. Sketches are merged per task before the shuffle,
    so a client with a third of all rows costs no more than any other.
    """
    sketch = F.hll_sketch_agg("order_id", F.lit(log_size))
    return staging.groupBy("client_id").agg(F.hll_sketch_estimate(sketch).alias("total_orders"))
