"""Row cleaning: missing mandatory values, null tokens, text casts, bad prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, FeedContract
from orderlake.functions.text import (
    any_null,
    is_plain_number,
    null_column_names,
    null_tokens_to_null,
    to_text,
)


def drop_null_required(df: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Drop rows lacking any mandatory value; only null counts as missing.

    Written as a conjunction of ``IS NOT NULL`` tests (not ``dropna``) so the
    tests reach the Parquet scan as pushed filters.
    """
    return df.where(~any_null(contract.mandatory))


def null_tokens(df: DataFrame, contract: FeedContract = ORDER_FEED,
                keep: Sequence[str] = ("source_file", "file_path")) -> DataFrame:
    """Turn exact null tokens (and empty strings) into null in every text column
    except the ``keep`` columns."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[
        null_tokens_to_null(F.col(c), contract.null_tokens).alias(c)
        if c in text_cols and c not in keep else F.col(c)
        for c in df.columns
    ])


def drop_null_tokens_required(df: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Small-file cleaning: null tokens become null, then incomplete rows are dropped."""
    return drop_null_required(null_tokens(df, contract), contract)


def quarantine_incomplete(df: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """The rows ``drop_null_required`` removes, with the sorted names of their null
    mandatory columns."""
    return df.where(any_null(contract.mandatory)).withColumn(
        "missing_columns", null_column_names(contract.mandatory)
    )


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Every column as text, keeping names, order and nulls; timestamps in UTC."""
    return df.select(*[
        to_text(F.col(f.name), f.dataType.simpleString()).alias(f.name) for f in df.schema.fields
    ])


def unparseable_prices(staging: DataFrame) -> DataFrame:
    """Price texts that are not plain numbers, per product, with their row counts."""
    bad = staging.where(~is_plain_number(F.col("product_price")))
    return bad.groupBy("product_id", "product_price").agg(F.count(F.lit(1)).alias("rows"))
