"""File checks: delimiter detection, allowed delimiter, required header names.

A file is accepted when a delimiter is detected, it is comma, semicolon or
pipe, and the header holds every required name (compared exactly; order is
free and extra names pass). Otherwise the first failed check is its reason:
``delimiter_undetected``, ``delimiter_not_allowed``, ``missing_columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.contract import (
    LARGE_FILE_SAMPLE,
    ORDER_FEED,
    SMALL_FILE_SAMPLE,
    FeedContract,
    Sample,
)
from orderlake.sources.csv_text import detection, let

ACCEPTED = "accepted"


def delimiter_ok(delimiter: Column, contract: FeedContract = ORDER_FEED) -> Column:
    """True only for an allowed delimiter; false for others and for none."""
    return F.coalesce(delimiter.isin(list(contract.allowed_delimiters)), F.lit(False))


def missing_columns(header: Column, contract: FeedContract = ORDER_FEED) -> Column:
    """Required names absent from the header, sorted; a null header counts as empty."""
    required = F.array(*[F.lit(c) for c in sorted(contract.required)])
    return F.array_sort(F.array_except(required, F.coalesce(header, F.array().cast("array<string>"))))


def _verdict(det: Column, contract: FeedContract) -> Column:
    """Struct (delimiter, header, reason, detail) from a detection struct."""
    delimiter, header = det.getField("delimiter"), det.getField("header")
    missing = missing_columns(header, contract)
    reason = (
        F.when(delimiter.isNull(), F.lit("delimiter_undetected"))
        .when(~delimiter_ok(delimiter, contract), F.lit("delimiter_not_allowed"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
    )
    detail = (
        F.when(reason == "delimiter_not_allowed", delimiter)
        .when(reason == "missing_columns", F.array_join(missing, ","))
    )
    return F.struct(delimiter.alias("delimiter"), header.alias("header"),
                    reason.alias("reason"), detail.alias("detail"))


def _checked(files: DataFrame, det: Column, contract: FeedContract) -> DataFrame:
    checked = files.withColumn("_check", let(det, lambda d: _verdict(d, contract)))
    return checked.select(*files.columns, "_check.*")


def check_files(files: DataFrame, sample: Sample = SMALL_FILE_SAMPLE,
                contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Each file with ``delimiter``, ``header``, ``reason`` and ``detail``.

    ``reason`` is null for an accepted file.
    """
    return _checked(files, detection(F.col("body"), sample, contract), contract)


def check_files_by_size(files: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Check each file with the sample of its own path: bytes for large files,
    characters for small ones. Adds ``is_large``."""
    large = F.col("size_bytes") >= F.lit(contract.large_file_bytes)
    det = (F.when(large, detection(F.col("body"), LARGE_FILE_SAMPLE, contract))
           .otherwise(detection(F.col("body"), SMALL_FILE_SAMPLE, contract)))
    return _checked(files.withColumn("is_large", large), det, contract)


def common_names(header: Column, contract: FeedContract = ORDER_FEED) -> Column:
    """The header with the feed's own names for those that differ in case or outer blanks.

    A name that is there exactly stays the only one of its kind; else the
    leftmost match gets it.
    """
    plain = lambda name: F.lower(F.trim(name))
    known = F.array(*[F.lit(c) for c in contract.staging_columns])
    leftmost = lambda name, i: F.array_position(F.transform(header, plain), plain(name)) == i + 1
    return F.transform(header, lambda name, i: F.when(
        F.array_contains(known, plain(name)) & ~F.array_contains(header, plain(name)) & leftmost(name, i), plain(name))
        .otherwise(name))


def check_leniently(files: DataFrame, sample: Sample = SMALL_FILE_SAMPLE, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """``check_files`` for headers whose names may differ in case and outer blanks."""
    det = let(detection(F.col("body"), sample, contract), lambda d: F.struct(
        d.getField("delimiter").alias("delimiter"), common_names(d.getField("header"), contract).alias("header")))
    return _checked(files, det, contract)


def delimiter_check(detected: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    return detected.select("file_path", "delimiter",
                           delimiter_ok(F.col("delimiter"), contract).alias("delimiter_ok"))


def required_columns_check(detected: DataFrame, contract: FeedContract = ORDER_FEED) -> DataFrame:
    missing = missing_columns(F.col("header"), contract)
    return detected.select("file_path", missing.alias("missing_columns"),
                           (F.size(missing) == 0).alias("columns_ok"))


def rejected(checked: DataFrame) -> DataFrame:
    """One row per rejected file: path, the first failed check and its detail."""
    return checked.where(F.col("reason").isNotNull()).select("file_path", "reason", "detail")


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())


def verdict(reason: Column) -> Column:
    return F.coalesce(reason, F.lit(ACCEPTED))
