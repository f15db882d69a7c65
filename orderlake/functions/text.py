"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent. Anything else (`12,50`, `abc`, `nan`, `inf`) is not a number.
PLAIN_NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optional sign and digits only.
PLAIN_INTEGER_REGEX = r"^[+-]?[0-9]+\z"

# Exact arithmetic for prices; the few that don't fit are added as doubles.
PRICE_DECIMAL = "decimal(38,10)"


def is_plain_number(c: Column) -> Column:
    """True when the space-trimmed text is a plain decimal number; null stays null."""
    return F.trim(c).rlike(PLAIN_NUMBER_REGEX)


def price_parts(c: Column) -> tuple[Column, Column]:
    """The value of a price text as an exact decimal, or as a double when it has more
    digits than the decimal; both null when the text is not a plain number."""
    t = F.trim(c)
    exact, wide = t.try_cast(PRICE_DECIMAL), t.try_cast("double")
    fits = exact.isNotNull() & (exact.cast("double") == wide)
    number = t.rlike(PLAIN_NUMBER_REGEX)
    return F.when(number & fits, exact), F.when(number & ~fits, wide)


def total_to_text(exact: Column, wide: Column) -> Column:
    """Render a total kept in two parts the way the published models do (double text)."""
    return F.coalesce(exact.cast("double") + wide, exact.cast("double"), wide).cast("string")


def utc_text(c: Column) -> Column:
    """Timestamp as UTC text `YYYY-MM-DD HH:MM:SS[.fraction]` whatever the session time zone."""
    # Added to a timestamp without time zone, so no daylight saving rule applies.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch).cast("string")


def to_text(c: Column, data_type: str) -> Column:
    """Cast any column to text; timestamps are written in UTC."""
    if data_type in ("timestamp", "timestamp_ltz"):
        return utc_text(c)
    return c.cast("string")


def null_tokens_to_null(c: Column, tokens: Sequence[str]) -> Column:
    """Null when the value equals one of the tokens exactly (no trimming, case-sensitive)."""
    return F.when(~c.isin(list(tokens)), c)


def any_null(cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for name in cols:
        cond = cond | F.col(name).isNull()
    return cond


def null_column_names(cols: Sequence[str]) -> Column:
    """Sorted array of the names in ``cols`` whose value is null in this row."""
    names = sorted(cols)
    return F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )


def json_record(cols: Sequence[str], null_as_empty: bool = False) -> Column:
    """A JSON object of the named text columns, keys in column order.

    Nulls are kept as JSON null, or written as "" when ``null_as_empty``.
    """
    if null_as_empty:
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols]
    else:
        fields = [F.col(c).cast("string").alias(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
