"""Typed reading of CSV text: choose a type per column from its values.

One aggregation counts, per column, the non-null values and how many of them
fit each type; the narrowest type that every value fits is then applied with
``try_cast``. Only the words true and false (any case) make a boolean, so a
status such as `F` stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import PLAIN_INTEGER_REGEX, PLAIN_NUMBER_REGEX


def _fits(c: str) -> dict[str, F.Column]:
    t = F.trim(F.col(c))
    return {
        "values": F.col(c).isNotNull(),
        "bigint": t.rlike(PLAIN_INTEGER_REGEX) & t.try_cast("bigint").isNotNull(),
        "double": t.rlike(PLAIN_NUMBER_REGEX),
        "boolean": F.lower(t).isin("true", "false"),
    }


def choose_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The inferred type of each text column (one small aggregate, collected)."""
    aggs = []
    for c in columns:
        for kind, cond in _fits(c).items():
            aggs.append(F.count(F.when(cond, 1)).alias(f"{c}\u0001{kind}"))
    counts = df.agg(*aggs).collect()[0].asDict()
    types = {}
    for c in columns:
        n = counts[f"{c}\u0001values"]
        if n == 0:
            types[c] = "string"
        elif counts[f"{c}\u0001bigint"] == n:
            types[c] = "bigint"
        elif counts[f"{c}\u0001double"] == n:
            types[c] = "double"
        elif counts[f"{c}\u0001boolean"] == n:
            types[c] = "boolean"
        else:
            types[c] = "string"
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for c in df.columns:
        t = types.get(c, "string")
        if t == "boolean":
            cols.append((F.lower(F.trim(F.col(c))) == "true").alias(c))
        elif t in ("bigint", "double"):
            cols.append(F.trim(F.col(c)).try_cast(t).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def infer_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every text column except ``keep`` to its inferred type."""
    columns = [c for c in df.columns if c not in keep]
    return apply_types(df, choose_types(df, columns))
