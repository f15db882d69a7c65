"""Keyed lookups on the published models and the JSON records the API returns.

A lookup returns every model row whose key equals the value exactly (no
trimming, case-sensitive); the value is bound as a literal, never pasted into
SQL text. Requests are validated first: GET only, one of six exact paths, and
the path's parameter present (its last value counts when repeated).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.contract import LOOKUP_ROUTES
from orderlake.functions.text import json_record
from orderlake.operators.models import MODEL_COLUMNS, MODEL_KEYS, build_models


def lookup(model: DataFrame, name: str, value: str | None) -> DataFrame:
    """Rows of model ``name`` whose key equals ``value``; no match is an empty result."""
    if name not in MODEL_KEYS:
        raise ValueError(f"unknown model: {name!r}")
    if value is None:
        raise ValueError(f"missing lookup key {MODEL_KEYS[name]!r} for model {name!r}")
    return model.where(F.col(MODEL_KEYS[name]) == F.lit(str(value))).select(*MODEL_COLUMNS[name])


def result_json_records(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Each row as a JSON object keyed by column name, a null value written as "".

    With ``max_rows``, only the rows with the smallest values (nulls first) are kept.
    """
    cols = df.columns
    if max_rows is not None:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(max_rows)
    return df.select(json_record(cols, null_as_empty=True).alias("record"))


def _parameter_of_path() -> Column:
    """Map from each lookup path to the name of its request parameter."""
    return F.create_map(*[x for path, (_model, param, _key) in LOOKUP_ROUTES.items()
                          for x in (F.lit(path), F.lit(param))])


def request_checks(requests: DataFrame) -> DataFrame:
    """Requests with ``reason`` (null when valid) and ``value``, the parameter's last value."""
    param = F.try_element_at(_parameter_of_path(), F.col("path"))
    named = F.filter(F.col("query_params"), lambda p: p.getField("name") == param)
    reason = (
        F.when(F.col("http_method") != F.lit("GET"), F.lit("bad_method"))
        .when(param.isNull(), F.lit("unknown_path"))
        .when(F.col("query_params").isNull() | (F.size(named) == 0), F.lit("missing_parameter"))
    )
    value = F.when(F.size(named) > 0, F.element_at(named, -1).getField("value"))
    return requests.select("*", reason.alias("reason"), value.alias("value"))


def lookup_request_errors(requests: DataFrame) -> DataFrame:
    """Requests the API refuses, with the first failed check."""
    return request_checks(requests).where(F.col("reason").isNotNull()).select(
        "request_id", "path", "reason")


#: Join tasks that share the requests for one key.
SALTS = 8


def keyed_records(models: dict[str, DataFrame]) -> DataFrame:
    """Model rows as (route, key, values) for answering requests; nulls become ""."""
    out = None
    for path, (name, _param, key) in LOOKUP_ROUTES.items():
        part = models[name].select(
            F.lit(path).alias("route"), F.col(key).alias("key"),
            F.array(*[F.coalesce(c, F.lit("")) for c in MODEL_COLUMNS[name]]).alias("values"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def requested_rows(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Per model: the rows of its table whose key some valid request asks for."""
    asked = request_checks(requests).where(F.col("reason").isNull()).select("path", "value").distinct()
    return {name: tables[name].join(asked.where(F.col("path") == path).select(F.col("value").alias(key)), key, "left_semi")
            for path, (name, _param, key) in LOOKUP_ROUTES.items()}


def requested_models(staging: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """The model rows whose key some valid request asks for.

    Models are reduced first: half of all staging rows can share one status, and
    joined before that they would meet in a single task. Where the keys asked for are
    few, Spark itself moves the join in front of the aggregation.
    """
    return requested_rows(build_models(staging), requests)


def answer_from_published(requests: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Answers from the published tables, of which only the requested rows are read on."""
    return answer_requests(requests, keyed_records(requested_rows(published, requests)))


def answer_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """One row per request and matching record; 400 for refused requests, and one
    row with a null record when nothing matches.

    ``records`` (see :func:`keyed_records`) are copied once per salt, so that the
    requests for one key are met by several tasks. JSON is written for the
    matches only.
    """
    checked = request_checks(requests)
    refused = checked.where(F.col("reason").isNotNull()).select(
        "request_id", F.lit(400).alias("status_code"), F.lit(None).cast("string").alias("record"))
    valid = checked.where(F.col("reason").isNull()).select(
        "request_id", "path", "value", F.pmod(F.hash("request_id"), F.lit(SALTS)).alias("_salt"))
    spread = records.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    matched = valid.join(spread, (valid["path"] == spread["route"]) & (valid["value"] == spread["key"])
                         & (valid["_salt"] == spread["_salt"]), "left")
    names = F.create_map(*[x for path, (name, _param, _key) in LOOKUP_ROUTES.items()
                           for x in (F.lit(path), F.array(*[F.lit(c) for c in MODEL_COLUMNS[name]]))])
    record = F.when(F.col("values").isNotNull(),
                    F.to_json(F.map_from_arrays(F.try_element_at(names, F.col("path")), F.col("values"))))
    answered = matched.select("request_id", F.lit(200).alias("status_code"), record.alias("record"))
    return answered.unionByName(refused)


def answer_newest(requests: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """``request_id, path, value, record``: the newest valid request of each path, answered by itself.

    Each key reaches the Parquet reader as a constant, so that it skips the files
    and row groups whose statistics or Bloom filter rule the key out. This suits
    single requests; ``answer_from_published`` answers many in one pass. Nothing
    found is a null record. At most one request per path is gathered.
    """
    newest = (request_checks(requests).where(F.col("reason").isNull()).groupBy("path")
              .agg(F.max(F.struct("requested_at", "request_id", "value")).alias("last")).orderBy("path").collect())
    answers = requests.sparkSession.createDataFrame([], "request_id STRING, path STRING, value STRING, record STRING")
    for path, (_, request_id, value) in newest:
        name = LOOKUP_ROUTES[path][0]
        asked = requests.sparkSession.createDataFrame([(request_id, path, value)], "request_id STRING, path STRING, value STRING")
        found = result_json_records(lookup(published[name], name, value))
        answers = answers.union(asked.join(found, how="left"))
    return answers
