"""Publishing the six models as all-text Parquet tables in an analytics database.

``publish_models`` replaces the tables one by one. ``publish_together`` keeps
versions and switches all six with a single change in the catalog, so readers
never see tables of different age.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.models import MODEL_COLUMNS, MODEL_KEYS, MODEL_NAMES


def model_writer(df: DataFrame, name: str) -> DataFrameWriter:
    """Writes a model as text, such that a lookup by key skips most of its files.

    Rows are sorted by key inside each file, so minima and maxima rule out row
    groups. As every file covers most of the key range, each also gets a Bloom
    filter of its keys, of a size that fits their number.
    """
    key = MODEL_KEYS[name]
    text = df.select(*[F.col(c).cast("string").alias(c) for c in MODEL_COLUMNS[name]])
    return text.sortWithinPartitions(key).write.format("parquet").options(
        **{f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"})


def publish_model(df: DataFrame, name: str, database: str, root: str) -> None:
    """Replace one model table."""
    (model_writer(df, name).mode("overwrite").option("path", f"{root.rstrip('/')}/{name}")
        .saveAsTable(f"{database}.{name}"))


def publish_models(models: dict[str, DataFrame], database: str, root: str, concurrent: bool = True) -> None:
    """Replace the six tables (a rerun repairs a failed publish).

    The six writes are independent Spark jobs; with ``concurrent`` they are
    submitted together so their scans and shuffles share the cluster instead
    of running back to back. Any failure is raised after all writes finish.
    """
    spark = next(iter(models.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not concurrent:
        for name in MODEL_NAMES:
            publish_model(models[name], name, database, root)
        return
    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:
        futures = [pool.submit(publish_model, models[name], name, database, root) for name in MODEL_NAMES]
    for f in futures:
        f.result()


def read_published(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"{database}.{name}") for name in MODEL_NAMES}


def _create_versioned(spark: SparkSession, database: str, root: str) -> None:
    """A table of all versions per model, and under the model's own name a view of the current one."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.current_version AS SELECT '' AS version")
    for name, columns in MODEL_COLUMNS.items():
        texts = ", ".join(f"`{c}` STRING" for c in columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name}_versions ({texts}, version STRING) USING parquet "
                  f"PARTITIONED BY (version) LOCATION '{root.rstrip('/')}/{name}'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {', '.join(columns)} FROM {database}.{name}_versions "
                  f"WHERE version = (SELECT version FROM {database}.current_version)")


def publish_together(models: dict[str, DataFrame], database: str, root: str) -> None:
    """Publish a new version of all six models, or of none.

    Each model is written as a new partition that no reader sees yet. Once all
    are complete, one catalog statement names the new version as the current
    one. A run that fails before it changes nothing for readers, and the next
    run needs no clean-up. Frames read earlier keep the version they started
    with. Until the first run is complete, all six are empty. Don't mix with
    ``publish_models`` in one database.
    """
    spark, version = next(iter(models.values())).sparkSession, uuid.uuid4().hex
    _create_versioned(spark, database, root)
    path_of = lambda name: f"{root.rstrip('/')}/{name}/version={version}"
    with ThreadPoolExecutor(max_workers=len(MODEL_NAMES)) as pool:  # independent jobs that share the cluster
        written = {name: pool.submit(model_writer(df, name).save, path_of(name)) for name, df in models.items()}
    for name in MODEL_NAMES:
        written[name].result()
        spark.sql(f"ALTER TABLE {database}.{name}_versions ADD PARTITION (version = '{version}') LOCATION '{path_of(name)}'")
    spark.sql(f"ALTER VIEW {database}.current_version AS SELECT '{version}' AS version")
