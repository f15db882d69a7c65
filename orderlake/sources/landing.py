"""The landing folder as a DataFrame of file versions.

The pipeline works on one row per delivered file version with the columns
``file_path, modified_at, size_bytes, body`` (the body as text). That is the
shape of Spark's ``binaryFile`` source with the content decoded, so a real
folder (:func:`read_landing_folder`) and a recorded table of deliveries
(:func:`read_file_versions`) feed the same operators, in batch and as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.workspace import Workspace

FILE_VERSION_DDL = "file_path STRING, modified_at TIMESTAMP, size_bytes BIGINT, body STRING"
FILE_VERSION_COLUMNS = ("file_path", "modified_at", "size_bytes", "body")


def read_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of delivered file versions (path relative to the landing root)."""
    return spark.read.parquet(path).select(*FILE_VERSION_COLUMNS)


def stream_file_versions(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream: each new Parquet file in ``folder`` is new deliveries."""
    reader = spark.readStream.schema(FILE_VERSION_DDL).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_landing_folder(spark: SparkSession, root: str, suffix_glob: str | None = None) -> DataFrame:
    """Read a landing folder of real files into file versions.

    Spark's file listing skips names starting with ``_`` or ``.``; a feed that
    uses such names must be listed by the storage layer instead.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffix_glob:
        reader = reader.option("pathGlobFilter", suffix_glob)
    raw = reader.load(root)
    return raw.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def stream_landing_folder(spark: SparkSession, root: str, suffix_glob: str = "*.csv",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder watched as a stream of file versions (new files are new
    deliveries). Spark's file stream tracks files by path: a file rewritten
    under the same name is not delivered again, and names starting with `_`
    or `.` are skipped."""
    reader = (spark.readStream.format("binaryFile")
              .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", suffix_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(root)
    return raw.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("content").cast("string").alias("body"),
    )


def relative_path(uri: Column, root: str) -> Column:
    """The part of a file URI below ``root`` (Spark lists files as full URIs)."""
    root_tail = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.regexp_replace(uri, r"^.*?\Q" + root_tail + r"\E", "")


def stale_versions(files: DataFrame) -> DataFrame:
    """(path, time) of every version that a later version of the same path replaced.

    Works on metadata columns only; only rewritten paths contribute rows.
    """
    meta = files.select("file_path", "modified_at")
    rewritten = (meta.groupBy("file_path")
                 .agg(F.max("modified_at").alias("newest"), F.count(F.lit(1)).alias("versions"))
                 .where(F.col("versions") > 1))
    joined = meta.join(rewritten, "file_path")
    return joined.where(~F.col("modified_at").eqNullSafe(F.col("newest"))).select(
        "file_path", F.col("modified_at").alias("replaced_at"))


def latest_versions(files: DataFrame) -> DataFrame:
    """The file each path holds now: its version with the greatest modification time.

    Replaced versions are found from metadata alone and removed with an
    anti-join. Their list holds only rewritten paths; it is written down first,
    so that the planner knows how short it is and broadcasts it instead of
    shuffling file bodies. A (path, time) pair identifies one version.
    """
    path = Workspace(files.sparkSession, "replaced_versions").path()
    found = stale_versions(files)
    found.write.parquet(path)
    stale = files.sparkSession.read.schema(found.schema).parquet(path)
    cond = (files["file_path"] == stale["file_path"]) & files["modified_at"].eqNullSafe(stale["replaced_at"])
    return files.join(stale, cond, "left_anti")


def csv_files(files: DataFrame) -> DataFrame:
    """Versions whose name ends in `.csv`, compared case-sensitively, at any depth."""
    return files.where(F.col("file_path").endswith(".csv"))


def csv_file_manifest(files: DataFrame) -> DataFrame:
    """Landing CSV files now present: path, size and modification time, no content."""
    current = latest_versions(csv_files(files.select("file_path", "modified_at", "size_bytes")))
    return current.select(
        F.col("file_path").alias("path"),
        F.col("size_bytes").alias("length"),
        F.col("modified_at").alias("modification_time"),
    )


def deliveries_manifest(files: DataFrame) -> DataFrame:
    """Every `.csv` file version as its own delivery (a rewritten path counts again)."""
    return csv_files(files).select(
        F.col("file_path").alias("path"),
        F.col("size_bytes").alias("length"),
        F.col("modified_at").alias("modification_time"),
    )
