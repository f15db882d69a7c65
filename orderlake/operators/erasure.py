"""Erasing clients: their records in delivered files, and their rows in staging.

A record or row is a client's when its id has the same common form as one of
the given ids, so every spelling counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, SMALL_FILE_SAMPLE, FeedContract
from orderlake.operators.clients import common_id
from orderlake.sinks.partitions import partition_folders, same_partition
from orderlake.sources.csv_text import BOM, CSV_OPTIONS, RECORD_REGEX, detect_delimiter, let, spread_files, strip_bom


def is_one_of(client_id: Column, ids: tuple[str, ...]) -> Column:
    """Whether an id stands for one of the given clients; false for null."""
    return F.coalesce(F.array_contains(F.array(*[common_id(F.lit(i)) for i in ids]), common_id(client_id)), F.lit(False))


def erase_records(files: DataFrame, ids: tuple[str, ...], work: str, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """``file_path, modified_at, erased, body``: each file version without the records of some clients.

    ``erased`` counts them. A record goes with the line break that ends it; all
    other text stays exactly. The client column is the first header name that
    reads ``client_id``, whatever its case and outer blanks; a body without one,
    or without a known delimiter, stays whole. ``work`` is an empty folder for
    what is found about the headers.
    """
    place = F.array_position(F.transform("header", lambda name: F.lower(F.trim(name))), "client_id").cast("int")
    found = detect_delimiter(files, SMALL_FILE_SAMPLE, contract).withColumn("place", F.nullif(place, F.lit(0)))
    found.select("place").distinct().write.parquet(work)
    width = files.sparkSession.read.schema("place INT").parquet(work).agg(F.max("place")).first()[0] or 1
    schema = ", ".join(f"f{i} STRING" for i in range(width))

    def client(record: Column) -> Column:
        fields = F.coalesce(*[F.when(F.col("delimiter") == d, F.from_csv(record, schema, {"sep": d, **CSV_OPTIONS}))
                              for d in contract.candidate_delimiters])
        return let(fields, lambda f: F.element_at(F.array(*[f.getField(f"f{i}") for i in range(width)]), F.col("place")))

    # Records and line breaks in turn; together they are the whole text.
    pieces = F.regexp_extract_all(strip_bom(F.col("body")), F.replace(
        F.lit(rf"{RECORD_REGEX}|\r?\n"), F.lit("DELIMITER"), F.col("delimiter")), F.lit(0))
    is_break = lambda piece: piece.isin("\n", "\r\n")

    def theirs(parts: Column) -> Column:
        header = F.array_position(F.transform(parts, is_break), False)  # found once, not again for each piece
        return let(header, lambda h: F.transform(
            parts, lambda piece, i: (i >= h) & ~is_break(piece) & is_one_of(client(piece), ids)))

    def remaining(parts: Column, gone: Column) -> Column:
        ends_gone = lambda piece, i: is_break(piece) & (i > 0) & F.get(gone, F.greatest(i - 1, F.lit(0)))
        kept = F.filter(parts, lambda piece, i: ~F.get(gone, i) & ~ends_gone(piece, i))
        return F.struct(F.size(F.filter(gone, lambda g: g)).cast("bigint").alias("erased"), F.array_join(kept, "").alias("rest"))

    cut = let(pieces, lambda parts: let(theirs(parts), lambda gone: remaining(parts, gone)))
    done = spread_files(found).withColumn("cut", F.when(F.col("delimiter").isNotNull() & F.col("place").isNotNull(), cut))
    mark = F.when(F.col("body").startswith(BOM), BOM).otherwise("")
    return done.select("file_path", "modified_at", F.coalesce("cut.erased", F.lit(0).cast("bigint")).alias("erased"),
                       F.coalesce(F.concat(mark, "cut.rest"), "body").alias("body"))


def erase_rows(spark: SparkSession, table: str, ids: tuple[str, ...], work: str) -> int:
    """Remove the rows of some clients from a partitioned staging table and from its data files.

    Only partitions that hold such rows are rewritten: their other rows are
    first written to ``work``, an empty folder, and then replace the partition's
    files. Should that be interrupted, they are still there. Returns the number
    of partitions rewritten. Folders that partitions had before they were moved,
    as by merging small files, aren't known to the table and must be deleted by
    whoever owns the storage.
    """
    staging = spark.table(table)
    affected = partition_folders(staging.where(is_one_of(F.col("client_id"), ids)), table)
    if affected.isEmpty():
        return 0
    names = [c for c in affected.columns if c != "folder"]
    rows = staging.where(~is_one_of(F.col("client_id"), ids))
    rows = rows.join(F.broadcast(affected), same_partition(rows, affected, names)).select(
        *[rows[c] for c in rows.columns if c not in names], F.md5("folder").alias("place"))
    rows.hint("rebalance", "place").write.partitionBy("place").parquet(work)
    schema = rows.schema
    kept = spark.read.schema(schema).parquet(work)

    def rewrite(folder: str) -> None:
        kept.where(F.col("place") == F.md5(F.lit(folder))).drop("place").write.mode("overwrite").parquet(folder)

    folders = [row.folder for row in affected.select("folder").distinct().collect()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(rewrite, folders))
    spark.catalog.refreshTable(table)
    return len(folders)
