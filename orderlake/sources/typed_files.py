"""Reading a folder of Parquet files whose column types differ from file to file.

Such folders come from writers that infer types per file: one column is a whole
number in one file and text in another, so no single schema reads them all.
Executors read each file's footer, files with equal types are read together,
and every column is turned into text.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.contract import ORDER_FEED, FeedContract
from orderlake.sources.csv_files import encoded_uri, literal_path

#: Spark's types by the names Arrow gives the types of a file.
TYPES = {"string": "string", "large_string": "string", "int64": "bigint", "double": "double", "bool": "boolean",
         "int32": "int", "float": "float"}


@F.pandas_udf(StringType())
def plain_digits(numbers: pd.Series) -> pd.Series:
    """The fewest digits that give back the same number, without exponent; zero is ``0``."""
    return numbers.map(lambda x: np.format_float_positional(x + 0.0, unique=True, trim="-"), na_action="ignore")


def column_text(name: str, kind: str) -> Column:
    number = F.col(name)
    return (plain_digits(number) if kind in ("double", "float") else number.cast("string")).alias(name)


def _layouts(batches):
    """Each file's column names and types, from its footer, but for columns without any value."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for pdf in batches:
        layouts = []
        for path in pdf["path"]:
            store, name = pafs.FileSystem.from_uri(encoded_uri(path))
            with store.open_input_file(name) as source:
                layouts.append([f"{field.name}:{TYPES[str(field.type)]}" for field in pq.read_schema(source)
                                if str(field.type) != "null"])
        yield pdf.assign(layout=layouts)


def read_typed_files(spark: SparkSession, root: str, contract: FeedContract = ORDER_FEED) -> DataFrame:
    """All rows below ``root`` with the staging columns as text; a column that a file lacks is null."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select("path"))
    alike: dict[tuple, list[str]] = {}
    for row in files.mapInPandas(_layouts, "path STRING, layout ARRAY<STRING>").toLocalIterator():
        alike.setdefault(tuple(row.layout), []).append(literal_path(row.path))
    frames = [spark.createDataFrame([], contract.staging_ddl)]
    for layout, paths in alike.items():
        kinds = dict(column.rsplit(":", 1) for column in layout)
        schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
        frames.append(spark.read.schema(schema).parquet(*paths).select(*[
            column_text(c, kinds[c]) if c in kinds else F.lit(None).cast("string").alias(c) for c in contract.staging_columns]))
    return reduce(DataFrame.unionByName, frames)
