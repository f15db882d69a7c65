"""Folders of real files: any name, and Parquet files with conflicting types."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import brute
from orderlake.contract import ORDER_FEED
from orderlake.sources.typed_files import read_typed_files

HEADER = ",".join(brute.REQUIRED)
# Made-up file names and contents; Spark's readers skip the names with a leading mark.
NAMES = ["plain.csv", "_hidden.csv", ".dot.csv", "a b [1]%20*{x}.csv", "deep/er/_x=1.csv", "deep/ñ+?.csv", "_folder/in.csv"]


def test_conflicting_types_become_text(spark, tmp_path):
    files = {
        "a": {"client_id": pa.array(["007", " x", None]), "product_price": pa.array([12.5, 1e3, 1e-7]),
              "status": pa.array([1, -20, None], pa.int64()), "note": pa.array([True, False, None])},
        "deep/b": {"client_id": pa.array([7, 8], pa.int64()), "product_price": pa.array([-0.0, 1e22]), "status": pa.array(["01", ""])},
        "c": {"client_id": pa.array([0.1 + 0.2]), "product_price": pa.array(["1e3"]), "status": pa.array([None], pa.null())},
    }
    for name, columns in files.items():
        path = tmp_path / f"{name}.parquet"
        os.makedirs(path.parent, exist_ok=True)
        pq.write_table(pa.table(columns), path)
    rows = read_typed_files(spark, str(tmp_path))
    assert rows.columns == list(ORDER_FEED.staging_columns)
    assert Counter((r.client_id, r.product_price, r.status, r.note) for r in rows.collect()) == Counter([
        ("007", "12.5", "1", "true"), (" x", "1000", "-20", "false"), (None, "0.0000001", None, None),
        ("7", "0", "01", None), ("8", "10000000000000000000000", "", None), ("0.30000000000000004", "1e3", None, None)])
