"""Where a job keeps what it writes: a fresh folder under the cluster's shared
checkpoint folder, and catalog databases named after it.

The shared folder is ``spark.checkpoint.dir`` as the session reports it (or
the context's checkpoint folder). Only a local session may do without it and
falls back to the warehouse folder; on a cluster that folder can be local to
one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class Workspace:
    """A folder and a name prefix that belong to one run of one job."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.run_id = uuid.uuid4().hex[:12]
        self.name = f"{job}_{self.run_id}"
        self.root = f"{(root or shared_root(spark)).rstrip('/')}/orderlake/{self.name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def database(self, kind: str) -> str:
        """Create (if absent) and return a catalog database for this run."""
        db = f"{kind}_{self.name}".lower()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.path('catalog', db)}'"
        )
        return db
