"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import write_and_read


def smallest_reachable(links: DataFrame, work: str) -> DataFrame:
    """``(node, root)`` for each node of the links ``(a, b)``: the smallest node reachable.

    Each round gives a node the smallest root among its own and its
    neighbours', then follows that root to the root's own root, which halves
    long chains. Rounds are written to ``work`` (shared storage) and end when
    no root changes. Minima are combined before the shuffle, so a node with
    very many links is no burden for one task.
    """
    both = write_and_read(links.select("a", "b").union(links.select("b", "a")), f"{work}/links")
    roots = write_and_read(both.groupBy(F.col("a").alias("node"))
                           .agg(F.min("b").alias("near"))
                           .select("node", F.least("node", "near").alias("root")), f"{work}/roots-0")
    step = 0
    while True:
        step += 1
        near = (both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        lowered = roots.join(near, "node").select("node", F.col("root").alias("was"),
                                                  F.least("root", "near").alias("up"))
        jump = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        new = write_and_read(lowered.join(jump, "up").select("node", "was", F.least("up", "top").alias("root")),
                             f"{work}/roots-{step}")
        roots = new.select("node", "root")
        if new.where("root <> was").isEmpty():
            return roots
