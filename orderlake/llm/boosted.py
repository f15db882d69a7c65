"""Boosted trees with a calibrated threshold, trained and applied by Spark."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7
#: Rows in a leaf at least, so that no odd labelled row gets a leaf of its own.
LEAF_ROWS = 10


def train(labelled: DataFrame, features: list[str], trees: int = 8, depth: int = 3) -> GBTClassificationModel | None:
    """Trees for ``labelled`` (features and ``label`` 0 or 1); None unless both labels occur."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
    return GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, maxBins=32, seed=SEED,
                         minInstancesPerNode=LEAF_ROWS).fit(vectors.select("features", F.col("label").cast("double")))


def score(rows: DataFrame, model: GBTClassificationModel | None, features: list[str]) -> DataFrame:
    """``rows`` with ``probability`` of label 1 (null without a model)."""
    if model is None:
        return rows.withColumn("probability", F.lit(None).cast("double"))
    names = rows.columns
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    model = model.copy({model.featuresCol: "_features", model.predictionCol: "", model.rawPredictionCol: "",
                        model.probabilityCol: "_probability"})
    return model.transform(vectors).select(*names, vector_to_array("_probability")[1].alias("probability"))


def calibrated_threshold(scored: DataFrame, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the labelled rows
    are positive, over a hundred score bands; above 1 if there is none."""
    bands = {r["band"]: (r["hits"], r["rows"]) for r in scored.groupBy(
        F.floor(F.col("probability") * 100).alias("band")).agg(
        F.sum(F.col("label").cast("bigint")).alias("hits"), F.count(F.lit(1)).alias("rows")).collect()}
    best, hits, rows = 1.01, 0, 0
    for band in sorted(bands, reverse=True):
        hits, rows = hits + bands[band][0], rows + bands[band][1]
        if hits >= precision * rows:
            best = band / 100
    return best
