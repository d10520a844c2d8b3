"""The forest that predicts a contractor's ADU performance score, fitted with MLlib.

Features are one fixed-order array of 24 doubles, turned into an ML vector inside the JVM; training, scoring and
importances all use that one order. A fit reads its training rows from stored tables, so repeated fits do not
recompute the feature pipeline.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permit_analytics import config
from permit_analytics.config import ForestSettings


def feature_vectors(cohort: DataFrame) -> DataFrame:
    """One row per licence: the 24 model inputs as an array in the fixed order, and the label."""
    features = F.array(*[F.col(c).cast("double") for c in config.MODEL_FEATURES])
    rows = cohort.select("license_no", features.alias("features"), F.col(config.LABEL).cast("double").alias("label"))
    return rows.dropDuplicates(["license_no"])


def with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


def forest(settings: ForestSettings, seed: int) -> RandomForestRegressor:
    """Regression forest considering every feature at each split.

    MLlib bounds child size rather than the size of a node to split; a node with fewer than ``min_samples_split``
    rows cannot give two children of half that size, so ``minInstancesPerNode`` is set to half of it.
    Each row's place in every tree is kept between passes; otherwise each pass would send the grown trees to its tasks.
    """
    return RandomForestRegressor(
        featuresCol="vector", labelCol="label", predictionCol="prediction", numTrees=settings.num_trees,
        maxDepth=settings.max_depth, featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
        maxBins=settings.max_bins, minInstancesPerNode=max(1, math.ceil(settings.min_samples_split / 2)),
        cacheNodeIds=True, seed=seed)


# Training rows per partition of a forest fit.
ROWS_PER_FIT_PARTITION = 50_000


def fit_partitions(rows: int) -> int:
    """Partitions for fitting on ``rows`` training rows: a function of the row count only, never of the cluster."""
    return max(1, math.ceil(rows / ROWS_PER_FIT_PARTITION))


def fit_forest(train: DataFrame, settings: ForestSettings, seed: int,
               partitions: int | None = None) -> RandomForestRegressionModel:
    """Fit on rows with ``features`` and ``label``.

    MLlib draws each partition's bootstrap from the seed and the partition index, so the rows are hash-partitioned
    by licence into a count-derived number of partitions and sorted by licence inside each: a seed then repeats a
    fit on any cluster, and large cohorts are still spread over many tasks.
    """
    rows = with_vector(train).select("license_no", "vector", "label")
    n = partitions if partitions is not None else fit_partitions(rows.count())
    placed = rows.repartition(n, "license_no").sortWithinPartitions("license_no")
    return forest(settings, seed).fit(placed)


def predict(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with ``features`` plus the model's ``prediction``; a narrow map, no shuffle."""
    return model.transform(with_vector(rows)).drop("vector")


def feature_importance(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """The 24 named impurity importances of a fitted forest (a table of 24 rows)."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(config.MODEL_FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double")
