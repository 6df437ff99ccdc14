"""Turning a model's scores into chances that hold.

A forest trained with class weights overstates the rare class. Isotonic
regression finds the rising steps that fit best how often orders of each score
were late, so the order of the scores stays.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 2000  # of the score between 0 and 1; as many rows at most reach the fit


def fit_calibration(scored: DataFrame, label: str = "is_late", score: str = "late_probability") -> IsotonicRegressionModel:
    """Fit on orders that the scoring model has not been trained on."""
    counts = scored.groupBy(F.floor(F.col(score) * STEPS).alias("_step")).agg(
        F.avg(score).alias("score"), F.avg(label).alias("share"), F.count(F.lit(1)).cast("double").alias("orders"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="orders", predictionCol="_chance").fit(
        counts.drop("_step").coalesce(1))


def calibrated(model: IsotonicRegressionModel, scored: DataFrame, score: str = "late_probability") -> DataFrame:
    """Keep the score as ``raw_probability`` and put the chance in its place."""
    renamed = scored.withColumnRenamed(score, "raw_probability")
    chance = model.setFeaturesCol("raw_probability").transform(renamed)
    return chance.withColumn(score, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_chance"))).drop("_chance")


def reliability(chances: DataFrame, label: str = "is_late", tenths: int = 10) -> DataFrame:
    """Mean chance before and after correction beside the late share, for
    tenths of the orders by raw score (sketched limits, so about equal)."""
    limits = chances.agg(F.percentile_approx("raw_probability", [i / tenths for i in range(1, tenths)], 10_000)).first()[0]
    tenth = F.lit(1)
    for limit in sorted(set(limits or [])):
        tenth = tenth + (F.col("raw_probability") > limit).cast("int")
    return chances.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("order_count"), F.avg("raw_probability").alias("avg_raw_probability"),
        F.avg("late_probability").alias("avg_late_probability"), F.avg(label).alias("late_share")).orderBy("tenth")
