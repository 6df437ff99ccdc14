"""How much a fitted model relies on each feature."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import FEATURE_NAMES
from .model import predict_late
from .ranking import auc_by_group, numbered


def with_scrambled_features(rows: DataFrame, features: list[str], seed: int = 42, key: str = "order_id") -> DataFrame:
    """Every row once as it is (``feature`` is NULL) and once for each feature,
    with that feature's value taken from another row.

    Rows are numbered in one random order and the values of each feature in an
    order of its own; value n goes to row n, so each is used once. All features
    travel in the same shuffle, as narrow rows.
    """
    places = numbered(rows.withColumn("_by", F.xxhash64(F.lit(seed), key)), "_by", "_place").drop("_by")
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_value")) for f in features])
    values = rows.select(F.col(key).alias("_from"), F.inline(cells)).withColumn("_by", F.xxhash64(F.lit(seed), "feature", "_from"))
    values = numbered(values, "_by", "_place", group="feature").select("feature", "_place", "_value")
    scrambled = places.join(values, "_place").withColumns({
        f: F.when(F.col("feature") == f, F.col("_value")).otherwise(F.col(f)) for f in features})
    return scrambled.drop("_place", "_value").unionByName(rows.withColumn("feature", F.lit(None).cast("string")))


def permutation_importance(model: PipelineModel, rows: DataFrame, seed: int = 42) -> DataFrame:
    """For each feature, how far the model falls in telling late from on-time
    orders when the feature's values are exchanged at random among ``rows``."""
    scored = predict_late(model, with_scrambled_features(rows.select("order_id", "is_late", *FEATURE_NAMES), FEATURE_NAMES, seed))
    found = {r.feature: r.auc for r in auc_by_group(scored.withColumn("feature", F.coalesce("feature", F.lit(""))), "feature").collect()}
    base = found.get("")
    table = [(f, base, found.get(f), None if base is None else base - found[f]) for f in FEATURE_NAMES]
    return rows.sparkSession.createDataFrame(table, "feature string, base_auc double, shuffled_auc double, importance double")
