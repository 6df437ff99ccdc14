"""Train, evaluate, save and apply the late-delivery classifier.

The fitted pipeline and the distance fill value used in training are saved
together under the shared folder; scoring jobs load them from there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import late_label
from ..operators import evaluation as E
from ..operators import features as FE
from ..operators import model as M
from ..operators.calibration import calibrated, fit_calibration, reliability
from ..operators.delivery import OPEN_STATUSES
from ..operators.importance import permutation_importance as importance_by_scrambling
from ..operators.quantiles import exact_quantiles
from ..operators.ranking import auc_by_group
from ..sources import latest_version, replace_table, replacing
from .common import RawTables, fetched, materialize, output_dir, store_reports
from .features import build_order_features, delivered_item_facts, featured_orders


@dataclass
class ModelRun:
    model: PipelineModel
    model_dir: str
    fill_value: float | None
    split: DataFrame            # every feature order with its split
    predictions: DataFrame      # hold-out orders: order_id, is_late, prediction
    class_balance: DataFrame
    class_weights: DataFrame
    report: DataFrame           # precision, recall, F1, support
    confusion: DataFrame        # 2 x 2 counts
    importances: DataFrame      # feature, importance, rank


def model_dir(spark: SparkSession, root: str) -> str:
    return output_dir(spark, root, "models", "late_delivery")


def importances_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    pairs = sorted(M.feature_importances(model), key=lambda p: -p[1])
    rows = [(name, float(value), rank) for rank, (name, value) in enumerate(pairs, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def save(spark: SparkSession, model: PipelineModel, fill_value: float | None, path: str) -> None:
    """Replace the saved model and its fill value by these, both at once."""
    with replacing(spark, path) as folder:
        M.save_model(model, f"{folder}/pipeline")
        spark.createDataFrame([(fill_value,)], "fill_value double").write.parquet(f"{folder}/fill_value")


def load_saved(spark: SparkSession, path: str) -> tuple[PipelineModel, float | None]:
    folder = latest_version(spark, path)
    return M.load_model(f"{folder}/pipeline"), spark.read.parquet(f"{folder}/fill_value").first()["fill_value"]


@dataclass
class FittedModel:
    model: PipelineModel
    fill_value: float | None
    split: DataFrame    # every feature order with its split
    weights: DataFrame  # training weight per class

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def fit_model(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42,
              test_fraction: float = 0.2) -> FittedModel:
    """Split the feature orders and fit the weighted forest on the training
    rows. Nothing is saved, so reports may do this at any time."""
    features = build_order_features(spark, root)
    split = materialize(E.stratified_split(features.table, test_fraction=test_fraction, seed=seed),
                        output_dir(spark, root, "model_split"))
    train = split.where(F.col("split") == "train")
    weights = fetched(E.balanced_class_weights(train))
    fitted = M.train_late_classifier(E.with_class_weights(train, weights),
                                     num_trees=num_trees, max_depth=max_depth, seed=seed)
    return FittedModel(fitted, features.fill_value, split, weights)


def train_and_evaluate(spark: SparkSession, root: str, **settings) -> ModelRun:
    """Fit the model, evaluate it on the hold-out and replace the saved one."""
    fitted = fit_model(spark, root, **settings)
    path = model_dir(spark, root)
    save(spark, fitted.model, fitted.fill_value, path)
    predictions = M.predict_late(fitted.model, fitted.test).select("order_id", "is_late", "prediction")
    predictions = materialize(predictions, output_dir(spark, root, "model_predictions"))
    cells = fetched(E.confusion_matrix(predictions))
    reports = store_reports(spark, root, "late_delivery_model", {
        "class_balance": E.class_balance(fitted.split), "class_weights": fitted.weights,
        "report": E.report_of_cells(cells), "confusion": cells,
        "importances": importances_frame(spark, fitted.model)})
    return ModelRun(model=fitted.model, model_dir=path, fill_value=fitted.fill_value, split=fitted.split,
                    predictions=predictions, **reports)


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out orders with their label and the fresh model's prediction."""
    return train_and_evaluate(spark, root).predictions


def late_alert_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Caught late orders and false alarms by alert threshold, on the hold-out."""
    fitted = fit_model(spark, root)
    return E.alert_thresholds(M.predict_late(fitted.model, fitted.test))


@dataclass
class Backtest:
    predictions: DataFrame  # held-out orders with their label and prediction
    report: DataFrame       # precision, recall, F1, support
    baseline: DataFrame     # accuracy of always predicting the most common class


def purchase_cut(features: DataFrame, share: float) -> int | None:
    """The earliest purchase time, in microseconds since 1970, up to which at
    least ``share`` of the dated orders were bought; None if none is dated."""
    at = features.select(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                          F.col("order_purchase_timestamp")).alias("at")).where("at IS NOT NULL")
    dated = at.count()
    if not dated:
        return None
    rank = math.ceil(share * dated - 1e-9) - 1
    # the quantile that falls on a value; rounding undoes interpolation errors
    return round(exact_quantiles(at, "at", [rank / max(dated - 1, 1)])[0])


def backtest(spark: SparkSession, root: str, train_share: float = 0.8, num_trees: int = 100, max_depth: int = 10,
             seed: int = 42) -> Backtest:
    """Train on the earlier orders and predict the later ones.

    Orders without a purchase time train. Missing distances get the median of
    the training orders, so nothing about held-out orders enters the model.
    """
    folder = output_dir(spark, root, "backtest")
    featured = featured_orders(RawTables(spark, root))
    rows = materialize(FE.order_features(featured, "order_purchase_timestamp"), f"{folder}/features")
    cut = purchase_cut(rows, train_share)
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("order_purchase_timestamp"))
    later = F.coalesce(at > F.lit(cut).cast("long"), F.lit(False))
    fill = FE.median_fill_value(rows.where(~later))
    train, test = (FE.impute(rows.where(part), fill) for part in (~later, later))
    fitted = M.train_late_classifier(E.with_class_weights(train, E.balanced_class_weights(train)),
                                     num_trees=num_trees, max_depth=max_depth, seed=seed)
    predictions = materialize(M.predict_late(fitted, test).select(
        "order_id", "is_late", "distance_km", "fill_value", "late_probability", "prediction"), f"{folder}/predictions")
    return Backtest(predictions, **store_reports(spark, root, "late_model_backtest", {
        "report": E.classification_report(predictions), "baseline": E.majority_baseline(predictions)}))


def late_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The latest fifth of the orders, predicted from the earlier ones."""
    return backtest(spark, root).predictions


def _saved_or_trained(spark: SparkSession, root: str) -> tuple[PipelineModel, float | None]:
    """The saved model, training one if none is stored yet."""
    if latest_version(spark, model_dir(spark, root)) is None:
        run = train_and_evaluate(spark, root)
        return run.model, run.fill_value
    return load_saved(spark, model_dir(spark, root))


def train_late_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest and describe it: one row per tree."""
    forest = fit_model(spark, root).model.stages[-1]
    rows = [(i, t.depth, t.numNodes, float(w)) for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int, tree_weight double")


def predict_late(spark: SparkSession, root: str) -> DataFrame:
    fitted = fit_model(spark, root)
    return M.predict_late(fitted.model, fitted.split).select(
        "order_id", "is_late", "split", "late_probability", "prediction")


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return importances_frame(spark, fit_model(spark, root).model)


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """What the model loses on the hold-out when one feature is scrambled."""
    fitted = fit_model(spark, root)
    return importance_by_scrambling(fitted.model, fitted.test)


DISTANCE_SETS = {"none": (), "same_state": ("same_state",), "distance_km": ("distance_km",),
                 "both": ("same_state", "distance_km")}


def distance_feature_gain(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10,
                          seed: int = 42) -> DataFrame:
    """The model with and without each of the two features that tell how far
    an order travels, fitted and tested on the same orders."""
    fitted = fit_model(spark, root, num_trees=num_trees, max_depth=max_depth, seed=seed)
    train = E.with_class_weights(fitted.train, fitted.weights)
    others = [f for f in FE.FEATURE_NAMES if f not in DISTANCE_SETS["both"]]
    parts = []
    for name, more in DISTANCE_SETS.items():
        used = [f for f in FE.FEATURE_NAMES if f in others or f in more]
        model = fitted.model if name == "both" else M.train_late_classifier(
            train, num_trees=num_trees, max_depth=max_depth, seed=seed, feature_names=used)
        parts.append(M.predict_late(model, fitted.test).select(
            F.lit(name).alias("feature_set"), "is_late", "late_probability", "prediction"))
    scored = materialize(reduce(DataFrame.unionByName, parts), output_dir(spark, root, "distance_feature_gain"))
    late, alarm = F.col("is_late") == 1, F.col("prediction") == 1

    def share(of):
        return F.coalesce(F.try_divide(F.count_if(late & alarm).cast("double"), F.count_if(of)), F.lit(0.0))

    return scored.groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("holdout_orders"), F.count_if(late).alias("late_orders"),
        share(alarm).alias("precision"), share(late).alias("recall")).join(auc_by_group(scored, "feature_set"), "feature_set")


def calibrated_dir(spark: SparkSession, root: str) -> str:
    return output_dir(spark, root, "models", "calibrated_late_delivery")


def calibrated_late_risk(spark: SparkSession, root: str, num_trees: int = 100, max_depth: int = 10,
                         seed: int = 42) -> DataFrame:
    """Chances of arriving late for the hold-out orders of the lateness model.

    A fifth of the training orders is set aside; the forest fitted on the rest
    scores them, and their labels correct its scores. The corrected model is
    saved for ``score_open_orders`` with ``calibrate``, and its reliability on
    the hold-out is stored."""
    features = build_order_features(spark, root)
    split = E.stratified_split(features.table, seed=seed)
    train = E.stratified_split(split.where(F.col("split") == "train").drop("split"), seed=seed)
    split, train = (materialize(df, output_dir(spark, root, "calibration_split")) for df in (split, train))
    rest, aside = (train.where(F.col("split") == part) for part in ("train", "test"))
    forest = M.train_late_classifier(E.with_class_weights(rest, fetched(E.balanced_class_weights(rest))),
                                     num_trees=num_trees, max_depth=max_depth, seed=seed)
    correction = fit_calibration(M.predict_late(forest, aside))
    with replacing(spark, calibrated_dir(spark, root)) as folder:
        M.save_model(forest, f"{folder}/pipeline")
        M.save_model(correction, f"{folder}/correction")
        spark.createDataFrame([(features.fill_value,)], "fill_value double").write.parquet(f"{folder}/fill_value")
    chances = materialize(calibrated(correction, M.predict_late(forest, split.where(F.col("split") == "test"))).select(
        "order_id", "is_late", "raw_probability", "late_probability"), output_dir(spark, root, "calibrated_late_risk"))
    store_reports(spark, root, "calibrated_late_risk", {"reliability": lambda: reliability(chances)})
    return chances


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return E.stratified_split(build_order_features(spark, root).table).select("order_id", "is_late", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return E.class_balance(E.stratified_split(build_order_features(spark, root).table))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    split = E.stratified_split(build_order_features(spark, root).table)
    return E.balanced_class_weights(split.where(F.col("split") == "train"))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Needs only the labels of the orders that have feature rows."""
    labelled = delivered_item_facts(spark, root).select("order_id", late_label().alias("is_late")).distinct()
    return E.majority_baseline(labelled)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Save the model (replacing any copy), load it back and predict the
    hold-out with both in one pass."""
    run = train_and_evaluate(spark, root)
    reloaded, _ = load_saved(spark, run.model_dir)
    test = run.split.where(F.col("split") == "test")
    first = M.predict_late(run.model, test).withColumnRenamed("prediction", "prediction_original") \
             .drop("late_probability")
    return M.predict_late(reloaded, first).select("order_id", "prediction_original",
                                                  F.col("prediction").alias("prediction_reloaded"))


def score_open_orders(spark: SparkSession, root: str, target: str | None = None, calibrate: bool = False) -> DataFrame:
    """Score orders that are not delivered yet with the saved model and write
    the flagged orders. With ``calibrate``, the model saved by
    ``calibrated_late_risk`` is used, whose probabilities are true chances."""
    rows = FE.order_features(featured_orders(RawTables(spark, root), statuses=OPEN_STATUSES))
    if calibrate:
        folder = calibrated_dir(spark, root)
        model, fill = load_saved(spark, folder)
        correction = IsotonicRegressionModel.load(f"{latest_version(spark, folder)}/correction")
        scored = calibrated(correction, M.predict_late(model, FE.impute(rows, fill)))
    else:
        model, fill = _saved_or_trained(spark, root)
        scored = M.predict_late(model, FE.impute(rows, fill))
    target = target or output_dir(spark, root, "open_order_scores")
    return replace_table(scored.select("order_id", "late_probability", "prediction"), target)[0]
