"""Hold-out split and evaluation of a binary classifier.

``stratified_split`` draws an exact, seeded, repeatable hold-out per class. It
counts rows by class and hash bucket and takes whole buckets; only in the one
bucket per class where the hold-out ends are rows put in order. So the split
itself is a projection that shuffles nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _test_quota(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Hold-out size per class: ceil(fraction x n) rows in all, each class
    within one row of its exact share (largest remainders get the extra)."""
    n = sum(counts.values())
    total = math.ceil(test_fraction * n - 1e-9)
    quota = {k: math.floor(test_fraction * c) for k, c in counts.items()}
    spare = total - sum(quota.values())
    by_remainder = sorted(counts, key=lambda k: (-(test_fraction * counts[k] - quota[k]), k))
    for k in by_remainder[:max(spare, 0)]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "is_late", key: str = "order_id",
                     test_fraction: float = 0.2, seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Add ``split`` ('train' or 'test'): per class, the rows with the
    smallest seeded hash of ``key``, which must be unique, form the hold-out."""
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.pmod(hashed, F.lit(buckets))
    sizes: dict[int, dict[int, int]] = {}
    # classes x buckets rows at most, whatever the data size
    for r in df.groupBy(label, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect():
        sizes.setdefault(r[label], {})[r["_b"]] = r["_n"]
    held_out = F.lit(False)
    for value, wanted in _test_quota({k: sum(s.values()) for k, s in sizes.items()}, test_fraction).items():
        edge = buckets  # the first bucket that is not held out whole
        for b, n in sorted(sizes[value].items()):
            if n > wanted:
                edge = b
                break
            wanted -= n
        of_class, chosen = F.col(label) == value, bucket < edge
        if edge < buckets and wanted:
            last = (df.where(of_class & (bucket == edge)).select(hashed.alias("h"), F.col(key).alias("k"))
                      .orderBy("h", "k").offset(wanted - 1).first())
            up_to_last = (hashed < last["h"]) | ((hashed == last["h"]) & (F.col(key) <= last["k"]))
            chosen = chosen | ((bucket == edge) & up_to_last)
        held_out = held_out | (of_class & chosen)
    return df.withColumn("split", F.when(held_out, F.lit("test")).otherwise(F.lit("train")))


def class_balance(split: DataFrame, label: str = "is_late") -> DataFrame:
    """Rows and share of each label within each split."""
    # The grouped counts have splits x classes rows, so the window is tiny.
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy("split"))
    return counts.select("split", label, "row_count", (F.col("row_count") / total).alias("share"))


def balanced_class_weights(train: DataFrame, label: str = "is_late", n_classes: int = 2) -> DataFrame:
    """Weight ``n / (classes x class count)`` per label over the training rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_count"))
    n = F.sum("train_count").over(Window.partitionBy())  # one row per class
    return counts.select(label, "train_count",
                         (n / (F.lit(float(n_classes)) * F.col("train_count"))).alias("weight"))


def with_class_weights(train: DataFrame, weights: DataFrame, label: str = "is_late",
                       weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight. ``weights`` has one row per class,
    so broadcasting it is safe at any data size."""
    return train.join(F.broadcast(weights.select(label, F.col("weight").alias(weight_col))), label, "left")


def majority_baseline(df: DataFrame, label: str = "is_late") -> DataFrame:
    """Accuracy of always predicting the most frequent label (0 on a tie)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(
        F.max_by(F.col(label), F.struct(F.col("_c"), -F.col(label))).alias("majority_class"),
        (F.max("_c") / F.sum("_c")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "is_late", prediction: str = "prediction",
                     classes=(0, 1)) -> DataFrame:
    """Counts per (actual, predicted) over the full class grid, zeros included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = (df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted"))
                .agg(F.count(F.lit(1)).alias("row_count")))
    return (grid.join(counts, ["actual", "predicted"], "left")
                .select("actual", "predicted", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def classification_report(df: DataFrame, label: str = "is_late", prediction: str = "prediction",
                          classes=(0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and
    weighted averages. A 0/0 ratio is 0."""
    return report_of_cells(confusion_matrix(df, label, prediction, classes), classes)


def report_of_cells(cells: DataFrame, classes=(0, 1)) -> DataFrame:
    """The same from the counts of a confusion matrix."""
    n = F.sum("row_count")

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    per_class = []
    for k in classes:
        tp = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("row_count")).otherwise(0))
        pred_k = F.sum(F.when(F.col("predicted") == k, F.col("row_count")).otherwise(0))
        act_k = F.sum(F.when(F.col("actual") == k, F.col("row_count")).otherwise(0))
        per_class += [ratio(tp, pred_k).alias(f"p{k}"), ratio(tp, act_k).alias(f"r{k}"),
                      act_k.cast("long").alias(f"s{k}")]
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("row_count")).otherwise(0))
    stats = cells.agg(*per_class, ratio(correct, n).alias("acc"), n.cast("long").alias("n"))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    rows = []
    for k in classes:
        p, r = F.col(f"p{k}"), F.col(f"r{k}")
        rows.append(F.struct(F.lit(str(k)).alias("label"), p.alias("precision"), r.alias("recall"),
                             f1(p, r).alias("f1"), F.col(f"s{k}").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                         F.col("n").alias("support")))
    m = float(len(classes))
    macro_p = sum((F.col(f"p{k}") for k in classes), F.lit(0.0)) / m
    macro_r = sum((F.col(f"r{k}") for k in classes), F.lit(0.0)) / m
    macro_f = sum((f1(F.col(f"p{k}"), F.col(f"r{k}")) for k in classes), F.lit(0.0)) / m
    rows.append(F.struct(F.lit("macro avg").alias("label"), macro_p.alias("precision"), macro_r.alias("recall"),
                         macro_f.alias("f1"), F.col("n").alias("support")))

    def weighted(expr_of):
        return F.coalesce(F.try_divide(sum((expr_of(k) * F.col(f"s{k}") for k in classes), F.lit(0.0)),
                                       F.col("n").cast("double")), F.lit(0.0))

    rows.append(F.struct(F.lit("weighted avg").alias("label"),
                         weighted(lambda k: F.col(f"p{k}")).alias("precision"),
                         weighted(lambda k: F.col(f"r{k}")).alias("recall"),
                         weighted(lambda k: f1(F.col(f"p{k}"), F.col(f"r{k}"))).alias("f1"),
                         F.col("n").alias("support")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def alert_thresholds(scored: DataFrame, thresholds=tuple(range(5, 100, 5)), label: str = "is_late",
                     probability: str = "late_probability") -> DataFrame:
    """What flagging orders from each threshold on (in percent) would catch.

    One pass counts for all thresholds. ``precision`` is NULL where nothing is
    flagged, ``recall`` where no order is late.
    """
    late = F.col(label) == 1
    counts = [F.struct(F.lit(t / 100).cast("decimal(3,2)").alias("threshold"),
                       F.count_if(F.col(probability) >= t / 100).alias("flagged_orders"),
                       F.count_if((F.col(probability) >= t / 100) & late).alias("late_flagged")) for t in thresholds]
    rows = scored.agg(F.count_if(late).alias("late"), F.array(*counts).alias("rows")).select("late", F.inline("rows"))
    hit = F.col("late_flagged").cast("double")
    return rows.select("threshold", "flagged_orders", "late_flagged", F.try_divide(hit, F.col("flagged_orders")).alias("precision"),
                       F.try_divide(hit, F.col("late")).alias("recall"))
