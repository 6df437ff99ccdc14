"""Comparing late with on-time orders that are alike in price, distance and
promised time, so that these don't pass for an effect of lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS = ["price_band", "distance_band", "promise_weeks"]
PRICE_STEPS = (0, 25, 50, 100, 200, 400)


def lateness_score_gaps(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean score of late and on-time orders within each group of like orders.

    ``features`` has an order's label, price, distance and promised days,
    ``scores`` its ``_score_sum`` and ``_score_n``. Orders without a distance,
    a promise or a score are left out.
    """
    price = F.lit(0)
    for step in PRICE_STEPS[1:]:
        price = F.when(F.col("price") >= step, F.lit(step)).otherwise(price)
    rows = (features.where("distance_km IS NOT NULL AND estimated_delivery_days IS NOT NULL")
            .select("order_id", "is_late", price.cast("int").alias("price_band"),
                    (F.floor(F.col("distance_km") / 250) * 250).cast("int").alias("distance_band"),
                    F.floor(F.col("estimated_delivery_days") / 7).cast("int").alias("promise_weeks"))
            .join(scores.where("_score_n > 0"), "order_id")
            .withColumn("_score", F.col("_score_sum") / F.col("_score_n")))
    late = F.col("is_late") == 1
    return rows.groupBy(*BANDS).agg(
        F.count_if(late).alias("late_orders"), F.count_if(~late).alias("on_time_orders"),
        F.avg(F.when(late, F.col("_score"))).alias("avg_score_late"),
        F.avg(F.when(~late, F.col("_score"))).alias("avg_score_on_time"),
    ).withColumn("score_gap", F.col("avg_score_on_time") - F.col("avg_score_late"))


def with_overall_gap(groups: DataFrame) -> DataFrame:
    """The groups and one row, without bands, for those that have a gap: what
    lateness costs where late orders occur, so groups weigh by their late orders."""
    weight = F.col("late_orders")

    def mean(column: str):
        return F.try_divide(F.sum(F.col(column) * weight), F.sum(weight)).alias(column)

    overall = groups.where("score_gap IS NOT NULL").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("late_orders", "on_time_orders")],
        *[mean(c) for c in ("avg_score_late", "avg_score_on_time", "score_gap")])
    return groups.unionByName(overall.select(*[F.lit(None).cast("int").alias(b) for b in BANDS], "*"))
