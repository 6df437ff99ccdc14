"""Order-level features for the lateness model.

Item rows arrive partitioned by ``order_id`` (from the item join), so the
roll-up to one row per order needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import late_label, weekday_monday0, whole_days_between
from .geo import MEASURES
from .quantiles import approx_quantile_column, exact_quantiles

FEATURE_NAMES = [
    "price", "freight_value", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "estimated_delivery_days", "purchase_dayofweek", "purchase_month",
    "same_state", "distance_km",
]
ORDER_FACTS = ["order_purchase_timestamp", "order_estimated_delivery_date",
               "order_delivered_customer_date", "order_status", "customer_state"]
ROLLUP_COLUMNS = ["order_id", *ORDER_FACTS, "seller_state", "price", "freight_value", *MEASURES, "distance_km"]
FEATURE_COLUMNS = ["order_id", "is_late", *FEATURE_NAMES]


def order_rollup(items: DataFrame) -> DataFrame:
    """One row per order: its facts, one non-NULL seller state, summed money
    and measures (0 when all are NULL) and the mean masked item distance."""
    money = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("price", "freight_value")]
    dims = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in MEASURES]
    return (items.groupBy("order_id")
                 .agg(*[F.any_value(c).alias(c) for c in ORDER_FACTS],
                      F.min("seller_state").alias("seller_state"),
                      *money, *dims,
                      F.avg("distance_km").alias("distance_km"))
                 .select(ROLLUP_COLUMNS))


def same_state(customer_state: str = "customer_state", seller_state: str = "seller_state"):
    """1 if both states are present and equal, else 0 (two NULLs give 0)."""
    return F.coalesce(F.col(customer_state) == F.col(seller_state), F.lit(False)).cast("int")


def with_order_features(rollup: DataFrame) -> DataFrame:
    """Label and derived features of each rolled-up order."""
    ts = "order_purchase_timestamp"
    return rollup.select(
        "*",
        late_label().alias("is_late"),
        whole_days_between(ts, "order_estimated_delivery_date").alias("estimated_delivery_days"),
        weekday_monday0(ts).alias("purchase_dayofweek"),
        F.month(ts).alias("purchase_month"),
        same_state().alias("same_state"),
    )


def median_fill_value(df: DataFrame, column: str = "distance_km", approx: bool = False) -> float | None:
    """Median of the non-NULL values: exact and interpolated by default, or
    from ``percentile_approx`` (rank error under n / 10,000)."""
    if approx:
        row = df.agg(approx_quantile_column(column, [0.5]).alias("q")).first()
        return None if row["q"] is None else row["q"][0]
    return exact_quantiles(df, column, [0.5])[0]


def impute(df: DataFrame, fill_value: float | None, column: str = "distance_km") -> DataFrame:
    """Replace a NULL ``column`` with ``fill_value`` and record the value used."""
    fill = F.lit(fill_value).cast("double")
    return df.withColumn(column, F.coalesce(F.col(column), fill)).withColumn("fill_value", fill)


def order_features(featured: DataFrame, *more: str) -> DataFrame:
    """Model-ready columns with their stored types, and any ``more`` columns."""
    return featured.select(
        "order_id", "is_late",
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        *MEASURES, "estimated_delivery_days", "purchase_dayofweek", "purchase_month", "same_state",
        F.col("distance_km").cast("double").alias("distance_km"), *more,
    )


def feature_matrix(features: DataFrame) -> DataFrame:
    """The 11 features in fixed order as one ``array<double>``; rows with a
    NULL feature are dropped."""
    complete = F.lit(True)
    for c in FEATURE_NAMES:
        complete = complete & F.col(c).isNotNull()
    return (features.where(complete)
                    .select("order_id", F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]).alias("features"),
                            "is_late"))
