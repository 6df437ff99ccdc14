"""Lateness, delay and review attachment at order level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import delivered, late_flag, late_label, status_label, weekday_monday0, whole_days_between
from ..schemas import ORDER_COLUMNS, REVIEW_COLUMNS
from .keep_one import keep_first, nulls_last

OPEN_STATUSES = ("approved", "created", "invoiced", "processing", "shipped")  # still under way
REVIEW_FIELDS = [c for c in REVIEW_COLUMNS if c != "order_id"]
ORDERS_TRANSFORMED_COLUMNS = ORDER_COLUMNS + ["is_late", "delivery_delay_days"] + REVIEW_FIELDS


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``delivered``."""
    return orders.where(delivered())


def with_late_flag(orders: DataFrame) -> DataFrame:
    return orders.withColumn("is_late", late_flag())


def with_late_label(orders: DataFrame) -> DataFrame:
    return orders.withColumn("is_late", late_label())


def with_delivery_delay(orders: DataFrame) -> DataFrame:
    """Whole days from the estimate to the delivery, for every status."""
    return orders.withColumn(
        "delivery_delay_days",
        whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date"))


def with_estimated_delivery_days(orders: DataFrame) -> DataFrame:
    """Whole days from purchase to the promised delivery."""
    return orders.withColumn(
        "estimated_delivery_days",
        whole_days_between("order_purchase_timestamp", "order_estimated_delivery_date"))


def with_purchase_calendar(orders: DataFrame) -> DataFrame:
    return (orders.withColumn("purchase_dayofweek", weekday_monday0("order_purchase_timestamp"))
                  .withColumn("purchase_month", F.month("order_purchase_timestamp")))


def with_delivery_features(orders: DataFrame) -> DataFrame:
    return with_delivery_delay(with_late_flag(orders))


def with_status_label(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery_status", status_label("is_late"))


def dedup_review_ids(reviews: DataFrame) -> DataFrame:
    """One row per review id: the occurrence with the earliest creation date."""
    return keep_first(reviews, ["review_id"],
                      nulls_last("review_creation_date", "review_answer_timestamp"))


def first_review_per_order(reviews: DataFrame) -> DataFrame:
    """One whole review row per order: the earliest created, so a join on
    ``order_id`` never multiplies orders."""
    return keep_first(reviews, ["order_id"],
                      nulls_last("review_creation_date", "review_answer_timestamp"))


def orders_with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order with at most one of its reviews; the order count is kept.

    The reviews are reduced to one per order first. That aggregation leaves
    them hash-partitioned by ``order_id``, so the join shuffles only orders.
    """
    one = first_review_per_order(reviews)
    return orders.join(one, "order_id", "left").select(orders.columns + REVIEW_FIELDS)


def orders_with_all_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order joined to every review row of it; orders with several repeat."""
    return (orders.join(reviews, "order_id", "left")
                  .select(orders.columns + REVIEW_FIELDS))


def orders_transformed(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders with late flag, delay and one review (review ids de-duplicated first)."""
    featured = with_delivery_features(orders.select(ORDER_COLUMNS))
    return orders_with_review(featured, dedup_review_ids(reviews)).select(ORDERS_TRANSFORMED_COLUMNS)
