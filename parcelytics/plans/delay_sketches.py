"""Delivery delays by month, kept current from new orders alone.

Each purchase month has one stored sketch of its orders' delays: a small
summary that can be merged with others and tells any quantile with a bounded
error in rank, whatever the number of merges. Years and all orders together are
read off merged months, so orders are read once, when they come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import delivered
from ..sources import latest_version, replace_table, stored_table

ACCURACY = 600  # the sketches' k; rank errors stay under half a percent


class MonthlyDelays:
    """The stored sketches: a row for each purchase month, and the number of
    the last batch taken in."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def stored(self) -> DataFrame:
        if latest_version(self.spark, self.path) is None:
            return self.spark.createDataFrame([], "purchase_year int, purchase_month int, sketch binary, batch long")
        return stored_table(self.spark, self.path)

    def add(self, orders: DataFrame, batch: int) -> None:
        """Take in a batch of new orders. Batches are numbered in rising order;
        one that was taken in already is skipped, so a replay counts nothing
        twice. Readers see all months with the batch or none."""
        known = self.stored()
        last = known.agg(F.max("batch")).first()[0]
        if last is not None and last >= batch:
            return
        bought, promised, arrived = (F.col(c) for c in (
            "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"))
        delay = F.timestamp_diff("MICROSECOND", promised, arrived) / F.lit(86_400_000_000.0)
        new = (orders.where(delivered() & bought.isNotNull() & delay.isNotNull())
               .groupBy(F.year(bought).alias("purchase_year"), F.month(bought).alias("purchase_month"))
               .agg(F.kll_sketch_agg_double(delay, ACCURACY).alias("sketch")))
        merged = known.drop("batch").unionByName(new).groupBy("purchase_year", "purchase_month").agg(
            F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"))
        replace_table(merged.withColumn("batch", F.lit(batch).cast("long")), self.path)

    def quantiles(self) -> DataFrame:
        """Orders, median and ninth tenth of the delay per month, per year
        (no month) and over all (neither)."""
        sketch = F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch")
        months = self.stored().drop("batch")
        years = months.groupBy("purchase_year").agg(sketch).withColumn("purchase_month", F.lit(None).cast("int"))
        everything = months.agg(sketch, F.count(F.lit(1)).alias("n")).where("n > 0").select(
            F.lit(None).cast("int").alias("purchase_year"), F.lit(None).cast("int").alias("purchase_month"), "sketch")
        return months.unionByName(years).unionByName(everything).select(
            "purchase_year", "purchase_month", F.kll_sketch_get_n_double("sketch").alias("delivered_orders"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_delay_days"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_delay_days"))
