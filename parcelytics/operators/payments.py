"""Comparing what orders were charged with what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOTAL = "decimal(20,2)"


def payment_mismatches(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items.

    Exact repeats of an item row count once, a NULL amount counts as 0, and so
    does a side without rows. Both sides are summed in one grouping by order,
    and only the orders that differ look up their status.
    """
    def amount(column):
        return F.coalesce(F.col(column), F.lit(0))

    none = F.lit(0).cast(TOTAL)
    charged = items.distinct().select("order_id", (amount("price") + amount("freight_value")).cast(TOTAL).alias("charged"),
                                      none.alias("paid"))
    paid = payments.select("order_id", none.alias("charged"), amount("payment_value").cast(TOTAL).alias("paid"))
    totals = charged.unionByName(paid).groupBy("order_id").agg(
        F.sum("charged").cast(TOTAL).alias("charged"), F.sum("paid").cast(TOTAL).alias("paid"))
    differing = totals.where("charged != paid").withColumn("difference", (F.col("paid") - F.col("charged")).cast(TOTAL))
    return differing.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", "charged", "paid", "difference")
