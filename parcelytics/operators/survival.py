"""How long deliveries take, with orders that are still under way counted for
as long as they have lasted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import delivered, whole_days_between


def delivery_time_curve(orders: DataFrame, customers: DataFrame, open_statuses: tuple[str, ...]) -> DataFrame:
    """The share of orders that have arrived after each number of days, per
    customer state (a survival curve, estimated by Kaplan and Meier's method).

    Leaving open orders out would make deliveries look faster than they are,
    since slow ones are the last to end. The grouped counts have one row for
    each state and day, so the running product over them is small.
    """
    bought, arrived = "order_purchase_timestamp", "order_delivered_customer_date"
    now = orders.agg(F.greatest(F.max(bought), F.max(arrived)).alias("now")).first()["now"]
    done = delivered() & F.col(arrived).isNotNull()
    under_way = F.col("order_status").isin(*open_statuses) & F.col(arrived).isNull()
    until = F.when(done, F.col(arrived)).otherwise(F.lit(now).cast("timestamp_ntz"))
    state = F.upper(F.trim("customer_state")).alias("customer_state")
    counts = (orders.where(F.col(bought).isNotNull() & (done | under_way) & (until >= F.col(bought)))
              .select("customer_id", whole_days_between(bought, until).alias("days"), done.alias("_done"))
              .join(customers.select("customer_id", state), "customer_id")
              .groupBy("customer_state", "days")
              .agg(F.count(F.lit(1)).alias("_orders"), F.count_if("_done").alias("delivered")))
    by_state = Window.partitionBy("customer_state")
    at_risk = counts.withColumn("at_risk", F.sum("_orders").over(by_state.orderBy(F.desc("days"))))
    still_waiting: Column = 1 - F.col("delivered") / F.col("at_risk")
    return at_risk.where("delivered > 0").select(
        "customer_state", "days", "at_risk", "delivered",
        (1 - F.product(still_waiting).over(by_state.orderBy("days"))).alias("arrived_share"))
