"""A seller holding a third of all items: the join on seller is split into
several tasks by adaptive execution instead of landing in one."""

import pytest
from pyspark.sql import functions as F

from parcelytics.operators import geo as G

# Thresholds scaled down so that test-sized data counts as skewed.
SMALL_DATA_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TS_COLUMNS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]


@pytest.fixture
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_DATA_SKEW}
    for k, v in SMALL_DATA_SKEW.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_seller_join_is_split(spark, skew_settings):
    n, orders_n = 30000, 10000
    oid = F.concat(F.lit("o"), (F.col("id") % orders_n).cast("string"))
    hot = F.col("id") % 3 == 0
    items = spark.range(n).select(
        oid.alias("order_id"), (F.col("id") / orders_n).cast("int").alias("order_item_id"),
        F.lit("p").alias("product_id"),
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 500).cast("string"))).alias("seller_id"),
        F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
        F.lit(1).cast("decimal(10,2)").alias("price"), F.lit(1).cast("decimal(10,2)").alias("freight_value"))
    sid = F.when(F.col("id") == 500, F.lit("hot")).otherwise(F.concat(F.lit("s"), F.col("id").cast("string")))
    sellers = spark.range(501).select(sid.alias("seller_id"), F.lit("00001").alias("seller_zip_code_prefix"),
                                      F.lit("x").alias("seller_city"), F.lit("AA").alias("seller_state"))
    orders = spark.range(orders_n).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"), F.lit("delivered").alias("order_status"),
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in TS_COLUMNS])
    customers = spark.range(orders_n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("customer_id"), F.lit("u").alias("customer_unique_id"),
        F.lit("00001").alias("customer_zip_code_prefix"), F.lit("x").alias("customer_city"),
        F.lit("BB").alias("customer_state"))
    routes = G.delivered_items(orders, customers, items, sellers)
    rows = routes.collect()
    assert len(rows) == n and sum(r.seller_id == "hot" for r in rows) == n // 3
    plan = routes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true) [seller_id" in plan


def test_scale_conf_sizes_partitions_from_input():
    from parcelytics.session import scale_conf
    big = scale_conf(100 * 2**40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_conf(10 * 2**20, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
