"""Keep orders_transformed current by merging new and changed orders and
reviews into it, with the same result as a full rebuild.

The store holds two month-partitioned tables: the orders_transformed rows
(by purchase month) and the pool of reviews, one row per review id (by
creation month). A merge recomputes only the orders it touches -- orders in
the batch, orders named by new reviews, and orders whose review lost its id to
an earlier-created copy -- and rewrites only the months those rows live in.

A merge is idempotent: merging the same batch again, or replaying a batch
after a failure part-way through, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery as D
from ..operators.keep_one import keep_first, nulls_last
from ..schemas import ORDER_COLUMNS, ORDER_REVIEWS, SHOP_ORDERS
from ..sources.partitioned import PART, MonthPartitionedTable, month_key


EVENT_DATES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date")

FEW = 20  # rows of a batch that are looked up in the store before all are

# how far an order has come, for versions with the same dates
PROGRESS = ("created", "approved", "invoiced", "processing", "shipped", "delivered", "unavailable", "canceled")


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the one with the latest event, then the one
    with the most events on record, then the one furthest on by its status."""
    seconds = F.unix_timestamp(F.greatest(*EVENT_DATES).cast("timestamp"))
    events = sum((F.col(c).isNotNull().cast("int") for c in EVENT_DATES), F.lit(0))
    progress = F.coalesce(F.array_position(F.lit(list(PROGRESS)), F.col("order_status")), F.lit(0))
    return keep_first(orders, ["order_id"], [-F.coalesce(seconds, F.lit(-(1 << 40))), -events, -progress])


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _brings_nothing(batch: DataFrame, stored: DataFrame, key: str, *order: Column) -> bool:
    """Whether each row of ``batch`` equals the only stored row of its key or comes
    after it by ``order``. Keys, hashes and the ordering fields travel, not whole rows.

    A few rows are looked up first: a batch with news mostly has some among them,
    and then the stored keys needn't be shuffled."""
    few = F.col(key).isin([r[key] for r in batch.select(key).limit(FEW).collect()])
    return (_all_known(batch.where(few), stored.where(few), key, *order)
            and _all_known(batch, stored, key, *order))


def _all_known(batch: DataFrame, stored: DataFrame, key: str, *order: Column) -> bool:
    content = F.xxhash64(*batch.columns)
    place = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order or [F.lit(0)])])
    known = stored.select(key, content.alias("_known"), place.alias("_first")).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_known").alias("_known"), F.min("_first").alias("_first"))
    rows = batch.select(key, content.alias("_content"), place.alias("_place")).join(known.where("_n = 1"), key, "left")
    return rows.where("_known IS NULL OR (_known != _content AND NOT _first < _place)").isEmpty()


class OrdersTransformedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = D.orders_transformed(_empty(spark, SHOP_ORDERS.schema), _empty(spark, ORDER_REVIEWS.schema)).schema
        self.table = MonthPartitionedTable(spark, f"{path.rstrip('/')}/orders_transformed", schema)
        self.pool = MonthPartitionedTable(spark, f"{path.rstrip('/')}/review_pool", ORDER_REVIEWS.schema)

    def current(self) -> DataFrame:
        return self.table.read()

    def merge(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        """Merge a batch of order rows (the latest version of each order wins,
        be it in the batch or stored) and review rows (added to the pool) and
        return the updated table. So it doesn't matter how versions are dealt to
        batches or in which order these come.

        The pool is replaced last. If a merge breaks off before that, merging
        the batch again still finds which orders its reviews came from. A batch
        that is merged already is only compared.
        """
        orders = orders.select(ORDER_COLUMNS)
        reviews = reviews.select(ORDER_REVIEWS.column_names)
        if (_brings_nothing(orders, self.table.stored(), "order_id")
                and _brings_nothing(reviews, self.pool.stored(), "review_id",
                                    *nulls_last("review_creation_date", "review_answer_timestamp"))):
            return self.current()

        # 1. the batch's review ids compete with their stored copies; few ids come
        # twice, so once they are known, whole stored rows needn't be shuffled
        known_ids = self.pool.snapshot(self.pool.stored().select("review_id").join(
            reviews.select("review_id"), "review_id", "left_semi"), "contested_ids")
        contested = self.pool.snapshot(self.pool.stored().join(known_ids, "review_id", "left_semi"), "contested")
        winners = self.pool.snapshot(D.dedup_review_ids(contested.drop(PART).unionByName(reviews))
                                     .withColumn(PART, month_key("review_creation_date")), "winners")
        pool_months = contested.select(PART).unionByName(winners.select(PART))

        # 2. the orders to rebuild, and the months they live in
        touched = (orders.select("order_id").unionByName(reviews.select("order_id"))
                   .unionByName(contested.select("order_id")).distinct())
        stored_months = self.table.snapshot(
            self.table.stored().join(touched, "order_id", "left_semi").select(PART).distinct(), "months")
        months = stored_months.unionByName(orders.select(month_key("order_purchase_timestamp").alias(PART)))

        # 3. stored rows and new versions meet in one shuffle; orders that the
        # batch doesn't touch keep the review they have
        review = F.struct(*D.REVIEW_FIELDS)
        stored = self.table.in_months(months).select(*ORDER_COLUMNS, review.alias("_review"))
        new = orders.withColumn("_review", F.lit(None).cast(stored.schema["_review"].dataType))
        pool_rows = self.pool.stored().join(known_ids, "review_id", "left_anti").unionByName(winners).drop(PART)
        found = D.first_review_per_order(pool_rows.join(touched, "order_id", "left_semi")).select("order_id", review.alias("_found"))
        rows = (latest_versions(stored.unionByName(new)).join(touched.withColumn("_touched", F.lit(True)), "order_id", "left")
                .join(found, "order_id", "left")
                .withColumn("_review", F.when(F.col("_touched"), F.col("_found")).otherwise(F.col("_review"))))
        self.table.replace_partitions(
            D.with_delivery_features(rows).select("*", "_review.*").withColumn(PART, month_key("order_purchase_timestamp")), months)
        self.pool.replace_partitions(
            self.pool.in_months(pool_months).join(known_ids, "review_id", "left_anti").unionByName(winners), pool_months)
        return self.current()

    def build(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        """Start a store from full tables (a merge into an empty store)."""
        return self.merge(orders, reviews)
