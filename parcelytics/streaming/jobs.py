"""Streaming jobs: orders_transformed, review de-duplication and monthly
late shares.

No watermark is set anywhere: rows that arrive months late must still count,
so state is kept for every key. The state of the review de-duplication is one
row per review id and that of the monthly shares one row per month; Spark
spreads it over the shuffle partitions of the stateful operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import delivered, late_label
from ..operators.keep_one import nulls_last
from ..plans.upsert import OrdersTransformedStore
from ..schemas import ORDER_COLUMNS, ORDER_REVIEWS
from ..sources.partitioned import PART, MonthPartitionedTable, month_key

REVIEW_COLUMNS = ORDER_REVIEWS.column_names


def start_job(stream: DataFrame, handler, checkpoint: str, output_mode: str, trigger: dict | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def orders_transformed_stream(orders: DataFrame, reviews: DataFrame, store_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Maintain orders_transformed from streams of orders and reviews.

    Both streams are unioned into one tagged stream, so one query with one
    checkpoint owns the store; each micro-batch is merged into it by
    ``order_id``. A review that arrives before its order waits in the store's
    review pool and is attached when the order comes.
    """
    review_only = [c for c in REVIEW_COLUMNS if c != "order_id"]
    tagged_orders = orders.select(F.lit("order").alias("_kind"), *ORDER_COLUMNS,
                                  *[F.lit(None).cast(ORDER_REVIEWS.schema[c].dataType).alias(c)
                                    for c in review_only])
    order_only = [c for c in ORDER_COLUMNS if c != "order_id"]
    tagged_reviews = reviews.select(F.lit("review").alias("_kind"), "order_id",
                                    *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in order_only],
                                    *review_only).select("_kind", *ORDER_COLUMNS, *review_only)
    spark = orders.sparkSession
    store = OrdersTransformedStore(spark, store_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch merges again, which leaves the same table
        batch = batch.persist()
        try:
            store.merge(batch.where(F.col("_kind") == "order").select(ORDER_COLUMNS),
                        batch.where(F.col("_kind") == "review").select(REVIEW_COLUMNS))
        finally:
            batch.unpersist()

    return start_job(tagged_orders.unionByName(tagged_reviews), merge, checkpoint, "append", trigger)


def review_dedup_stream(reviews: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per review id, the earliest created, as reviews arrive.

    A stateful aggregation holds the current best row per id; in update mode
    each batch emits the ids whose best row changed, and those replace the
    stored rows.
    """
    order = nulls_last("review_creation_date", "review_answer_timestamp")
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*REVIEW_COLUMNS).alias("_row")))
    updates = reviews.groupBy("review_id").agg(best.alias("_best")).select(
        [F.col(f"_best._row.{c}").alias(c) for c in REVIEW_COLUMNS])
    table = MonthPartitionedTable(reviews.sparkSession, table_path, ORDER_REVIEWS.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The changed ids' old rows may sit in other months than their new
        # best rows; both sets of months are rewritten, nothing else.
        ids = batch.select("review_id")
        old = table.snapshot(table.stored().join(ids, "review_id", "left_semi").select(PART), "old_months")
        new = batch.withColumn(PART, month_key("review_creation_date"))
        months = old.unionByName(new.select(PART))
        table.replace_partitions(table.in_months(months).join(ids, "review_id", "left_anti").unionByName(new), months)

    return start_job(updates, upsert, checkpoint, "update", trigger)


MONTHLY_SCHEMA = T.StructType([
    T.StructField("purchase_year", T.IntegerType()), T.StructField("purchase_month", T.IntegerType()),
    T.StructField("delivered_orders", T.LongType()), T.StructField("late_orders", T.LongType()),
    T.StructField("late_share", T.DoubleType()),
])


def late_share_by_month_stream(orders: DataFrame, table_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Delivered and late orders per purchase month, kept current.

    In update mode each batch emits only the months whose counts changed --
    an order arriving long after its month updates that month -- and those
    months' partitions (one row each) are replaced in the stored table.
    """
    ts = F.col("order_purchase_timestamp")
    counts = (orders.where(delivered())
              .groupBy(F.year(ts).alias("purchase_year"), F.month(ts).alias("purchase_month"))
              .agg(F.count(F.lit(1)).alias("delivered_orders"),
                   F.sum(late_label()).cast("long").alias("late_orders"))
              .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders")))
    table = MonthPartitionedTable(orders.sparkSession, table_path, MONTHLY_SCHEMA)

    def replace(batch: DataFrame, batch_id: int) -> None:
        key = (F.col("purchase_year") * 100 + F.col("purchase_month")).cast("int")
        table.replace_partitions(batch.withColumn(PART, key))

    return start_job(counts, replace, checkpoint, "update", trigger)


def read_result(spark: SparkSession, table_path: str) -> DataFrame:
    """The current result of the monthly late-share job."""
    return MonthPartitionedTable(spark, table_path, MONTHLY_SCHEMA).read()


def read_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The current result of the review de-duplication job."""
    return MonthPartitionedTable(spark, table_path, ORDER_REVIEWS.schema).read()
