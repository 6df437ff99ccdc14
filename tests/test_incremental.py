"""Upsert store and streaming jobs give the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelytics.operators import delivery as D
from parcelytics.operators import reports as R
from parcelytics.plans.upsert import OrdersTransformedStore
from parcelytics.schemas import TABLES
from parcelytics.sources import read_table
from parcelytics.sources.partitioned import MonthPartitionedTable
from parcelytics.streaming import (late_share_by_month_stream, orders_transformed_stream, review_dedup_stream,
                                   run_to_completion)
from parcelytics.streaming.jobs import read_result, read_reviews

from .helpers import frame, ts


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark, small):
    return read_table(spark, small, "shop_orders"), read_table(spark, small, "order_reviews")


def test_older_versions_never_win(spark):
    steps = [("shipped", None), ("delivered", "2022-03-09 10:00:00"), ("canceled", None), ("created", None)]
    versions = [{"order_id": f"o{i % 2}", "order_status": status, "order_purchase_timestamp": ts("2022-03-01 08:00:00"),
                 "order_delivered_customer_date": ts(arrived)} for i, (status, arrived) in enumerate(steps)]
    results = set()
    for order in ([0, 1, 2, 3], [3, 1, 2, 0], [1, 2, 0, 3]):
        store = OrdersTransformedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
        for i in order:
            store.merge(frame(spark, "shop_orders", [versions[i]]), frame(spark, "order_reviews", []))
        results.add(tuple((r.order_id, r.order_status) for r in store.current().orderBy("order_id").collect()))
    assert results == {(("o0", "canceled"), ("o1", "delivered"))}


def test_upsert_equals_rebuild_and_is_idempotent(spark, raw):
    orders, reviews = raw
    store = OrdersTransformedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    store.build(orders.where(half), reviews.where(F.pmod(F.xxhash64("review_id"), F.lit(3)) == 0))
    store.merge(orders.where(~half), reviews.where(F.pmod(F.xxhash64("review_id"), F.lit(3)) != 0))
    full = D.orders_transformed(orders, reviews)
    assert same(store.current(), full)
    store.merge(orders.where(~half), reviews)
    assert same(store.current(), full)
    stored_months = {r.month_key for r in store.table.stored().select("month_key").distinct().collect()}
    assert len(stored_months) > 1


def test_repeated_merge_writes_nothing(spark, raw):
    orders, reviews = raw
    store = OrdersTransformedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.build(orders, reviews)
    files = [set(t.stored().inputFiles()) for t in (store.table, store.pool)]
    assert same(store.merge(orders, reviews), D.orders_transformed(orders, reviews))
    assert [set(t.stored().inputFiles()) for t in (store.table, store.pool)] == files


def test_one_new_order_behind_many_known_ones(spark):
    store = OrdersTransformedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    rows = [{"order_id": f"o{i:03}", "order_status": "created", "order_purchase_timestamp": ts("2022-03-01 08:00:00")}
            for i in range(60)]
    store.build(frame(spark, "shop_orders", rows[:59]), frame(spark, "order_reviews", []))
    store.merge(frame(spark, "shop_orders", rows), frame(spark, "order_reviews", []))
    assert store.current().where("order_id = 'o059'").count() == 1 and store.current().count() == 60


def test_month_tables_are_compressed_well(spark):
    table = MonthPartitionedTable(spark, tempfile.mkdtemp(prefix="months-", dir="/tmp") + "/table", spark.range(1).schema)
    rows = table.snapshot(spark.range(6).withColumn("month_key", F.lit(202203)), "rows")
    table.replace_partitions(rows)
    assert all(f.endswith(".zstd.parquet") for f in [*rows.inputFiles(), *table.stored().inputFiles()])


def test_replaced_months_are_written_once(spark):
    path = tempfile.mkdtemp(prefix="months-", dir="/tmp") + "/table"
    table = MonthPartitionedTable(spark, path, spark.range(1).schema)
    table.replace_partitions(spark.range(6).withColumn("month_key", (F.col("id") % 2).cast("int")))
    # the new rows come from the months that they replace
    table.replace_partitions(table.stored().where("id > 1"))
    assert sorted(r.id for r in table.read().collect()) == [2, 3, 4, 5]
    assert {f.split("=")[0] for f in os.listdir(path) if not f.startswith(".")} <= {"month_key", "_SUCCESS"}


def _chunks(spark, df, key, folder, parts):
    for i in parts:
        (df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(4)) == i).coalesce(1)
           .write.mode("append").parquet(folder))


def _stream(spark, name, folder):
    return spark.readStream.schema(TABLES[name].schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_streams_survive_restart(spark, raw):
    orders, reviews = raw
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for parts in (range(0, 2), range(2, 4)):
        _chunks(spark, orders, "order_id", f"{base}/orders", parts)
        _chunks(spark, reviews, "review_id", f"{base}/reviews", parts)
        run_to_completion(orders_transformed_stream(_stream(spark, "shop_orders", f"{base}/orders"),
                                                    _stream(spark, "order_reviews", f"{base}/reviews"),
                                                    f"{base}/ot", f"{base}/ot_ckpt"))
        run_to_completion(review_dedup_stream(_stream(spark, "order_reviews", f"{base}/reviews"),
                                              f"{base}/dedup", f"{base}/dedup_ckpt"))
        run_to_completion(late_share_by_month_stream(_stream(spark, "shop_orders", f"{base}/orders"),
                                                     f"{base}/month", f"{base}/month_ckpt"))
    assert same(OrdersTransformedStore(spark, f"{base}/ot").current(), D.orders_transformed(orders, reviews))
    assert same(read_reviews(spark, f"{base}/dedup"), D.dedup_review_ids(reviews))
    assert same(read_result(spark, f"{base}/month"), R.late_share_by_month(orders))
