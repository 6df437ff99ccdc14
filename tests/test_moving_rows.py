"""Incremental merges equal a rebuild when rows move between months."""

import tempfile

import pytest

from parcelytics.operators import delivery as D
from parcelytics.plans.upsert import OrdersTransformedStore
from parcelytics.schemas import TABLES
from parcelytics.streaming import review_dedup_stream, run_to_completion
from parcelytics.streaming.jobs import read_reviews

from .helpers import frame, ts


def order(order_id, bought, delivered=None):
    return {"order_id": order_id, "order_status": "delivered" if delivered else "shipped",
            "order_purchase_timestamp": ts(bought), "order_delivered_customer_date": ts(delivered),
            "order_estimated_delivery_date": ts("2022-12-31")}


def review(order_id, created, score=3):
    return {"review_id": "r1", "order_id": order_id, "review_score": score, "review_creation_date": ts(created)}


def merged(spark, *batches):
    store = OrdersTransformedStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    for orders, reviews in batches:
        store.merge(frame(spark, "shop_orders", orders), frame(spark, "order_reviews", reviews))
    return store


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_review_leaves_its_month_and_its_order(spark):
    # r1 is first seen with o1 in May; an earlier copy names o2. When o1 comes, r1 is no longer its review.
    late, early = review("o1", "2022-05-01"), review("o2", "2022-03-01", 5)
    o1, o2 = order("o1", "2022-04-01", "2022-04-20"), order("o2", "2022-02-01", "2022-02-20")
    store = merged(spark, ([], [late]), ([o2], [early]), ([o1], []), ([o1], []))
    rebuilt = D.orders_transformed(frame(spark, "shop_orders", [o1, o2]), frame(spark, "order_reviews", [late, early]))
    assert same(store.current(), rebuilt)
    assert {r.order_id: r.review_score for r in store.current().collect()} == {"o1": None, "o2": 5}
    assert store.pool.read().count() == 1


def test_corrected_purchase_month_leaves_no_copy(spark):
    wrong, right = order("o1", "2022-04-01"), order("o1", "2022-06-01", "2022-06-20")
    rows = merged(spark, ([wrong], []), ([right], [])).current().collect()
    assert [(r.order_id, r.order_purchase_timestamp) for r in rows] == [("o1", ts("2022-06-01"))]


def test_two_versions_in_a_batch_keep_the_latest(spark):
    shipped, delivered = order("o1", "2022-04-01"), order("o1", "2022-04-01", "2022-04-20")
    for batch in ([shipped, delivered], [delivered, shipped]):
        assert [r.order_status for r in merged(spark, (batch, [])).current().collect()] == ["delivered"]


def test_unreadable_store_is_not_taken_for_an_empty_one(spark):
    store = merged(spark, ([order("o1", "2022-04-01")], []))
    with open(f"{store.table.path}/month_key=202204/part-broken.parquet", "wb") as f:
        f.write(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        store.merge(frame(spark, "shop_orders", [order("o2", "2022-04-02")]), frame(spark, "order_reviews", []))


def test_review_stream_drops_the_old_copy(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for row in (review("o1", "2022-05-01"), review("o2", "2022-03-01")):
        frame(spark, "order_reviews", [row]).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(TABLES["order_reviews"].schema).parquet(f"{base}/in")
        run_to_completion(review_dedup_stream(stream, f"{base}/out", f"{base}/progress"))
    assert [r.order_id for r in read_reviews(spark, f"{base}/out").collect()] == ["o2"]
