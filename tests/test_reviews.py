"""Review de-duplication, attachment and the headline figures."""

import pytest

from parcelytics.operators import delivery as D
from parcelytics.operators import reports as R

from .helpers import frame, ts

BOUGHT, PROMISED = "2018-01-01 10:00:00", "2018-01-10 00:00:00"
ORDERS = [("o1", "delivered", "2018-01-09 18:00:00"), ("o2", "delivered", "2018-01-10 00:00:00"),
          ("o3", "delivered", "2018-01-10 09:00:00"), ("o4", "delivered", "2018-01-13 12:00:00"),
          ("o5", "delivered", None), ("o6", "canceled", "2018-01-12 00:00:00"),
          ("o7", "shipped", None), ("o8", None, "2018-01-11 00:00:00")]
# review, order, score, created
REVIEWS = [("r1", "o1", 5, "2018-01-11"), ("r1", "o2", 1, "2018-01-12"), ("r2", "o3", 3, "2018-01-11"),
           ("r3", "o3", 5, "2018-01-14"), ("r4", "o4", 1, "2018-01-14"), ("r5", "o5", 4, "2018-01-15"),
           ("r6", "o6", 1, "2018-01-15")]


@pytest.fixture(scope="module")
def tables(spark):
    orders = frame(spark, "shop_orders", [
        {"order_id": o, "customer_id": "c", "order_status": s, "order_purchase_timestamp": ts(BOUGHT),
         "order_delivered_customer_date": ts(d), "order_estimated_delivery_date": ts(PROMISED)}
        for o, s, d in ORDERS])
    reviews = frame(spark, "order_reviews", [
        {"review_id": r, "order_id": o, "review_score": s, "review_creation_date": ts(c + " 00:00:00")}
        for r, o, s, c in REVIEWS])
    return orders, reviews


def test_dedup_keeps_earliest(tables):
    _, reviews = tables
    kept = {r.review_id: r.order_id for r in D.dedup_review_ids(reviews).collect()}
    assert kept == {"r1": "o1", "r2": "o3", "r3": "o3", "r4": "o4", "r5": "o5", "r6": "o6"}


def test_dedup_keeps_whole_rows_and_nulls_last(spark):
    reviews = frame(spark, "order_reviews", [
        {"review_id": "x", "order_id": "a", "review_score": 1, "review_creation_date": None},
        {"review_id": "x", "order_id": "b", "review_score": 2, "review_creation_date": ts("2020-01-02 00:00:00")},
        {"review_id": "x", "order_id": "b", "review_score": 2, "review_creation_date": ts("2020-01-02 00:00:00")},
        {"review_id": "y", "order_id": "c", "review_score": None, "review_creation_date": None}])
    got = sorted((r.review_id, r.order_id, r.review_score) for r in D.dedup_review_ids(reviews).collect())
    assert got == [("x", "b", 2), ("y", "c", None)]


def test_orders_transformed_keeps_order_count(tables):
    orders, reviews = tables
    ot = D.orders_transformed(orders, reviews)
    assert ot.count() == 8 and ot.select("order_id").distinct().count() == 8
    assert ot.columns == D.ORDERS_TRANSFORMED_COLUMNS
    by_order = {r.order_id: r.review_id for r in ot.collect()}
    assert by_order["o2"] is None and by_order["o3"] == "r2"


def test_scores_and_kpis(tables):
    orders, reviews = tables
    ot = D.orders_transformed(orders, reviews)
    means = {r.is_late: r.avg_review_score for r in R.review_score_by_lateness(ot).collect()}
    assert means == {False: 4.5, True: 2.0}
    k = R.delivery_kpis(ot).first()
    assert k.total_orders == 8 and k.late_pct_all == 25.0 and k.late_pct_delivered == 40.0
    assert k.score_gap == 2.5


def test_all_reviews_repeat_orders(tables):
    orders, reviews = tables
    assert D.orders_with_all_reviews(orders, reviews).count() == 9
    means = {r.is_late: r.avg_review_score for r in R.review_scores_all_reviews(orders, reviews).collect()}
    assert means[True] == 3.0


def test_preview_is_whole_rows(tables):
    orders, reviews = tables
    ot = D.orders_transformed(orders, reviews)
    preview = R.preview_rows(ot)
    assert preview.count() == 5 and preview.exceptAll(ot).count() == 0
