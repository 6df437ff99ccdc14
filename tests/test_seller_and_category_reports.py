"""Reports on sellers, categories and causes, against values worked out by hand."""

import pytest

from parcelytics.operators import reports as R
from parcelytics.plans import delivery

from .helpers import frame, ts


@pytest.fixture(scope="module")
def orders(spark):
    def row(name, status, delivered, carrier="2022-01-04"):
        return {"order_id": name, "order_status": status, "order_purchase_timestamp": ts("2022-01-01"),
                "order_approved_at": ts("2022-01-02"), "order_delivered_carrier_date": ts(carrier),
                "order_delivered_customer_date": ts(delivered), "order_estimated_delivery_date": ts("2022-01-10")}

    return frame(spark, "shop_orders", [
        row("late", "delivered", "2022-01-12"), row("good", "delivered", "2022-01-08"),
        row("undated", "delivered", None), row("lost", "canceled", "2022-01-20")])


@pytest.fixture(scope="module")
def items(spark):
    def row(order, number, seller, product, limit="2022-01-03"):
        return {"order_id": order, "order_item_id": number, "seller_id": seller, "product_id": product,
                "shipping_limit_date": ts(limit)}

    return frame(spark, "order_items", [
        row("late", 1, "s1", "p1"), row("late", 1, "s1", "p1"), row("late", 2, "s1", "p2"),
        row("good", 1, "s1", "p1", "2022-01-05"), row("undated", 1, "s2", None), row("good", 2, None, "p3"),
        row("lost", 1, "s1", "p1")])


def test_seller_review_impact(spark, orders, items):
    def row(name, order, score):
        return {"review_id": name, "order_id": order, "review_score": score, "review_creation_date": ts("2022-02-01")}

    reviews = frame(spark, "order_reviews", [row("a", "late", 1), row("b", "late", 2), row("c", "good", 5), row("d", "good", None)])
    got = {r.seller_id: tuple(r)[1:] for r in R.seller_review_impact(orders, items, reviews).collect()}
    assert got == {"s1": (1, 1, 1.5, 5.0, 3.5), "s2": (0, 1, None, None, None)}


def test_late_share_by_category(spark, orders, items):
    products = frame(spark, "products", [{"product_id": "p1", "product_category_name": "a"},
                                         {"product_id": "p2", "product_category_name": "b"}, {"product_id": "p3"}])
    names = frame(spark, "category_translation", [
        {"product_category_name": "a", "product_category_name_english": "toys"}, {"product_category_name": "b"}])
    got = {r.category: tuple(r)[1:] for r in R.late_share_by_category(orders, items, products, names).collect()}
    assert got == {"toys": (2, 1, 0.5), None: (3, 1, 1 / 3)}


def test_late_delivery_causes(orders, items):
    got = {r.is_late: tuple(r)[1:] for r in R.late_delivery_causes(orders, items).collect()}
    assert got == {True: (1, 1.0, 2.0, 8.0, 1.0), False: (1, 1.0, 2.0, 4.0, 0.0)}


def test_score_reports_read_no_review_text(spark, small):
    for report in (delivery.delivery_kpis, delivery.review_score_by_lateness, delivery.score_by_delay_days,
                   delivery.customer_state_late_rates):
        assert "review_comment" not in report(spark, small)._jdf.queryExecution().executedPlan().toString()
