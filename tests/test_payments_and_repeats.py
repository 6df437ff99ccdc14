"""Payment differences and repeat purchases, against values worked out by hand."""

from decimal import Decimal

from parcelytics.operators import payments as P
from parcelytics.operators import reports as R

from .helpers import frame, ts


def test_payment_mismatches(spark):
    def item(order, number, price, freight):
        return {"order_id": order, "order_item_id": number, "price": price and Decimal(price),
                "freight_value": freight and Decimal(freight)}

    def payment(order, number, value):
        return {"order_id": order, "payment_sequential": number, "payment_value": value and Decimal(value)}

    orders = frame(spark, "shop_orders", [{"order_id": "short", "order_status": "shipped"}, {"order_id": "even"}])
    items = frame(spark, "order_items", [
        item("even", 1, "10.00", "1.50"), item("even", 1, "10.00", "1.50"), item("short", 1, "5.00", None),
        item("unpaid", 1, "2.00", "0.01"), item("free", 1, None, None)])
    payments = frame(spark, "order_payments", [
        payment("even", 1, "11.00"), payment("even", 2, "0.50"), payment("short", 1, "4.99"), payment("short", 2, None),
        payment("alone", 1, "3.00")])
    got = {r.order_id: (r.order_status, *map(str, tuple(r)[2:])) for r in P.payment_mismatches(orders, items, payments).collect()}
    assert got == {"short": ("shipped", "5.00", "4.99", "-0.01"), "unpaid": (None, "2.01", "0.00", "-2.01"),
                   "alone": (None, "0.00", "3.00", "3.00")}


def test_repeat_purchase_by_lateness(spark):
    def order(name, customer, bought, arrived, status="delivered"):
        return {"order_id": name, "customer_id": customer, "order_status": status, "order_purchase_timestamp": ts(bought),
                "order_delivered_customer_date": ts(arrived), "order_estimated_delivery_date": ts("2022-01-10")}

    customers = frame(spark, "customers", [
        {"customer_id": c, "customer_unique_id": shopper} for c, shopper in
        (("a1", "a"), ("a2", "a"), ("b1", "b"), ("c1", "c"), ("c2", "c"))])
    orders = frame(spark, "shop_orders", [
        order("1", "a1", "2022-01-01", "2022-01-12"), order("2", "a2", "2022-02-01", None, "canceled"),
        # delivered before its own purchase, which doesn't follow itself
        order("3", "b1", "2022-01-09", "2022-01-05"),
        order("4", "c1", "2022-01-09", "2022-01-05"), order("5", "c2", "2022-01-06", "2022-01-09"),
        order("6", "unknown", "2022-01-01", "2022-01-02")])
    got = {r.is_late: tuple(r)[1:] for r in R.repeat_purchase_by_lateness(orders, customers).collect()}
    assert got == {True: (1, 1, 1.0), False: (3, 1, 1 / 3)}
