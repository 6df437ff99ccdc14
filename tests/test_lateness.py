"""Lateness flag, label, delay and calendar features on hand-built orders."""

import pytest
from pyspark.sql import functions as F

from parcelytics.operators import delivery as D
from parcelytics.operators import reports as R

from .helpers import frame, ts

BOUGHT, PROMISED = "2018-01-01 10:00:00", "2018-01-10 00:00:00"
# order, status, delivered at, expected is_late, expected delay
CASES = [
    ("o1", "delivered", "2018-01-09 18:00:00", False, -1),
    ("o2", "delivered", "2018-01-10 00:00:00", False, 0),
    ("o3", "delivered", "2018-01-10 09:00:00", True, 0),
    ("o4", "delivered", "2018-01-13 12:00:00", True, 3),
    ("o5", "delivered", None, False, None),
    ("o6", "canceled", "2018-01-12 00:00:00", None, 2),
    ("o7", "shipped", None, None, None),
    ("o8", None, "2018-01-11 00:00:00", None, 1),
    ("o9", "Delivered", "2018-01-12 00:00:00", None, 2),
    ("o10", "delivered ", "2018-01-12 00:00:00", None, 2),
]


@pytest.fixture(scope="module")
def orders(spark):
    return frame(spark, "shop_orders", [
        {"order_id": o, "customer_id": "c", "order_status": s, "order_purchase_timestamp": ts(BOUGHT),
         "order_delivered_customer_date": ts(d), "order_estimated_delivery_date": ts(PROMISED)}
        for o, s, d, _, _ in CASES])


def test_flag_and_delay(orders):
    got = {r.order_id: (r.is_late, r.delivery_delay_days)
           for r in D.with_delivery_features(orders).collect()}
    assert got == {o: (late, delay) for o, _, _, late, delay in CASES}


def test_label_is_never_null(orders):
    got = {r.order_id: r.is_late for r in D.with_late_label(D.filter_delivered(orders)).collect()}
    assert got == {"o1": 0, "o2": 0, "o3": 1, "o4": 1, "o5": 0}


def test_window_and_calendar(orders):
    row = D.with_purchase_calendar(D.with_estimated_delivery_days(orders)).first()
    assert (row.estimated_delivery_days, row.purchase_dayofweek, row.purchase_month) == (8, 0, 1)


def test_status_label(orders):
    got = {r.order_id: r.delivery_status for r in D.with_status_label(D.with_late_flag(orders)).collect()}
    assert got["o3"] == "Late" and got["o1"] == "On Time" and got["o6"] is None


def test_late_counts_keep_null(orders):
    got = {r.is_late: r.order_count for r in R.late_counts(D.with_late_flag(orders)).collect()}
    assert got == {False: 3, True: 2, None: 5}


def test_histogram_bins(orders, spark):
    hist = R.delay_histogram(D.with_delivery_delay(orders), nbins=2).collect()
    values = [r.delivery_delay_days for r in D.with_delivery_delay(orders).collect()
              if r.delivery_delay_days is not None]
    assert sum(r.row_count for r in hist) == len(values)
    assert len({r.bin_end - r.bin_start for r in hist}) == 1 and len(hist) <= 2
    assert hist[0].bin_start <= min(values) and hist[-1].bin_end > max(values)


def test_histogram_of_constant_column(spark):
    df = spark.range(5).select(F.lit(7).alias("delivery_delay_days"))
    assert [(r.bin_start, r.bin_end, r.row_count) for r in R.delay_histogram(df).collect()] == [(7, 8, 5)]
