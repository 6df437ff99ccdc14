"""Delivery time curve, like orders, zip areas, scrambled features, calibrated
chances, delay sketches and overdue alerts, against plain Python on small rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelytics.operators.calibration import calibrated, fit_calibration, reliability
from parcelytics.operators.importance import with_scrambled_features
from parcelytics.operators.like_orders import lateness_score_gaps, with_overall_gap
from parcelytics.operators.survival import delivery_time_curve
from parcelytics.operators.zip_areas import fill_zip_coordinates
from parcelytics.plans import delivery, features, geography
from parcelytics.plans.delay_sketches import MonthlyDelays
from parcelytics.streaming.alerts import MESSAGE, OverdueAlerts

from .helpers import assert_same_as_sql, duck, frame, ts


@pytest.mark.parametrize("job, sql", [
    (delivery.delivery_time_curve, delivery.DELIVERY_TIME_CURVE_SQL),
    (delivery.late_review_words, delivery.LATE_REVIEW_WORDS_SQL),
    (features.lateness_score_effect, features.LATENESS_SCORE_EFFECT_SQL),
    (features.scan_query, features.DELIVERED_ITEMS_TEXT),
    (geography.fill_missing_zip_coordinates, geography.FILL_ZIP_COORDINATES_SQL),
])
def test_jobs_match_their_sql(spark, data_root, job, sql):
    root = f"{data_root}/odd"
    assert_same_as_sql(job(spark, root), duck(root), sql)


def test_open_orders_count_in_the_delivery_curve(spark):
    days = [("delivered", 2), ("delivered", 5), ("shipped", None), ("delivered", 5)]
    orders = frame(spark, "shop_orders", [
        {"order_id": str(i), "customer_id": str(i), "order_status": status, "order_purchase_timestamp": ts("2022-01-01 12:00:00"),
         "order_delivered_customer_date": d and ts(f"2022-01-{1 + d:02} 13:00:00")} for i, (status, d) in enumerate(days)])
    customers = frame(spark, "customers", [{"customer_id": str(i), "customer_state": " sp"} for i in range(4)])
    rows = delivery_time_curve(orders, customers, ("shipped",)).orderBy("days").collect()
    # the open order has lasted five days so far, so it is at risk on both days
    assert [(r.customer_state, r.days, r.at_risk, r.delivered) for r in rows] == [("SP", 2, 4, 1), ("SP", 5, 3, 2)]
    assert [r.arrived_share for r in rows] == pytest.approx([0.25, 1 - 0.75 / 3])


def test_a_planted_effect_of_lateness_is_found(spark):
    rng = random.Random(1)
    rows, scores = [], []
    for i in range(4000):  # far orders are late more often and score lower by themselves; lateness costs one point
        far = rng.random() < 0.5
        late = int(rng.random() < (0.6 if far else 0.1))
        rows.append((str(i), late, 10.0, 900.0 if far else 100.0, 20))
        scores.append((str(i), 5 - 2 * far - late, 1))
    features_ = spark.createDataFrame(rows, "order_id string, is_late int, price double, distance_km double, estimated_delivery_days int")
    scores_ = spark.createDataFrame(scores, "order_id string, _score_sum long, _score_n long")
    overall = with_overall_gap(lateness_score_gaps(features_, scores_)).where("price_band IS NULL").first()
    assert overall.score_gap == pytest.approx(1.0)
    none = with_overall_gap(lateness_score_gaps(features_.where("is_late = 0"), scores_)).where("price_band IS NULL").first()
    assert (none.late_orders, none.on_time_orders, none.score_gap) == (0, 0, None)


def test_zips_take_the_smallest_known_area(spark):
    known = [("12345", -10.0, -50.0), ("12399", -20.0, -60.0), ("9", -5.0, -40.0), ("777", 50.0, 50.0)]
    centroids = spark.createDataFrame(known, "zip_code_prefix string, lat double, lng double")
    zips = spark.createDataFrame([(z,) for z in ("12345", "12346", "123", "19", "777", "", "98765", None, "19")], "zip_code_prefix string")
    got = {r.zip_code_prefix: (r.is_known, r.matched_prefix, r.lat, r.lng) for r in fill_zip_coordinates(zips, centroids).collect()}
    assert got == {"12345": (True, "12345", -10.0, -50.0), "12346": (False, "1234", -10.0, -50.0),
                   "123": (False, "123", -15.0, -55.0), "19": (False, "1", -15.0, -55.0), "777": (False, None, None, None),
                   "": (False, None, None, None), "98765": (False, "9", -5.0, -40.0)}


def test_scrambling_uses_every_value_once(spark):
    rows = spark.createDataFrame([(str(i), i % 2, float(i), 7) for i in range(500)], "order_id string, is_late int, x double, y int")
    got = defaultdict(dict)
    for r in with_scrambled_features(rows, ["x", "y"]).collect():
        got[r.feature][r.order_id] = (r.x, r.y)
    assert got[None] == {str(i): (float(i), 7) for i in range(500)} == got["y"]
    assert sorted(x for x, _ in got["x"].values()) == [float(i) for i in range(500)]
    assert sum(x == float(i) for i, (x, _) in got["x"].items()) < 10


def test_calibration_lowers_the_error_and_keeps_the_order(spark):
    rng = random.Random(3)
    rows = []
    for i in range(12000):
        chance = rng.random() ** 3
        rows.append((i, int(rng.random() < chance), chance ** 0.4))  # scores that overstate the chance
    scored = spark.createDataFrame(rows, "id int, is_late int, late_probability double")
    model = fit_calibration(scored.where("id < 6000"))
    tested = calibrated(model, scored.where("id >= 6000"))
    error = tested.agg(F.avg(F.pow(F.col("is_late") - F.col("late_probability"), 2)),
                       F.avg(F.pow(F.col("is_late") - F.col("raw_probability"), 2)),
                       F.avg("late_probability") - F.avg("is_late")).first()
    assert error[0] < error[1] - 0.02 and abs(error[2]) < 0.02
    chances = [r.late_probability for r in tested.orderBy("raw_probability").collect()]
    assert all(a <= b for a, b in zip(chances, chances[1:])) and 0 <= chances[0] and chances[-1] <= 1
    assert sum(r.order_count for r in reliability(tested).collect()) == 6000


def test_delay_sketches_stay_in_their_bound(spark, small, tmp_path):
    from parcelytics.sources import read_table
    orders, delays = read_table(spark, small, "shop_orders"), MonthlyDelays(spark, f"{tmp_path}/delays")
    for batch in (0, 1, 1, 0, 2):  # repeated batches count once
        delays.add(orders.where(F.pmod(F.xxhash64("order_id"), F.lit(3)) == batch), batch)
    values = defaultdict(list)
    for r in orders.where("order_status = 'delivered'").collect():
        if r.order_purchase_timestamp and r.order_estimated_delivery_date and r.order_delivered_customer_date:
            late = (r.order_delivered_customer_date - r.order_estimated_delivery_date).total_seconds() / 86400
            at = r.order_purchase_timestamp
            for key in ((at.year, at.month), (at.year, None), (None, None)):
                values[key].append(late)
    rows = delays.quantiles().collect()
    assert {(r.purchase_year, r.purchase_month): r.delivered_orders for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        group = sorted(values[r.purchase_year, r.purchase_month])
        for q, value in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days)):
            ranks = [i for i, v in enumerate(group, 1) if v == pytest.approx(value, abs=1e-9)]
            assert ranks and min(abs(i - q * len(group)) for i in ranks) <= 0.01 * len(group) + 1


def test_alerts_are_raised_once_and_withdrawn_when_disproved(spark, tmp_path):
    alerts = OverdueAlerts(spark, f"{tmp_path}/alerts")

    def take_in(batch, *messages):
        rows = [(i, ts(stamp), "c" if due else None, ts(due), ts(came)) for i, stamp, due, came in messages]
        alerts.take_in(spark.createDataFrame(rows, MESSAGE), batch)
        return {r.order_id for r in alerts.current().collect()}

    a, b = ("a", "2022-01-01 00:00:00", "2022-01-10 00:00:00", None), ("b", "2022-02-20 00:00:00", "2022-03-01 00:00:00", None)
    assert take_in(0, a) == set()
    assert take_in(1, b) == {"a"}  # the clock has passed a's promise
    assert take_in(1, b) == {"a"}  # the batch again, as after a restart
    late_news = ("a", "2022-01-09 00:00:00", "2022-01-10 00:00:00", "2022-01-09 00:00:00")
    assert take_in(2, late_news) == set()
    assert take_in(3, ("b", "2022-03-05 00:00:00", "2022-03-01 00:00:00", "2022-03-05 00:00:00")) == {"b"}
    assert sorted((r.batch, r.order_id, r.event) for r in alerts.log().collect()) == [
        (1, "a", "raised"), (2, "a", "withdrawn"), (3, "b", "raised")]
