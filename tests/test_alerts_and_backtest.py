"""Alert thresholds by hand, and the backtest's split in time."""

import statistics
from decimal import Decimal

import pytest

from parcelytics.operators import evaluation as E
from parcelytics.plans import modeling
from parcelytics.plans.common import RawTables
from parcelytics.plans.features import featured_orders

from .helpers import ts


def test_alert_thresholds(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "is_late int, late_probability double")
    got = [tuple(r) for r in E.alert_thresholds(scored, (5, 50, 55, 95)).collect()]
    assert got == [(Decimal("0.05"), 4, 2, 0.5, 1.0), (Decimal("0.50"), 3, 2, 2 / 3, 1.0),
                   (Decimal("0.55"), 1, 1, 1.0, 0.5), (Decimal("0.95"), 0, 0, None, 0.0)]
    assert {r.recall for r in E.alert_thresholds(scored.where("is_late = 0")).collect()} == {None}


@pytest.mark.parametrize("days, cut", [([1, 2, 3, 4, 5], 4), ([1, 2, 2, 2, 2, 3], 2), ([7], 7), ([None], None)])
def test_purchase_cut(spark, days, cut):
    rows = spark.createDataFrame([(d and ts(f"1970-01-0{d}T00:00:00.000001"),) for d in days],
                                 "order_purchase_timestamp timestamp_ntz")
    assert modeling.purchase_cut(rows, 0.8) == (cut and (cut - 1) * 86_400_000_000 + 1)


def test_backtest_holds_out_the_latest_orders(spark, data_root):
    root = f"{data_root}/odd"
    result = modeling.backtest(spark, root, num_trees=5, max_depth=4)
    rows = featured_orders(RawTables(spark, root)).select("order_id", "order_purchase_timestamp", "distance_km").collect()
    dated = sorted(r.order_purchase_timestamp for r in rows if r.order_purchase_timestamp)
    cut = dated[-(-len(dated) * 4 // 5) - 1]
    later = {r.order_id for r in rows if r.order_purchase_timestamp and r.order_purchase_timestamp > cut}
    fill = statistics.median(float(r.distance_km) for r in rows if r.order_id not in later and r.distance_km is not None)
    got = result.predictions.collect()
    assert {r.order_id for r in got} == later and len(got) == len(later)
    assert {round(r.fill_value, 6) for r in got} == {round(fill, 6)}
    assert all(0 <= r.late_probability <= 1 and r.distance_km is not None for r in got)
    assert result.baseline.count() == 1 and result.report.where("label = 'accuracy'").first().support == len(later)
