"""End-to-end jobs return every output they promise, consistently."""

import tempfile

from pyspark.sql import functions as F

from parcelytics.plans import delivery, geography, quality
from parcelytics.sources import read_table, stored_table


def test_orders_transformed_job(spark, small):
    target = tempfile.mkdtemp(prefix="ot-", dir="/tmp") + "/orders_transformed"
    result = delivery.build_orders_transformed(spark, small, target)
    orders = read_table(spark, small, "shop_orders").count()
    assert result.rows_written == orders == stored_table(spark, target).count()
    assert sum(r.order_count for r in result.late_counts.collect()) == orders
    assert {r.is_late for r in result.score_by_lateness.collect()} <= {True, False}


def test_dashboard_data(spark, small):
    table = delivery.build_orders_transformed(spark, small).table
    data = delivery.dashboard_data(table)
    assert data.shape == (table.count(), 16)
    assert data.preview.count() == 5 and data.kpis.count() == 1
    non_null = table.where(F.col("delivery_delay_days").isNotNull()).count()
    assert sum(r.row_count for r in data.histogram.collect()) == non_null
    assert len(data.histogram.collect()) <= 50
    assert {r.delivery_status for r in data.score_by_status.collect()} <= {"Late", "On Time"}


def test_geo_quality_report_job(spark, small):
    report = geography.geo_quality_report_job(spark, small)
    per_order = report.order_distance
    assert report.orders_without_distance.first().order_count == per_order.where(F.col("distance_km").isNull()).count()
    assert {r.stage for r in report.distance_summary.collect()} == {"raw", "masked"}
    assert report.longest_routes.count() == 5
    columns = {r.column_name for r in report.route_nulls.collect()}
    assert {"distance_km", "customer_lat", "seller_lat"} <= columns
    assert report.invalid_counts.count() == 1
    assert report.missing_delivery_dates.where(F.col("order_id").isNull()).count() == 0


def test_constrained_load_outputs(spark, data_root):
    root = f"{data_root}/odd"
    target = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    summary = {r.table_name: r for r in quality.constrained_load(spark, root, target).collect()}
    assert len(summary) == 9
    for r in summary.values():
        assert r.rows_in == r.rows_loaded + r.rows_quarantined + r.rows_collapsed
    quarantined = quality.quarantined_rows(spark, target)
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "not_null", "too_long", "duplicate_key", "orphan_order_id", "orphan_product_id",
                       "orphan_seller_id", "orphan_customer_id", "orphan_product_category_name"}
    assert quarantined.count() == sum(r.rows_quarantined for r in summary.values())
    loaded_items = spark.read.parquet(f"{target}/tables/order_items").where(F.col("outcome") == "loaded")
    assert loaded_items.groupBy("order_id", "order_item_id").count().where(F.col("count") > 1).count() == 0
