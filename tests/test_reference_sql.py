"""Every query with a reference SQL statement gives the same rows as DuckDB
over the same tables."""

import pytest

from parcelytics.plans import delivery, features, geography, quality

from .helpers import assert_same_as_sql, duck

PAIRS = [
    (delivery.orders_transformed_plan, delivery.ORDERS_TRANSFORMED_SQL),
    (delivery.orders_row_count, delivery.ORDERS_ROW_COUNT_SQL),
    (delivery.filter_delivered, delivery.DELIVERED_ORDERS_SQL),
    (delivery.late_flag, delivery.LATE_FLAG_SQL),
    (delivery.late_label, delivery.LATE_LABEL_SQL),
    (delivery.delivery_delay_days, delivery.DELIVERY_DELAY_DAYS_SQL),
    (delivery.estimated_delivery_days, delivery.ESTIMATED_DELIVERY_DAYS_SQL),
    (delivery.purchase_calendar, delivery.PURCHASE_CALENDAR_SQL),
    (delivery.delivery_status_label, delivery.DELIVERY_STATUS_LABEL_SQL),
    (delivery.dedup_review_ids, delivery.REVIEWS_BY_ID_SQL),
    (delivery.first_review_per_order, delivery.FIRST_REVIEW_PER_ORDER_SQL),
    (delivery.orders_with_review, delivery.ORDERS_WITH_ONE_REVIEW_SQL),
    (delivery.orders_with_all_reviews, delivery.ORDERS_WITH_ALL_REVIEWS_SQL),
    (delivery.review_score_by_lateness, delivery.SCORE_BY_LATENESS_SQL),
    (delivery.review_scores_all_reviews, delivery.ALL_REVIEWS_SCORE_BY_LATENESS_SQL),
    (delivery.late_counts, delivery.LATE_COUNTS_SQL),
    (delivery.delivery_kpis, delivery.DELIVERY_KPIS_SQL),
    (delivery.delivery_dashboard, delivery.DASHBOARD_SCORE_BY_STATUS_SQL),
    (delivery.preview_rows, delivery.PREVIEW_ROWS_SQL),
    (delivery.delay_histogram, delivery.DELAY_HISTOGRAM_SQL),
    (delivery.late_share_by_month, delivery.LATE_SHARE_BY_MONTH_SQL),
    (delivery.late_share_by_promise_window, delivery.LATE_SHARE_BY_PROMISE_WINDOW_SQL),
    (delivery.score_by_delay_days, delivery.SCORE_BY_DELAY_DAYS_SQL),
    (delivery.seller_late_rates, delivery.SELLER_LATE_RATES_SQL),
    (delivery.customer_state_late_rates, delivery.CUSTOMER_STATE_LATE_RATES_SQL),
    (delivery.payment_mismatches, delivery.PAYMENT_MISMATCHES_SQL),
    (delivery.repeat_purchase_by_lateness, delivery.REPEAT_PURCHASE_BY_LATENESS_SQL),
    (delivery.table_shape, delivery.TABLE_SHAPE_SQL),
    (geography.zip_centroids, geography.ZIP_CENTROIDS_SQL),
    (geography.coord_in_bounds, geography.COORD_IN_BOUNDS_SQL),
    (geography.delivered_item_routes, geography.DELIVERED_ITEM_ROUTES_SQL),
    (geography.missing_delivery_dates, geography.MISSING_DELIVERY_DATES_SQL),
    (geography.attach_coordinates, geography.ROUTE_COORDINATES_SQL),
    (geography.shipment_distance_km, geography.ROUTE_DISTANCE_SQL),
    (geography.mask_invalid_distance, geography.MASKED_ROUTE_DISTANCE_SQL),
    (geography.invalid_coord_counts, geography.INVALID_COORD_COUNTS_SQL),
    (geography.longest_shipments, geography.LONGEST_SHIPMENTS_SQL),
    (geography.order_distance, geography.ORDER_DISTANCE_SQL),
    (geography.distance_summary, geography.DISTANCE_SUMMARY_SQL),
    (geography.late_share_by_lane, geography.LATE_SHARE_BY_LANE_SQL),
    (geography.delay_by_distance_band, geography.DELAY_BY_DISTANCE_BAND_SQL),
    (features.delivered_item_facts, features.DELIVERED_ITEM_FACTS_SQL),
    (features.order_rollup, features.ORDER_ROLLUP_SQL),
    (features.same_state_flag, features.SAME_STATE_SQL),
    (features.attach_distance_feature, features.ATTACH_DISTANCE_FEATURE_SQL),
    (features.impute_median_distance, features.IMPUTE_MEDIAN_DISTANCE_SQL),
    (features.order_features, features.ORDER_FEATURES_SQL),
    (quality.check_primary_keys, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.check_foreign_keys, quality.FOREIGN_KEY_ORPHANS_SQL),
    (quality.check_not_null, quality.REQUIRED_NULL_COUNTS_SQL),
    (quality.check_type_limits, quality.OVER_LENGTH_COUNTS_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.null_unmatched_category, quality.UNMATCHED_CATEGORY_NULLED_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("query, sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql(spark, root, con, query, sql):
    assert_same_as_sql(query(spark, root), con, sql)
