"""Jobs that build the order-level feature table for the lateness model."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as FE
from ..operators import geo as G
from ..operators.like_orders import lateness_score_gaps, with_overall_gap
from ..operators.reports import review_totals_per_order
from ..sources import query_tables, replace_table
from ..sources.scratch import ScratchTables
from .common import RawTables, materialize, output_dir
from .delivery import REVIEWS_BY_ID_CTE
from .geography import centroids, routes_cte, routes_with_distance


def item_rows(t: RawTables, statuses=None) -> DataFrame:
    """Item rows of the five-table join with masked item distances.

    ``statuses`` selects the orders; by default the delivered ones.
    """
    rows = G.delivered_items(t["shop_orders"], t["customers"], t["order_items"], t["sellers"], t["products"],
                             centroids=centroids(t), statuses=statuses)
    return G.mask_invalid_distance(G.with_distance(rows))


def rollup(t: RawTables, statuses=None) -> DataFrame:
    return FE.order_rollup(item_rows(t, statuses))


def delivered_item_facts(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return G.delivered_item_facts(t["shop_orders"], t["customers"], t["order_items"], t["sellers"],
                                  t["products"])


def order_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rollup(RawTables(spark, root))


def same_state_flag(spark: SparkSession, root: str) -> DataFrame:
    return rollup(RawTables(spark, root)).select("order_id", FE.same_state().alias("same_state"))


def attach_distance_feature(spark: SparkSession, root: str) -> DataFrame:
    """The roll-up's orders with the distance of the route audit attached.

    Both sides come out of a grouping by ``order_id``, so the join is
    co-partitioned and shuffles nothing more.
    """
    t = RawTables(spark, root)
    per_order = G.order_distance(G.mask_invalid_distance(routes_with_distance(t)))
    left = rollup(t).drop("distance_km")
    return left.join(per_order.select("order_id", "distance_km"), "order_id", "left").select("order_id",
                                                                                            "distance_km")


def _impute(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    r = materialize(rollup(RawTables(spark, root)).select("order_id", "distance_km"),
                    output_dir(spark, root, "rollup_distance"))
    fill = FE.median_fill_value(r, approx=approx)
    return FE.impute(r, fill).select("order_id", "distance_km", "fill_value")


def impute_median_distance(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, approx=False)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    return _impute(spark, root, approx=True)


@dataclass
class FeatureTable:
    table: DataFrame        # stored feature rows
    fill_value: float | None  # the distance used for orders without one
    rows_written: int


def featured_orders(t: RawTables, statuses=None) -> DataFrame:
    """Roll-up plus label and derived features, before imputation."""
    return FE.with_order_features(rollup(t, statuses))


def build_order_features(spark: SparkSession, root: str, target: str | None = None,
                         fill_value: float | None = None, approx_median: bool = False) -> FeatureTable:
    """Build and write the feature table.

    The un-imputed features are written first; the median is taken from the
    written files (no second run of the joins), then the imputed table is
    written. Pass ``fill_value`` to reuse a value fitted elsewhere.
    """
    target = target or f'{output_dir(spark, root, "order_features")}/{uuid.uuid4().hex}'
    with ScratchTables(spark, output_dir(spark, root, "order_features")) as tables:
        raw = tables.store(FE.order_features(featured_orders(RawTables(spark, root))))
        if fill_value is None:
            fill_value = FE.median_fill_value(raw, approx=approx_median)
        stored, rows = replace_table(FE.impute(raw, fill_value).select(FE.FEATURE_COLUMNS), target)
    return FeatureTable(stored, fill_value, rows)


def order_features(spark: SparkSession, root: str) -> DataFrame:
    return build_order_features(spark, root).table


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return FE.feature_matrix(build_order_features(spark, root).table)


def lateness_score_effect(spark: SparkSession, root: str) -> DataFrame:
    """The score gap between late and on-time orders among like orders, and
    over all groups of them."""
    t = RawTables(spark, root)
    groups = lateness_score_gaps(featured_orders(t), review_totals_per_order(t["order_reviews"]))
    return with_overall_gap(materialize(groups, output_dir(spark, root, "like_orders")))


# One row for each item of a delivered order, with its order, customer, product
# and seller: the source of the features as a SQL text. It is standard SQL, so it
# is its own reference.
DELIVERED_ITEMS_TEXT = """
SELECT o.order_id, o.order_purchase_timestamp, o.order_estimated_delivery_date, o.order_delivered_customer_date,
       o.order_status, c.customer_state, i.price, i.freight_value, p.product_weight_g, p.product_length_cm,
       p.product_height_cm, p.product_width_cm, s.seller_state, c.customer_zip_code_prefix, s.seller_zip_code_prefix
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id AND o.order_status = 'delivered'
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
JOIN products p ON i.product_id = p.product_id"""


def scan_query(spark: SparkSession, root: str, text: str = DELIVERED_ITEMS_TEXT) -> DataFrame:
    """The rows that a SQL text gives on the raw tables."""
    return query_tables(spark, root, text)


# --- Reference SQL (DuckDB, raw tables registered as views by name) --------

DELIVERED_ITEM_FACTS_SQL = f"""WITH {routes_cte(with_products=True)}
SELECT order_id, order_item_id, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date, order_status, customer_state, price, freight_value,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, seller_state,
       customer_zip_code_prefix, seller_zip_code_prefix
FROM routes"""

ROLLUP_CTE = f"""{routes_cte(with_products=True)},
rollup AS (
  SELECT order_id, any_value(order_purchase_timestamp) AS order_purchase_timestamp,
    any_value(order_estimated_delivery_date) AS order_estimated_delivery_date,
    any_value(order_delivered_customer_date) AS order_delivered_customer_date,
    any_value(order_status) AS order_status, any_value(customer_state) AS customer_state,
    min(seller_state) AS seller_state,
    CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS price,
    CAST(coalesce(sum(freight_value), 0) AS DECIMAL(20, 2)) AS freight_value,
    CAST(coalesce(sum(product_weight_g), 0) AS BIGINT) AS product_weight_g,
    CAST(coalesce(sum(product_length_cm), 0) AS BIGINT) AS product_length_cm,
    CAST(coalesce(sum(product_height_cm), 0) AS BIGINT) AS product_height_cm,
    CAST(coalesce(sum(product_width_cm), 0) AS BIGINT) AS product_width_cm,
    avg(distance_km) AS distance_km
  FROM masked GROUP BY order_id)"""

ORDER_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT * FROM rollup"

SAME_STATE_SQL = f"""WITH {ROLLUP_CTE}
SELECT order_id, CAST(coalesce(customer_state = seller_state, false) AS INTEGER) AS same_state FROM rollup"""

ATTACH_DISTANCE_FEATURE_SQL = f"""WITH {ROLLUP_CTE},
route_masked AS (
  SELECT r.order_id, avg(CASE WHEN coalesce(cc.lat BETWEEN -34 AND 6 AND cc.lng BETWEEN -74 AND -32, false)
                          AND coalesce(sc.lat BETWEEN -34 AND 6 AND sc.lng BETWEEN -74 AND -32, false)
                         THEN 12742.0 * asin(sqrt(CASE WHEN h.a > 1 THEN 1.0 ELSE h.a END)) END) AS distance_km
  FROM (SELECT o.order_id, c.customer_zip_code_prefix AS cz, s.seller_zip_code_prefix AS sz
        FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
        JOIN items i ON i.order_id = o.order_id JOIN sellers s ON i.seller_id = s.seller_id
        WHERE o.order_status = 'delivered') r
  LEFT JOIN centroids cc ON r.cz = cc.zip_code_prefix
  LEFT JOIN centroids sc ON r.sz = sc.zip_code_prefix
  CROSS JOIN LATERAL (SELECT pow(sin((radians(sc.lat) - radians(cc.lat)) / 2), 2)
     + cos(radians(cc.lat)) * cos(radians(sc.lat)) * pow(sin((radians(sc.lng) - radians(cc.lng)) / 2), 2) AS a) h
  GROUP BY r.order_id)
SELECT rollup.order_id, route_masked.distance_km
FROM rollup LEFT JOIN route_masked ON rollup.order_id = route_masked.order_id"""

IMPUTE_MEDIAN_DISTANCE_SQL = f"""WITH {ROLLUP_CTE},
fill AS (SELECT median(distance_km) AS fill_value FROM rollup)
SELECT order_id, coalesce(distance_km, fill_value) AS distance_km, fill_value FROM rollup, fill"""

ORDER_FEATURES_SQL = f"""WITH {ROLLUP_CTE},
fill AS (SELECT median(distance_km) AS fill_value FROM rollup)
SELECT order_id,
  CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER) AS is_late,
  CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
  product_weight_g, product_length_cm, product_height_cm, product_width_cm,
  CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0)
       AS INTEGER) AS estimated_delivery_days,
  CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  CAST(coalesce(customer_state = seller_state, false) AS INTEGER) AS same_state,
  coalesce(distance_km, fill_value) AS distance_km
FROM rollup, fill"""

MAJORITY_BASELINE_SQL = f"""WITH {ROLLUP_CTE},
labels AS (SELECT CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)
                       AS INTEGER) AS is_late FROM rollup),
counts AS (SELECT is_late, count(*) AS c FROM labels GROUP BY is_late)
SELECT CAST(arg_max(is_late, c * 2 - is_late) AS INTEGER) AS majority_class,
       max(c) / sum(c) AS accuracy FROM counts"""

LATENESS_SCORE_EFFECT_SQL = f"""WITH {ROLLUP_CTE}, {REVIEWS_BY_ID_CTE},
scores AS (SELECT order_id, avg(review_score) AS score FROM reviews_by_id WHERE review_score IS NOT NULL GROUP BY order_id),
orders_alike AS (
  SELECT CAST(CASE WHEN price >= 400 THEN 400 WHEN price >= 200 THEN 200 WHEN price >= 100 THEN 100
                   WHEN price >= 50 THEN 50 WHEN price >= 25 THEN 25 ELSE 0 END AS INTEGER) AS price_band,
         CAST(floor(distance_km / 250) * 250 AS INTEGER) AS distance_band,
         CAST(floor(floor(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0) / 7)
              AS INTEGER) AS promise_weeks,
         coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late, score
  FROM rollup JOIN scores USING (order_id)
  WHERE distance_km IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
groups AS (
  SELECT price_band, distance_band, promise_weeks, count(*) FILTER (WHERE late) AS late_orders,
         count(*) FILTER (WHERE NOT late) AS on_time_orders, avg(score) FILTER (WHERE late) AS avg_score_late,
         avg(score) FILTER (WHERE NOT late) AS avg_score_on_time
  FROM orders_alike GROUP BY ALL),
gaps AS (SELECT *, avg_score_on_time - avg_score_late AS score_gap FROM groups)
SELECT * FROM gaps
UNION ALL
SELECT NULL, NULL, NULL, coalesce(sum(late_orders), 0), coalesce(sum(on_time_orders), 0),
       sum(avg_score_late * late_orders) / sum(late_orders), sum(avg_score_on_time * late_orders) / sum(late_orders),
       sum(score_gap * late_orders) / sum(late_orders)
FROM gaps WHERE score_gap IS NOT NULL"""
