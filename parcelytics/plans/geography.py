"""Jobs over delivered item routes: zip centroids, coordinates, distances
and the geographic data-quality audit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo as G
from ..operators import reports as R
from ..operators.quality import null_profile
from ..operators.zip_areas import fill_zip_coordinates
from ..sources.scratch import ScratchTables
from .common import RawTables, materialize, output_dir, store_reports


def centroids(t: RawTables) -> DataFrame:
    return G.zip_centroids(t["geolocation"])


def routes_with_coordinates(t: RawTables) -> DataFrame:
    """Delivered item routes (products not required) with both ends' centroids."""
    return G.delivered_items(t["shop_orders"], t["customers"], t["order_items"], t["sellers"],
                             centroids=centroids(t))


def routes_with_distance(t: RawTables) -> DataFrame:
    return G.with_distance(routes_with_coordinates(t))


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return centroids(RawTables(spark, root))


def coord_in_bounds(spark: SparkSession, root: str) -> DataFrame:
    return G.coord_in_bounds(centroids(RawTables(spark, root)))


def delivered_item_routes(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return G.delivered_item_routes(t["shop_orders"], t["customers"], t["order_items"], t["sellers"])


def missing_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    routes = delivered_item_routes(spark, root)
    return (routes.where(F.col("order_delivered_customer_date").isNull())
                  .select("order_id", "order_item_id", "order_purchase_timestamp", "order_estimated_delivery_date"))


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return routes_with_coordinates(RawTables(spark, root)).select(
        "order_id", "order_item_id", "customer_zip_code_prefix", "seller_zip_code_prefix", *G.COORD_COLUMNS)


def shipment_distance_km(spark: SparkSession, root: str) -> DataFrame:
    return routes_with_distance(RawTables(spark, root)).select("order_id", "order_item_id", "distance_km")


def mask_invalid_distance(spark: SparkSession, root: str) -> DataFrame:
    return G.mask_invalid_distance(routes_with_distance(RawTables(spark, root))).select(
        "order_id", "order_item_id", "distance_km")


def invalid_coord_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.invalid_coord_counts(routes_with_coordinates(RawTables(spark, root)))


def longest_shipments(spark: SparkSession, root: str) -> DataFrame:
    return G.longest_shipments(routes_with_distance(RawTables(spark, root)))


def order_distance(spark: SparkSession, root: str) -> DataFrame:
    return G.order_distance(G.mask_invalid_distance(routes_with_distance(RawTables(spark, root))))


def _summary(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    routes = routes_with_distance(RawTables(spark, root)).select(*G.COORD_COLUMNS, "distance_km")
    if exact:  # several passes follow, so they read a written copy
        stages = materialize(G.raw_and_masked(routes), output_dir(spark, root, "route_distance_stages"))
    else:
        stages = G.raw_and_masked(routes)
    return G.distance_summary(stages, exact=exact)


def distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact summary; quartiles by distributed bucket refinement."""
    return _summary(spark, root, exact=True)


def approx_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same summary with sketch-based quartiles, one pass per stage."""
    return _summary(spark, root, exact=False)


@dataclass
class GeoQualityReport:
    order_distance: DataFrame           # one row per order: mean masked distance, late label
    route_nulls: DataFrame              # NULL count per route column
    missing_delivery_dates: DataFrame   # delivered routes without a delivery date
    distance_summary: DataFrame         # before and after masking
    longest_routes: DataFrame           # five longest before masking
    invalid_counts: DataFrame           # routes with a bad customer / seller end
    orders_without_distance: DataFrame  # their number


def geo_quality_report_job(spark: SparkSession, root: str) -> GeoQualityReport:
    """Audit route distances and roll them up per order.

    The route table is written once to the shared folder; the roll-up and the
    audits read their few columns from there, all at the same time, and are
    stored. Then the route table is removed.
    """
    folder = output_dir(spark, root, "geo_quality")
    with ScratchTables(spark, folder) as tables:
        routes = tables.store(routes_with_distance(RawTables(spark, root)))

        def per_order() -> DataFrame:
            return materialize(G.order_distance(G.mask_invalid_distance(routes)), f"{folder}/order_distance")

        with ThreadPoolExecutor(max_workers=1) as pool:
            order_distances = pool.submit(per_order)
            audits = store_reports(spark, root, "geo_quality_report", {
                "distance_summary": lambda: G.distance_summary(G.raw_and_masked(routes)),
                "route_nulls": null_profile({"routes": routes}),
                "missing_delivery_dates": routes.where(F.col("order_delivered_customer_date").isNull()).select(
                    "order_id", "order_item_id", "order_purchase_timestamp", "order_estimated_delivery_date"),
                "longest_routes": G.longest_shipments(routes),
                "invalid_counts": G.invalid_coord_counts(routes),
                "orders_without_distance": lambda: order_distances.result().where("distance_km IS NULL").agg(
                    F.count(F.lit(1)).alias("order_count"))})
        return GeoQualityReport(order_distances.result(), **audits)


def fill_missing_zip_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every customer and seller zip, if need be those of the
    smallest known area around it."""
    t = RawTables(spark, root)
    zips = t["customers"].select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).union(
        t["sellers"].select("seller_zip_code_prefix"))
    return fill_zip_coordinates(zips, centroids(t))


def late_share_by_lane(spark: SparkSession, root: str) -> DataFrame:
    """Late share per (seller state, customer state) lane of delivered orders."""
    t = RawTables(spark, root)
    routes = G.delivered_items(t["shop_orders"], t["customers"], t["order_items"], t["sellers"])
    return R.late_share_by_lane(routes)


def delay_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Late share and mean delay per 250 km band of order distance."""
    t = RawTables(spark, root)
    per_order = G.order_distance(G.mask_invalid_distance(routes_with_distance(t)))
    return R.delay_by_distance_band(per_order, t["shop_orders"])


def geo_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean masked distance and late label per order with route rows. The
    audits are stored beside it."""
    return geo_quality_report_job(spark, root).order_distance


# --- Reference SQL (DuckDB, raw tables registered as views by name) --------

CENTROIDS_CTE = """centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(CAST(geolocation_lat AS DOUBLE)) AS lat,
         avg(CAST(geolocation_lng AS DOUBLE)) AS lng, count(*) AS point_count
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)"""


def valid_sql(lat: str, lng: str) -> str:
    return f"coalesce({lat} BETWEEN -34 AND 6 AND {lng} BETWEEN -74 AND -32, false)"


def routes_cte(with_products: bool = False) -> str:
    products = "JOIN products p ON i.product_id = p.product_id" if with_products else ""
    measures = (", p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm"
                if with_products else "")
    return f"""{CENTROIDS_CTE},
items AS (SELECT DISTINCT * FROM order_items),
routes AS (
  SELECT o.order_id, i.order_item_id, o.order_purchase_timestamp, o.order_estimated_delivery_date,
         o.order_delivered_customer_date, o.order_status, c.customer_state, i.price, i.freight_value,
         s.seller_state, c.customer_zip_code_prefix, s.seller_zip_code_prefix{measures},
         cc.lat AS customer_lat, cc.lng AS customer_lng, sc.lat AS seller_lat, sc.lng AS seller_lng
  FROM shop_orders o
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN items i ON i.order_id = o.order_id
  JOIN sellers s ON i.seller_id = s.seller_id
  {products}
  LEFT JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
  LEFT JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
  WHERE o.order_status = 'delivered'),
hav AS (
  SELECT *, pow(sin((radians(seller_lat) - radians(customer_lat)) / 2), 2)
            + cos(radians(customer_lat)) * cos(radians(seller_lat))
              * pow(sin((radians(seller_lng) - radians(customer_lng)) / 2), 2) AS a
  FROM routes),
dist AS (SELECT * EXCLUDE (a), 12742.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km FROM hav),
masked AS (
  SELECT * REPLACE (CASE WHEN {valid_sql('customer_lat', 'customer_lng')}
                          AND {valid_sql('seller_lat', 'seller_lng')} THEN distance_km END AS distance_km)
  FROM dist)"""


ZIP_CENTROIDS_SQL = f"WITH {CENTROIDS_CTE} SELECT * FROM centroids"

COORD_IN_BOUNDS_SQL = f"""WITH {CENTROIDS_CTE}
SELECT zip_code_prefix, lat, lng, {valid_sql('lat', 'lng')} AS is_valid FROM centroids"""

DELIVERED_ITEM_ROUTES_SQL = f"""WITH {routes_cte()}
SELECT order_id, order_item_id, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date, order_status, customer_zip_code_prefix, seller_zip_code_prefix
FROM routes"""

MISSING_DELIVERY_DATES_SQL = f"""WITH {routes_cte()}
SELECT order_id, order_item_id, order_purchase_timestamp, order_estimated_delivery_date
FROM routes WHERE order_delivered_customer_date IS NULL"""

ROUTE_COORDINATES_SQL = f"""WITH {routes_cte()}
SELECT order_id, order_item_id, customer_zip_code_prefix, seller_zip_code_prefix,
       customer_lat, customer_lng, seller_lat, seller_lng FROM routes"""

ROUTE_DISTANCE_SQL = f"WITH {routes_cte()} SELECT order_id, order_item_id, distance_km FROM dist"

MASKED_ROUTE_DISTANCE_SQL = f"WITH {routes_cte()} SELECT order_id, order_item_id, distance_km FROM masked"

INVALID_COORD_COUNTS_SQL = f"""WITH {routes_cte()}
SELECT count(*) FILTER (WHERE NOT {valid_sql('customer_lat', 'customer_lng')}) AS bad_customer_routes,
       count(*) FILTER (WHERE NOT {valid_sql('seller_lat', 'seller_lng')}) AS bad_seller_routes
FROM routes"""

LONGEST_SHIPMENTS_SQL = f"""WITH {routes_cte()}
SELECT order_id, order_item_id, customer_zip_code_prefix, seller_zip_code_prefix,
       customer_lat, customer_lng, seller_lat, seller_lng, distance_km
FROM dist WHERE distance_km IS NOT NULL
ORDER BY distance_km DESC, order_id, order_item_id LIMIT 5"""

ORDER_DISTANCE_SQL = f"""WITH {routes_cte()}
SELECT order_id, avg(distance_km) AS distance_km,
       max(CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER))
         AS is_late
FROM masked GROUP BY order_id"""


def _summary_select(stage: str, source: str) -> str:
    return f"""SELECT '{stage}' AS stage, count(distance_km) AS count, avg(distance_km) AS mean,
       stddev_samp(distance_km) AS stddev, min(distance_km) AS min,
       quantile_cont(distance_km, 0.25) AS p25, quantile_cont(distance_km, 0.5) AS p50,
       quantile_cont(distance_km, 0.75) AS p75, max(distance_km) AS max FROM {source}"""


DISTANCE_SUMMARY_SQL = (f"WITH {routes_cte()} {_summary_select('raw', 'dist')} "
                        f"UNION ALL {_summary_select('masked', 'masked')}")

LATE_SHARE_BY_LANE_SQL = f"""WITH {routes_cte()},
per_order AS (
  SELECT upper(trim(seller_state)) AS seller_state, upper(trim(customer_state)) AS customer_state, order_id,
         max(CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER)) AS l
  FROM routes GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, count(*) AS delivered_orders, CAST(sum(l) AS BIGINT) AS late_orders,
       CAST(sum(l) AS DOUBLE) / count(*) AS late_share
FROM per_order GROUP BY 1, 2"""

DELAY_BY_DISTANCE_BAND_SQL = f"""WITH {routes_cte()},
per_order AS (
  SELECT order_id, avg(distance_km) AS distance_km,
         max(CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER))
           AS is_late
  FROM masked GROUP BY order_id),
banded AS (
  SELECT CAST(floor(p.distance_km / 250.0) * 250 AS INTEGER) AS band_start_km, p.is_late,
         CAST(floor(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date)
                    / 86400000000.0) AS INTEGER) AS delay
  FROM per_order p JOIN shop_orders o ON p.order_id = o.order_id)
SELECT band_start_km, band_start_km + 250 AS band_end_km, count(*) AS delivered_orders,
       CAST(sum(is_late) AS BIGINT) AS late_orders, CAST(sum(is_late) AS DOUBLE) / count(*) AS late_share,
       avg(CAST(delay AS DOUBLE)) AS avg_delay_days
FROM banded GROUP BY band_start_km"""

FILL_ZIP_COORDINATES_SQL = f"""WITH {CENTROIDS_CTE},
known AS (SELECT * FROM centroids WHERE {valid_sql("lat", "lng")}),
zips AS (
  SELECT customer_zip_code_prefix AS zip_code_prefix FROM customers WHERE customer_zip_code_prefix IS NOT NULL
  UNION SELECT seller_zip_code_prefix FROM sellers WHERE seller_zip_code_prefix IS NOT NULL),
sizes AS (SELECT unnest(range(1, 30)) AS size),
areas AS (
  SELECT substr(zip_code_prefix, 1, size) AS part, avg(lat) AS lat, avg(lng) AS lng
  FROM known, sizes WHERE size <= length(zip_code_prefix) GROUP BY part),
matches AS (
  SELECT z.zip_code_prefix, max_by(a, size) AS area
  FROM zips z, sizes JOIN areas a ON a.part = substr(z.zip_code_prefix, 1, size)
  WHERE size <= length(z.zip_code_prefix) GROUP BY z.zip_code_prefix)
SELECT z.zip_code_prefix, k.lat IS NOT NULL AS is_known,
       CASE WHEN k.lat IS NOT NULL THEN z.zip_code_prefix ELSE m.area.part END AS matched_prefix,
       coalesce(k.lat, m.area.lat) AS lat, coalesce(k.lng, m.area.lng) AS lng
FROM zips z LEFT JOIN known k USING (zip_code_prefix) LEFT JOIN matches m USING (zip_code_prefix)"""
