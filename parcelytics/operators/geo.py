"""Zip centroids, delivered item routes, shipping distance and its audit.

Plan shape (what keeps the shuffles few at scale):

* Centroids are one grouped average per zip, combined map-side, so a zip that
  holds a tenth of all points is reduced before the shuffle.
* Coordinates are attached to the *dimension* rows (customers, sellers) before
  they meet the item rows, so the items-sized intermediate is never shuffled
  by zip. The centroid table has one row per zip; AQE turns its joins into
  broadcasts when its measured size is under the threshold and splits a hot
  zip otherwise.
* Item rows meet sellers and products first and are then hash-partitioned by
  ``order_id`` once; de-duplication, the join with orders and any roll-up per
  order reuse that partitioning and its sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import COUNTRY_BOX, BoundingBox, delivered, haversine_km, in_bounds, late_label
from .quantiles import approx_quantile_column, grouped_exact_quantiles

ROUTE_COLUMNS = ["order_id", "order_item_id", "order_purchase_timestamp", "order_estimated_delivery_date",
                 "order_delivered_customer_date", "order_status", "customer_zip_code_prefix",
                 "seller_zip_code_prefix"]
FACT_COLUMNS = ["order_id", "order_item_id", "order_purchase_timestamp", "order_estimated_delivery_date",
                "order_delivered_customer_date", "order_status", "customer_state", "price", "freight_value",
                "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
                "seller_state", "customer_zip_code_prefix", "seller_zip_code_prefix"]
COORD_COLUMNS = ["customer_lat", "customer_lng", "seller_lat", "seller_lng"]
MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude (as doubles) and point count per exact zip string."""
    z = F.col("geolocation_zip_code_prefix")
    return (geolocation.where(z.isNotNull())
            .groupBy(z.alias("zip_code_prefix"))
            .agg(F.avg(F.col("geolocation_lat").cast("double")).alias("lat"),
                 F.avg(F.col("geolocation_lng").cast("double")).alias("lng"),
                 F.count(F.lit(1)).alias("point_count")))


def coord_in_bounds(centroids: DataFrame, box: BoundingBox = COUNTRY_BOX) -> DataFrame:
    return centroids.select("zip_code_prefix", "lat", "lng", in_bounds("lat", "lng", box).alias("is_valid"))


def _with_coords(dim: DataFrame, zip_col: str, prefix: str, centroids: DataFrame | None) -> DataFrame:
    if centroids is None:
        return dim
    c = centroids.select(F.col("zip_code_prefix").alias(zip_col), F.col("lat").alias(f"{prefix}_lat"),
                         F.col("lng").alias(f"{prefix}_lng"))
    return dim.join(c, zip_col, "left")


def delivered_items(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                    products: DataFrame | None = None, centroids: DataFrame | None = None,
                    statuses: Sequence[str] | None = None) -> DataFrame:
    """Delivered orders inner-joined to customers, unique items, sellers and,
    if given, products. With ``centroids`` both ends get coordinates.

    Item rows meet sellers and products first; they are then hash-partitioned
    by ``order_id`` once, and the de-duplication of exact repeats, the join
    with the orders and any later roll-up per order all reuse that
    partitioning (and its sort order), so the largest table is shuffled once
    by order instead of before and after the dimension joins.

    ``statuses`` replaces the delivered filter with an exact status list (for
    scoring orders that have not arrived yet).
    """
    wanted = delivered() if statuses is None else F.col("order_status").isin(list(statuses))
    o = orders.where(wanted).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", "order_status")
    c = _with_coords(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
                     "customer_zip_code_prefix", "customer", centroids)
    s = _with_coords(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"),
                     "seller_zip_code_prefix", "seller", centroids)
    item_cols = items.columns
    if statuses is not None:  # few orders are open, so drop the others' items first
        items = items.join(o.select("order_id"), "order_id", "left_semi")
    i = items.join(s, "seller_id")
    if products is not None:
        i = i.join(products.select("product_id", *MEASURES), "product_id")
    i = i.repartition("order_id").dropDuplicates(item_cols).drop("shipping_limit_date")
    return i.join(o.join(c, "customer_id"), "order_id")


def delivered_item_facts(orders, customers, items, sellers, products) -> DataFrame:
    return delivered_items(orders, customers, items, sellers, products).select(FACT_COLUMNS)


def delivered_item_routes(orders, customers, items, sellers) -> DataFrame:
    return delivered_items(orders, customers, items, sellers).select(ROUTE_COLUMNS)


def with_distance(routes: DataFrame) -> DataFrame:
    """Unmasked great-circle distance of each route."""
    return routes.withColumn("distance_km", haversine_km("customer_lat", "customer_lng",
                                                         "seller_lat", "seller_lng"))


def valid_ends(box: BoundingBox = COUNTRY_BOX):
    return in_bounds("customer_lat", "customer_lng", box), in_bounds("seller_lat", "seller_lng", box)


def mask_invalid_distance(routes: DataFrame, box: BoundingBox = COUNTRY_BOX) -> DataFrame:
    """Blank the distance unless both ends lie in ``box``; rows are kept."""
    ok_c, ok_s = valid_ends(box)
    return routes.withColumn("distance_km", F.when(ok_c & ok_s, F.col("distance_km")))


def invalid_coord_counts(routes: DataFrame, box: BoundingBox = COUNTRY_BOX) -> DataFrame:
    ok_c, ok_s = valid_ends(box)
    return routes.agg(F.count_if(~ok_c).alias("bad_customer_routes"),
                      F.count_if(~ok_s).alias("bad_seller_routes"))


def longest_shipments(routes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` routes with the largest unmasked distance (a top-k report)."""
    return (routes.where(F.col("distance_km").isNotNull())
                  .orderBy(F.desc("distance_km"), "order_id", "order_item_id")
                  .limit(k)
                  .select("order_id", "order_item_id", "customer_zip_code_prefix", "seller_zip_code_prefix",
                          *COORD_COLUMNS, "distance_km"))


def order_distance(routes: DataFrame) -> DataFrame:
    """Mean masked distance and 0/1 late label per order."""
    return (routes.groupBy("order_id")
                  .agg(F.avg("distance_km").alias("distance_km"), F.max(late_label()).alias("is_late")))


SUMMARY_COLUMNS = ["stage", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
QUARTILES = [0.25, 0.5, 0.75]


def distance_summary(stages: DataFrame, column: str = "distance_km", exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per ``stage``.

    ``stages`` holds a ``stage`` column and the values. The moments are one
    grouped aggregation; ``exact`` quartiles come from the distributed bucket
    refinement (all stages in the same passes), otherwise from
    ``percentile_approx`` in that same aggregation (rank error under
    n / 10,000). The result has one row per stage.
    """
    d = F.col(column).cast("double")
    moments = [F.count(d).alias("count"), F.avg(d).alias("mean"), F.stddev_samp(d).alias("stddev"),
               F.min(d).alias("min"), F.max(d).alias("max")]
    if not exact:
        agg = stages.groupBy("stage").agg(*moments, approx_quantile_column(column, QUARTILES).alias("q"))
        return agg.select("stage", "count", "mean", "stddev", "min",
                          *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])], "max")
    rows = stages.groupBy("stage").agg(*moments).collect()  # one row per stage
    quartiles = grouped_exact_quantiles(stages, "stage", column, QUARTILES,
                                        stats={r["stage"]: (r["count"], r["min"], r["max"]) for r in rows})
    spark = stages.sparkSession
    data = [(r["stage"], r["count"], r["mean"], r["stddev"], r["min"], *quartiles[r["stage"]], r["max"])
            for r in rows]
    return spark.createDataFrame(data, "stage string, count bigint, mean double, stddev double, min double, "
                                       "p25 double, p50 double, p75 double, max double")


def raw_and_masked(routes: DataFrame, box: BoundingBox = COUNTRY_BOX) -> DataFrame:
    """Each route's distance twice, as stage ``raw`` and stage ``masked``,
    from a single scan of the routes."""
    ok_c, ok_s = valid_ends(box)
    d = F.col("distance_km")
    pairs = F.array(F.struct(F.lit("raw").alias("stage"), d.alias("distance_km")),
                    F.struct(F.lit("masked").alias("stage"), F.when(ok_c & ok_s, d).alias("distance_km")))
    return routes.select(F.explode(pairs).alias("_p")).select("_p.stage", "_p.distance_km")
