"""Aggregate reports over orders, reviews and the derived orders table.

Each report is one grouped aggregation with map-side partial aggregation, so
a hot group (one seller, one month) is combined before it is shuffled.
Reviews are reduced per order *before* they meet the orders, which keeps the
join one-to-one and the shuffle small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import delivered, late_label, status_label
from .delivery import dedup_review_ids, with_delivery_delay, with_estimated_delivery_days, with_late_flag


def _share(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def lateness_totals(df: DataFrame, flag: str = "is_late") -> DataFrame:
    """Orders, scored orders and the sum of their scores per flag value, NULL
    included: at most three rows, from which the reports below follow."""
    score = F.col("review_score")
    return df.groupBy(flag).agg(F.count(F.lit(1)).alias("order_count"), F.count(score).alias("scored"),
                                F.sum(score).cast("long").alias("score_sum"))


def late_counts(df: DataFrame, flag: str = "is_late") -> DataFrame:
    """Rows per flag value, NULL included, largest first."""
    return (df.groupBy(flag).agg(F.count(F.lit(1)).alias("order_count"))
              .orderBy(F.desc("order_count")))


def review_score_by_lateness(df: DataFrame, flag: str = "is_late") -> DataFrame:
    """Order count and mean review score per non-NULL flag value."""
    return score_by_lateness_of(lateness_totals(df.where(F.col(flag).isNotNull()), flag), flag)


def score_by_lateness_of(totals: DataFrame, flag: str = "is_late") -> DataFrame:
    return totals.where(F.col(flag).isNotNull()).select(
        flag, "order_count", _share(F.col("score_sum"), F.col("scored")).alias("avg_review_score"))


def score_by_status_of(totals: DataFrame) -> DataFrame:
    """Mean review score per readable delivery status, for the dashboard chart."""
    return score_by_lateness_of(totals).select(status_label("is_late").alias("delivery_status"), "avg_review_score")


def delivery_kpis(df: DataFrame) -> DataFrame:
    """Headline figures of an orders_transformed table, in one pass."""
    return delivery_kpis_of(lateness_totals(df))


def delivery_kpis_of(totals: DataFrame) -> DataFrame:
    late = F.col("is_late")

    def total(column: str, *flags):
        return F.coalesce(F.sum(F.when(late.isin(*flags), F.col(column))), F.lit(0))

    agg = totals.agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("total_orders"),
        total("order_count", True).alias("_late"), total("order_count", True, False).alias("_known"),
        _share(total("score_sum", False), total("scored", False)).alias("avg_score_on_time"),
        _share(total("score_sum", True), total("scored", True)).alias("avg_score_late"))
    return agg.select(
        "total_orders",
        (F.lit(100.0) * _share(F.col("_late"), F.col("total_orders"))).alias("late_pct_all"),
        (F.lit(100.0) * _share(F.col("_late"), F.col("_known"))).alias("late_pct_delivered"),
        "avg_score_on_time", "avg_score_late",
        (F.col("avg_score_on_time") - F.col("avg_score_late")).alias("score_gap"),
    )


def delay_histogram(df: DataFrame, column: str = "delivery_delay_days", nbins: int = 50) -> DataFrame:
    """Counts in at most ``nbins`` equal integer-width bins, half open.

    Bins start at the minimum and have width ``ceil((max - min + 1) / nbins)``,
    so the maximum always falls inside the last bin. The range is one tiny
    aggregate; the counting is a grouped aggregation over the whole column.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bin_start int, bin_end int, row_count bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, math.ceil((hi - lo + 1) / nbins))
    start = F.lit(lo) + F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("long") * F.lit(width)
    return (values.groupBy(start.cast("int").alias("bin_start"))
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select("bin_start", (F.col("bin_start") + F.lit(width)).cast("int").alias("bin_end"),
                          "row_count")
                  .orderBy("bin_start"))


def preview_rows(df: DataFrame, n: int = 5, key: str = "order_id") -> DataFrame:
    """The first ``n`` rows by key: a distributed top-k, not a full sort."""
    return df.orderBy(key).limit(n)


def _delivered_with_late(orders: DataFrame) -> DataFrame:
    return orders.where(delivered()).withColumn("_late", late_label())


def late_share_by_month(orders: DataFrame) -> DataFrame:
    """Delivered and late orders per purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return (_delivered_with_late(orders)
            .groupBy(F.year(ts).alias("purchase_year"), F.month(ts).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("_late").cast("long").alias("late_orders"))
            .withColumn("late_share", _share(F.col("late_orders"), F.col("delivered_orders"))))


def late_share_by_promise_window(orders: DataFrame) -> DataFrame:
    """Delivered and late orders per promised window in whole days."""
    return (with_estimated_delivery_days(_delivered_with_late(orders))
            .groupBy("estimated_delivery_days")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("_late").cast("long").alias("late_orders"))
            .withColumn("late_share", _share(F.col("late_orders"), F.col("delivered_orders"))))


def seller_late_rates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders per seller and the share that arrived late.

    First one row per (seller, order) -- the join output is already
    partitioned by ``order_id``, so this needs no extra shuffle -- then a
    per-seller aggregation that is combined map-side, so a seller with a
    tenth of all items does not overload one task.
    """
    pairs = (_delivered_with_late(orders).select("order_id", "_late")
             .join(items.select("order_id", "seller_id").where(F.col("seller_id").isNotNull()), "order_id")
             .groupBy("seller_id", "order_id").agg(F.max("_late").alias("_late")))
    return (pairs.groupBy("seller_id")
                 .agg(F.count(F.lit(1)).alias("delivered_orders"),
                      F.sum("_late").cast("long").alias("late_orders"))
                 .withColumn("late_share", _share(F.col("late_orders"), F.col("delivered_orders"))))


SCORE_COLUMNS = ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"]


def review_totals_per_order(reviews: DataFrame) -> DataFrame:
    """Sum and count of non-NULL scores per order, over reviews de-duplicated by id."""
    score = F.col("review_score")
    return (dedup_review_ids(reviews.select(SCORE_COLUMNS))
            .groupBy("order_id")
            .agg(F.sum(score).cast("long").alias("_score_sum"), F.count(score).alias("_score_n")))


def score_by_delay_days(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, reviews and mean score per delivery delay of delivered orders."""
    base = (with_delivery_delay(orders.where(delivered()))
            .where(F.col("delivery_delay_days").isNotNull())
            .select("order_id", "delivery_delay_days"))
    joined = base.join(review_totals_per_order(reviews), "order_id", "left")
    return (joined.groupBy("delivery_delay_days")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       F.coalesce(F.sum("_score_n"), F.lit(0)).cast("long").alias("review_count"),
                       F.sum("_score_sum").alias("_s"))
                  .select("delivery_delay_days", "order_count", "review_count",
                          _share(F.col("_s"), F.col("review_count")).alias("avg_review_score")))


def customer_state_late_rates(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Late share and mean review score per normalised customer state."""
    state = F.upper(F.trim(F.col("customer_state")))
    base = (_delivered_with_late(orders).select("order_id", "customer_id", "_late")
            .join(customers.select("customer_id", state.alias("customer_state")), "customer_id"))
    joined = base.join(review_totals_per_order(reviews), "order_id", "left")
    return (joined.groupBy("customer_state")
                  .agg(F.count(F.lit(1)).alias("delivered_orders"),
                       F.sum("_late").cast("long").alias("late_orders"),
                       F.sum("_score_sum").alias("_s"), F.sum("_score_n").alias("_n"))
                  .select("customer_state", "delivered_orders", "late_orders",
                          _share(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                          _share(F.col("_s"), F.col("_n")).alias("avg_review_score")))


def seller_review_impact(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each seller's late and on-time delivered orders and the mean score over
    all reviews of either kind; the gap is what a late delivery costs. An
    order counts once for each of its sellers."""
    sold = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    joined = (_delivered_with_late(orders).select("order_id", "_late").join(sold, "order_id")
              .join(review_totals_per_order(reviews), "order_id", "left"))

    def total(column: str, late: int):
        return F.sum(F.when(F.col("_late") == late, F.col(column)))

    return (joined.groupBy("seller_id")
                  .agg(F.count_if(F.col("_late") == 1).alias("late_orders"),
                       F.count_if(F.col("_late") == 0).alias("on_time_orders"),
                       _share(total("_score_sum", 1), total("_score_n", 1)).alias("avg_score_late"),
                       _share(total("_score_sum", 0), total("_score_n", 0)).alias("avg_score_on_time"))
                  .withColumn("score_gap", F.col("avg_score_on_time") - F.col("avg_score_late")))


def late_share_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                           translation: DataFrame) -> DataFrame:
    """Delivered and late items per English category name. Items without a
    product, category or translation are one group with a NULL category."""
    names = translation.select("product_category_name", F.col("product_category_name_english").alias("category"))
    return (items.distinct().select("order_id", "product_id")
            .join(_delivered_with_late(orders).select("order_id", "_late"), "order_id")
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .join(names, "product_category_name", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("delivered_items"), F.sum("_late").cast("long").alias("late_items"))
            .withColumn("late_share", _share(F.col("late_items"), F.col("delivered_items"))))


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean days that late and on-time orders spend on approval, with the
    seller and in transit, and the share handed to the carrier after the last
    shipping limit of their items. Orders without all four dates are left out."""
    steps = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date"]
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("_limit"))
    rows = _delivered_with_late(orders).dropna(subset=steps).join(limits, "order_id", "left")

    def mean_days(start: str, end: str):
        return F.avg(F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(86_400_000_000.0))

    return (rows.groupBy((F.col("_late") == 1).alias("is_late"))
                .agg(F.count(F.lit(1)).alias("order_count"),
                     mean_days(steps[0], steps[1]).alias("avg_approval_days"),
                     mean_days(steps[1], steps[2]).alias("avg_handling_days"),
                     mean_days(steps[2], steps[3]).alias("avg_transit_days"),
                     F.avg((F.col(steps[2]) > F.col("_limit")).cast("int")).alias("missed_handover_share")))


def review_scores_all_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score per late flag counting every review row of an order.

    Equivalent to averaging over the left join of orders to all reviews, but
    the reviews are summed per order first so no row is multiplied.
    """
    score = F.col("review_score")
    per_order = reviews.groupBy("order_id").agg(F.sum(score).cast("long").alias("_s"),
                                                F.count(score).alias("_n"))
    flagged = with_late_flag(orders.select("order_id", "order_status", "order_delivered_customer_date",
                                           "order_estimated_delivery_date"))
    return (flagged.where(F.col("is_late").isNotNull())
                   .join(per_order, "order_id", "left")
                   .groupBy("is_late")
                   .agg(_share(F.sum("_s"), F.sum("_n")).alias("avg_review_score")))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table, one scan each, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count",
                       F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_share_by_lane(routes: DataFrame) -> DataFrame:
    """Delivered orders and late share per shipping lane (seller state to
    customer state, trimmed and upper-cased; NULL is its own state).

    An order counts once per lane however many items travel it. The route
    rows arrive partitioned by ``order_id``, so the per-(lane, order) step
    needs no shuffle and the per-lane step is combined map-side.
    """
    def norm(c):
        return F.upper(F.trim(F.col(c)))
    per_order = (routes.select("order_id", norm("seller_state").alias("seller_state"),
                               norm("customer_state").alias("customer_state"), late_label().alias("_late"))
                 .groupBy("seller_state", "customer_state", "order_id").agg(F.max("_late").alias("_late")))
    return (per_order.groupBy("seller_state", "customer_state")
                     .agg(F.count(F.lit(1)).alias("delivered_orders"),
                          F.sum("_late").cast("long").alias("late_orders"))
                     .withColumn("late_share", _share(F.col("late_orders"), F.col("delivered_orders"))))


def delay_by_distance_band(order_distance: DataFrame, orders: DataFrame, band_km: int = 250) -> DataFrame:
    """Late share and mean delay per band of shipping distance.

    ``order_distance`` has one row per delivered order with its mean masked
    route distance and late label; orders without a distance form the NULL
    band. Both inputs are keyed by ``order_id``, so the join is one-to-one.
    """
    delay = with_delivery_delay(orders.select("order_id", "order_estimated_delivery_date",
                                              "order_delivered_customer_date"))
    band = (F.floor(F.col("distance_km") / F.lit(float(band_km))) * F.lit(band_km)).cast("int")
    return (order_distance.join(delay.select("order_id", "delivery_delay_days"), "order_id")
            .groupBy(band.alias("band_start_km"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum("is_late").cast("long").alias("late_orders"),
                 F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"))
            .select("band_start_km", (F.col("band_start_km") + F.lit(band_km)).alias("band_end_km"),
                    "delivered_orders", "late_orders",
                    _share(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                    "avg_delay_days"))


def repeat_purchase_by_lateness(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders whose shopper bought again after the delivery,
    for late and on-time orders.

    Only each shopper's latest purchase matters. An order that is itself the
    latest one has no other after it, unless its delivery is dated before its
    purchase; then the latest of the shopper's other orders decides.
    """
    bought = orders.join(customers.select("customer_id", F.col("customer_unique_id").alias("shopper")), "customer_id")
    purchase = F.struct(F.col("order_purchase_timestamp").alias("at"), F.col("order_id").alias("id"))
    dated = bought.where("order_purchase_timestamp IS NOT NULL").select("shopper", purchase.alias("purchase"))
    latest = dated.groupBy("shopper").agg(F.max("purchase").alias("latest"))
    others = dated.join(latest, "shopper").where("purchase.id != latest.id").groupBy("shopper").agg(
        F.max("purchase.at").alias("other"))
    done = bought.where(delivered() & F.col("order_delivered_customer_date").isNotNull()).select(
        "shopper", "order_id", F.col("order_delivered_customer_date").alias("arrived"),
        (late_label() == 1).alias("is_late"))
    next_at = F.when(F.col("latest.id") == F.col("order_id"), F.col("other")).otherwise(F.col("latest.at"))
    return (done.join(latest, "shopper", "left").join(others, "shopper", "left")
                .groupBy("is_late")
                .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(next_at > F.col("arrived")).alias("followed_orders"))
                .withColumn("repeat_share", _share(F.col("followed_orders"), F.col("delivered_orders"))))
