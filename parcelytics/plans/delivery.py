"""Jobs over orders and reviews: the orders_transformed table, lateness
features, and the reports and dashboard built on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery as D
from ..operators import payments as P
from ..operators import reports as R
from ..operators.review_words import late_review_words as compare_words
from ..operators.survival import delivery_time_curve as delivery_curve
from ..schemas import ORDER_COLUMNS, REPORT_ORDER, TABLES
from ..sources import replace_table
from ..sources.scratch import ScratchTables
from .common import RawTables, fetched, output_dir, store_reports


@dataclass
class OrdersTransformedResult:
    table: DataFrame              # the stored table, read back
    rows_written: int
    late_counts: DataFrame        # rows per is_late value, NULL included
    score_by_lateness: DataFrame  # mean review score per non-NULL is_late


def build_orders_transformed(spark: SparkSession, root: str, target: str | None = None) -> OrdersTransformedResult:
    """Build orders_transformed from the raw orders and reviews and replace
    the stored table with it."""
    t = RawTables(spark, root)
    df = D.orders_transformed(t["shop_orders"], t["order_reviews"])
    stored, n = replace_table(df, target or output_dir(spark, root, "orders_transformed"))
    totals = fetched(R.lateness_totals(stored))
    reports = store_reports(spark, root, "orders_transformed", {
        "late_counts": totals.select("is_late", "order_count").orderBy(F.desc("order_count")),
        "score_by_lateness": R.score_by_lateness_of(totals),
        "rows_written": spark.createDataFrame([(n,)], "row_count long")})
    return OrdersTransformedResult(stored, n, reports["late_counts"], reports["score_by_lateness"])


def orders_transformed(spark: SparkSession, root: str) -> DataFrame:
    return build_orders_transformed(spark, root).table


def orders_transformed_plan(spark: SparkSession, root: str) -> DataFrame:
    """The orders_transformed rows as a lazy plan, without storing them."""
    t = RawTables(spark, root)
    return D.orders_transformed(t["shop_orders"], t["order_reviews"])


def scored_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lateness and review score only. Reports on scores start
    here, so that no review text is read or shuffled."""
    t = RawTables(spark, root)
    reviews = t["order_reviews"].select(R.SCORE_COLUMNS)
    score = D.first_review_per_order(D.dedup_review_ids(reviews)).select("order_id", "review_score")
    return D.with_delivery_features(t["shop_orders"].select(ORDER_COLUMNS)).join(score, "order_id", "left")


def _orders(spark, root) -> DataFrame:
    return RawTables(spark, root)["shop_orders"]


def orders_row_count(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def filter_delivered(spark: SparkSession, root: str) -> DataFrame:
    return D.filter_delivered(_orders(spark, root))


def late_flag(spark: SparkSession, root: str) -> DataFrame:
    return D.with_late_flag(_orders(spark, root)).select("order_id", "order_status", "is_late")


def late_label(spark: SparkSession, root: str) -> DataFrame:
    return D.with_late_label(D.filter_delivered(_orders(spark, root))).select("order_id", "is_late")


def delivery_delay_days(spark: SparkSession, root: str) -> DataFrame:
    return D.with_delivery_delay(_orders(spark, root)).select("order_id", "delivery_delay_days")


def estimated_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    return D.with_estimated_delivery_days(_orders(spark, root)).select("order_id", "estimated_delivery_days")


def purchase_calendar(spark: SparkSession, root: str) -> DataFrame:
    return D.with_purchase_calendar(_orders(spark, root)).select("order_id", "purchase_dayofweek",
                                                                 "purchase_month")


def delivery_status_label(spark: SparkSession, root: str) -> DataFrame:
    return D.with_status_label(D.with_late_flag(_orders(spark, root))).select("order_id", "delivery_status")


def dedup_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_review_ids(RawTables(spark, root)["order_reviews"])


def first_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    return D.first_review_per_order(RawTables(spark, root)["order_reviews"])


def orders_with_review(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return D.orders_with_review(t["shop_orders"], t["order_reviews"])


def orders_with_all_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return D.orders_with_all_reviews(t["shop_orders"], t["order_reviews"])


def review_score_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    return R.review_score_by_lateness(scored_orders(spark, root))


def review_scores_all_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.review_scores_all_reviews(t["shop_orders"], t["order_reviews"])


def late_counts(spark: SparkSession, root: str) -> DataFrame:
    flagged = D.with_late_flag(_orders(spark, root).select(ORDER_COLUMNS))
    return R.late_counts(flagged)


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.delivery_kpis(scored_orders(spark, root))


def delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.delay_histogram(D.with_delivery_delay(_orders(spark, root)))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.preview_rows(orders_transformed_plan(spark, root))


def late_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.late_share_by_month(_orders(spark, root))


def late_share_by_promise_window(spark: SparkSession, root: str) -> DataFrame:
    return R.late_share_by_promise_window(_orders(spark, root))


def score_by_delay_days(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.score_by_delay_days(t["shop_orders"], t["order_reviews"])


def seller_late_rates(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.seller_late_rates(t["shop_orders"], t["order_items"])


def customer_state_late_rates(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.customer_state_late_rates(t["shop_orders"], t["customers"], t["order_reviews"])


def seller_review_impact(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.seller_review_impact(t["shop_orders"], t["order_items"], t["order_reviews"])


def late_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.late_share_by_category(t["shop_orders"], t["order_items"], t["products"], t["category_translation"])


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.late_delivery_causes(t["shop_orders"], t["order_items"])


def repeat_purchase_by_lateness(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return R.repeat_purchase_by_lateness(t["shop_orders"], t["customers"])


def payment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return P.payment_mismatches(t["shop_orders"], t["order_items"], t["order_payments"])


def delivery_time_curve(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return delivery_curve(t["shop_orders"], t["customers"], D.OPEN_STATUSES)


def late_review_words(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return compare_words(t["shop_orders"], t["order_reviews"])


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return R.table_shape(RawTables(spark, root).subset(REPORT_ORDER))


@dataclass
class DashboardData:
    score_by_status: DataFrame   # mean review score per delivery status
    shape: tuple[int, int]       # rows and columns of orders_transformed
    preview: DataFrame           # first five rows
    kpis: DataFrame              # headline figures
    histogram: DataFrame         # delay distribution


def dashboard_data(orders_transformed_table: DataFrame) -> DashboardData:
    """Everything the delivery dashboard draws, from a stored orders_transformed."""
    ot = orders_transformed_table
    totals = fetched(R.lateness_totals(ot))
    return DashboardData(
        score_by_status=R.score_by_status_of(totals),
        shape=(sum(r.order_count for r in totals.collect()), len(ot.columns)),
        preview=R.preview_rows(ot),
        kpis=R.delivery_kpis_of(totals),
        histogram=R.delay_histogram(ot),
    )


def delivery_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score per delivery status, the dashboard's chart. The other
    figures of the dashboard are stored beside it."""
    with ScratchTables(spark, output_dir(spark, root, "dashboard")) as tables:
        data = dashboard_data(tables.store(orders_transformed_plan(spark, root)))
        shape = spark.createDataFrame([data.shape], "row_count long, column_count long")
        return store_reports(spark, root, "delivery_dashboard", {
            "shape": shape, "preview": data.preview, "kpis": data.kpis, "histogram": data.histogram,
            "score_by_status": data.score_by_status})["score_by_status"]


# --- Reference SQL (DuckDB, raw tables registered as views by name) --------
# Each constant states what the query of the same name returns; tests compare
# the Spark result with it.

LATE_FLAG_EXPR = ("CASE WHEN order_status = 'delivered' THEN coalesce("
                  "order_delivered_customer_date > order_estimated_delivery_date, false) END")
LATE_LABEL_EXPR = "CAST(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS INTEGER)"


def whole_days_sql(start: str, end: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS INTEGER)"


DELAY_EXPR = whole_days_sql("order_estimated_delivery_date", "order_delivered_customer_date")
WINDOW_EXPR = whole_days_sql("order_purchase_timestamp", "order_estimated_delivery_date")
REVIEW_FIELDS_SQL = ("review_id, review_score, review_comment_title, review_comment_message, "
                     "review_creation_date, review_answer_timestamp")

# earliest created review per review id; remaining ties by the whole row
REVIEWS_BY_ID_CTE = """reviews_by_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date NULLS LAST,
      review_answer_timestamp NULLS LAST, order_id NULLS FIRST, review_score NULLS FIRST,
      review_comment_title NULLS FIRST, review_comment_message NULLS FIRST) AS rn
    FROM order_reviews) WHERE rn = 1)"""


def first_review_cte(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date NULLS LAST,
      review_answer_timestamp NULLS LAST, review_id NULLS FIRST, review_score NULLS FIRST,
      review_comment_title NULLS FIRST, review_comment_message NULLS FIRST) AS rn
    FROM {source}) WHERE rn = 1)"""


ORDERS_TRANSFORMED_CTE = f"""{REVIEWS_BY_ID_CTE},
{first_review_cte('reviews_by_id', 'one_review')},
ot AS (
  SELECT o.*, {LATE_FLAG_EXPR} AS is_late, {DELAY_EXPR} AS delivery_delay_days,
         r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
         r.review_creation_date, r.review_answer_timestamp
  FROM shop_orders o LEFT JOIN one_review r ON o.order_id = r.order_id)"""

ORDERS_TRANSFORMED_SQL = f"WITH {ORDERS_TRANSFORMED_CTE} SELECT * FROM ot"

ORDERS_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM shop_orders"

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

LATE_FLAG_SQL = f"SELECT order_id, order_status, {LATE_FLAG_EXPR} AS is_late FROM shop_orders"

LATE_LABEL_SQL = f"SELECT order_id, {LATE_LABEL_EXPR} AS is_late FROM shop_orders WHERE order_status = 'delivered'"

DELIVERY_DELAY_DAYS_SQL = f"SELECT order_id, {DELAY_EXPR} AS delivery_delay_days FROM shop_orders"

ESTIMATED_DELIVERY_DAYS_SQL = f"SELECT order_id, {WINDOW_EXPR} AS estimated_delivery_days FROM shop_orders"

PURCHASE_CALENDAR_SQL = """SELECT order_id,
  CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_dayofweek,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month
FROM shop_orders"""

DELIVERY_STATUS_LABEL_SQL = f"""SELECT order_id,
  CASE WHEN ({LATE_FLAG_EXPR}) THEN 'Late' WHEN NOT ({LATE_FLAG_EXPR}) THEN 'On Time' END AS delivery_status
FROM shop_orders"""

REVIEWS_BY_ID_SQL = f"WITH {REVIEWS_BY_ID_CTE} SELECT * FROM reviews_by_id"

FIRST_REVIEW_PER_ORDER_SQL = f"WITH {first_review_cte('order_reviews', 'one_review')} SELECT * FROM one_review"

ORDERS_WITH_ONE_REVIEW_SQL = f"""WITH {first_review_cte('order_reviews', 'one_review')}
SELECT o.*, {', '.join('r.' + c for c in REVIEW_FIELDS_SQL.split(', '))}
FROM shop_orders o LEFT JOIN one_review r ON o.order_id = r.order_id"""

ORDERS_WITH_ALL_REVIEWS_SQL = f"""SELECT o.*, {', '.join('r.' + c for c in REVIEW_FIELDS_SQL.split(', '))}
FROM shop_orders o LEFT JOIN order_reviews r ON o.order_id = r.order_id"""

SCORE_BY_LATENESS_SQL = f"""WITH {ORDERS_TRANSFORMED_CTE}
SELECT is_late, count(*) AS order_count, avg(CAST(review_score AS DOUBLE)) AS avg_review_score
FROM ot WHERE is_late IS NOT NULL GROUP BY is_late"""

ALL_REVIEWS_SCORE_BY_LATENESS_SQL = f"""SELECT is_late, avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score
FROM (SELECT order_id, {LATE_FLAG_EXPR} AS is_late FROM shop_orders) o
LEFT JOIN order_reviews r ON o.order_id = r.order_id
WHERE is_late IS NOT NULL GROUP BY is_late"""

LATE_COUNTS_SQL = f"""SELECT is_late, count(*) AS order_count
FROM (SELECT {LATE_FLAG_EXPR} AS is_late FROM shop_orders) GROUP BY is_late"""

DELIVERY_KPIS_SQL = f"""WITH {ORDERS_TRANSFORMED_CTE}
SELECT count(*) AS total_orders,
  100.0 * count(*) FILTER (WHERE is_late) / count(*) AS late_pct_all,
  100.0 * count(*) FILTER (WHERE is_late) / nullif(count(is_late), 0) AS late_pct_delivered,
  avg(CAST(review_score AS DOUBLE)) FILTER (WHERE NOT is_late) AS avg_score_on_time,
  avg(CAST(review_score AS DOUBLE)) FILTER (WHERE is_late) AS avg_score_late,
  avg(CAST(review_score AS DOUBLE)) FILTER (WHERE NOT is_late)
    - avg(CAST(review_score AS DOUBLE)) FILTER (WHERE is_late) AS score_gap
FROM ot"""

DASHBOARD_SCORE_BY_STATUS_SQL = f"""WITH {ORDERS_TRANSFORMED_CTE}
SELECT CASE WHEN is_late THEN 'Late' ELSE 'On Time' END AS delivery_status,
       avg(CAST(review_score AS DOUBLE)) AS avg_review_score
FROM ot WHERE is_late IS NOT NULL GROUP BY 1"""

PREVIEW_ROWS_SQL = f"WITH {ORDERS_TRANSFORMED_CTE} SELECT * FROM ot ORDER BY order_id LIMIT 5"

DELAY_HISTOGRAM_SQL = f"""WITH v AS (SELECT {DELAY_EXPR} AS d FROM shop_orders),
b AS (SELECT min(d) AS lo, greatest(1, CAST(ceil((max(d) - min(d) + 1) / 50.0) AS BIGINT)) AS width
      FROM v WHERE d IS NOT NULL)
SELECT CAST(lo + floor((d - lo) / width) * width AS INTEGER) AS bin_start,
       CAST(lo + floor((d - lo) / width) * width + width AS INTEGER) AS bin_end,
       count(*) AS row_count
FROM v, b WHERE d IS NOT NULL GROUP BY 1, 2"""

LATE_SHARE_BY_MONTH_SQL = f"""SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  count(*) AS delivered_orders, CAST(sum({LATE_LABEL_EXPR}) AS BIGINT) AS late_orders,
  CAST(sum({LATE_LABEL_EXPR}) AS DOUBLE) / count(*) AS late_share
FROM shop_orders WHERE order_status = 'delivered' GROUP BY 1, 2"""

LATE_SHARE_BY_PROMISE_WINDOW_SQL = f"""SELECT {WINDOW_EXPR} AS estimated_delivery_days,
  count(*) AS delivered_orders, CAST(sum({LATE_LABEL_EXPR}) AS BIGINT) AS late_orders,
  CAST(sum({LATE_LABEL_EXPR}) AS DOUBLE) / count(*) AS late_share
FROM shop_orders WHERE order_status = 'delivered' GROUP BY 1"""

REVIEW_TOTALS_CTE = f"""{REVIEWS_BY_ID_CTE},
per_order AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n
              FROM reviews_by_id GROUP BY order_id)"""

SCORE_BY_DELAY_DAYS_SQL = f"""WITH {REVIEW_TOTALS_CTE}
SELECT d AS delivery_delay_days, count(*) AS order_count,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count,
  CAST(sum(s) AS DOUBLE) / nullif(sum(n), 0) AS avg_review_score
FROM (SELECT order_id, {DELAY_EXPR} AS d FROM shop_orders WHERE order_status = 'delivered') o
LEFT JOIN per_order p ON o.order_id = p.order_id
WHERE d IS NOT NULL GROUP BY d"""

SELLER_LATE_RATES_SQL = f"""SELECT seller_id, count(*) AS delivered_orders, CAST(sum(l) AS BIGINT) AS late_orders,
  CAST(sum(l) AS DOUBLE) / count(*) AS late_share
FROM (SELECT i.seller_id, o.order_id, max({LATE_LABEL_EXPR}) AS l
      FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
      WHERE o.order_status = 'delivered' AND i.seller_id IS NOT NULL GROUP BY 1, 2)
GROUP BY seller_id"""

CUSTOMER_STATE_LATE_RATES_SQL = f"""WITH {REVIEW_TOTALS_CTE},
base AS (SELECT o.order_id, upper(trim(c.customer_state)) AS customer_state, {LATE_LABEL_EXPR} AS l
         FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
         WHERE o.order_status = 'delivered')
SELECT customer_state, count(*) AS delivered_orders, CAST(sum(l) AS BIGINT) AS late_orders,
  CAST(sum(l) AS DOUBLE) / count(*) AS late_share,
  CAST(sum(s) AS DOUBLE) / nullif(sum(n), 0) AS avg_review_score
FROM base LEFT JOIN per_order p ON base.order_id = p.order_id GROUP BY customer_state"""

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(TABLES[name].columns)} AS INTEGER) "
    f"AS column_count FROM {name}" for name in REPORT_ORDER)

PAYMENT_MISMATCHES_SQL = """WITH charged AS (
  SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS charged
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
paid AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM order_payments GROUP BY order_id),
totals AS (SELECT order_id, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid
           FROM charged FULL JOIN paid USING (order_id))
SELECT t.order_id, o.order_status, charged, paid, paid - charged AS difference
FROM totals t LEFT JOIN shop_orders o ON t.order_id = o.order_id WHERE charged <> paid"""

REPEAT_PURCHASE_BY_LATENESS_SQL = f"""WITH bought AS (
  SELECT o.*, c.customer_unique_id AS shopper FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id),
done AS (SELECT {LATE_LABEL_EXPR} = 1 AS is_late,
           EXISTS (SELECT 1 FROM bought n WHERE n.shopper = o.shopper AND n.order_id <> o.order_id
                   AND n.order_purchase_timestamp > o.order_delivered_customer_date) AS followed
         FROM bought o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT is_late, count(*) AS delivered_orders, count(*) FILTER (WHERE followed) AS followed_orders,
  count(*) FILTER (WHERE followed) / count(*) AS repeat_share
FROM done GROUP BY is_late"""

DELIVERY_TIME_CURVE_SQL = """WITH now AS (
  SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date)) AS at FROM shop_orders),
ended AS (
  SELECT upper(trim(c.customer_state)) AS customer_state, o.order_purchase_timestamp AS start,
         o.order_status = 'delivered' AS done, coalesce(o.order_delivered_customer_date, now.at) AS stop
  FROM shop_orders o JOIN customers c USING (customer_id), now
  WHERE (o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
     OR (o.order_status IN ('approved', 'created', 'invoiced', 'processing', 'shipped')
         AND o.order_delivered_customer_date IS NULL)),
counts AS (
  SELECT customer_state, CAST(floor(date_diff('microsecond', start, stop) / 86400000000.0) AS INTEGER) AS days,
         count(*) AS orders, count(*) FILTER (WHERE done) AS delivered
  FROM ended WHERE stop >= start GROUP BY ALL),
risk AS (
  SELECT *, CAST(sum(orders) OVER (PARTITION BY customer_state ORDER BY days DESC) AS BIGINT) AS at_risk FROM counts)
SELECT customer_state, days, at_risk, delivered,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS arrived_share
FROM risk WHERE delivered > 0"""

LATE_REVIEW_WORDS_SQL = f"""WITH {REVIEWS_BY_ID_CTE},
messages AS (
  SELECT r.order_id, nfc_normalize(lower(r.review_comment_message)) AS text, {LATE_LABEL_EXPR} AS late
  FROM reviews_by_id r JOIN shop_orders o ON r.order_id = o.order_id
  WHERE r.review_comment_message IS NOT NULL AND o.order_status = 'delivered'),
totals AS (
  SELECT count(DISTINCT order_id) FILTER (WHERE late = 1) AS late, count(DISTINCT order_id) FILTER (WHERE late = 0) AS other
  FROM messages),
words AS (
  SELECT DISTINCT order_id, late, unnest(regexp_extract_all(text, '\\p{{L}}[\\p{{L}}\\p{{M}}]*')) AS word FROM messages),
counts AS (
  SELECT word, count(*) FILTER (WHERE words.late = 1) AS late_orders, count(*) FILTER (WHERE words.late = 0) AS on_time_orders
  FROM words GROUP BY word)
SELECT word, late_orders, on_time_orders, late_orders / nullif(totals.late, 0) AS late_rate,
       on_time_orders / nullif(totals.other, 0) AS on_time_rate,
       late_orders / nullif(totals.late, 0) - on_time_orders / nullif(totals.other, 0) AS rate_gap
FROM counts, totals"""
