"""Words of review messages, compared between late and on-time orders."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import delivered, late_label
from .delivery import dedup_review_ids


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form, which Spark has no function for."""
    return pa.array([unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def order_words(messages: DataFrame) -> DataFrame:
    """The distinct words of each order's messages, in lower case. A word
    starts with a letter and runs over all letters and marks that follow."""
    lower = messages.withColumn("_text", F.lower("review_comment_message"))
    plain = ~F.col("_text").rlike(r"[^\x00-\x7F]")  # nothing to compose
    texts = lower.where(plain).unionByName(lower.where(~plain).withColumn("_text", composed("_text")))
    found = F.regexp_extract_all("_text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    return texts.select("order_id", "_late", F.explode(F.array_distinct(found)).alias("word")).distinct()


def late_review_words(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each word, the late and on-time delivered orders with it in a
    message, and their shares of all late and on-time orders with a message."""
    columns = ["review_id", "order_id", "review_comment_message", "review_creation_date", "review_answer_timestamp"]
    messages = (dedup_review_ids(reviews.select(columns)).where("review_comment_message IS NOT NULL")
                .select("order_id", "review_comment_message")
                .join(orders.where(delivered()).select("order_id", late_label().alias("_late")), "order_id"))
    late = F.col("_late") == 1
    totals = messages.select("order_id", "_late").distinct().agg(F.count_if(late), F.count_if(~late)).first()

    def rate(count: str, total: int):
        return F.try_divide(F.col(count).cast("double"), F.lit(float(total)))

    return (order_words(messages).groupBy("word")
            .agg(F.count_if(late).alias("late_orders"), F.count_if(~late).alias("on_time_orders"))
            .withColumns({"late_rate": rate("late_orders", totals[0]), "on_time_rate": rate("on_time_orders", totals[1])})
            .withColumn("rate_gap", F.col("late_rate") - F.col("on_time_rate")))
