"""Loading CSV exports of the raw tables into typed Parquet tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.delivery import orders_transformed
from ..schemas import LOAD_ORDER
from ..sources import read_csv_table, replace_table
from ..sources.csv import PLAIN, WITH_HEADER, CsvLayout
from .quality import constrained_load, loaded_table


def load_csv_tables(spark: SparkSession, csv_root: str, target: str, layout: CsvLayout = PLAIN) -> DataFrame:
    """Load ``<csv_root>/<table>`` for each of the nine tables, parents first.

    Values are bound by position to the declared schema; a value that does
    not parse as its type fails the load (FAILFAST). Each loaded table is
    written to ``<target>/<table>.parquet``. Returns one row per table with
    its loaded row and column counts.
    """
    parts = []
    for spec in LOAD_ORDER:
        df = read_csv_table(spark, f"{csv_root.rstrip('/')}/{spec.name}", spec.name, layout=layout)
        path = f"{target.rstrip('/')}/{spec.name}.parquet"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)  # ids take half the room of Spark's default
        stored = spark.read.parquet(path)
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(spec.name).alias("table_name"), "row_count",
                                   F.lit(len(stored.columns)).alias("column_count")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def rebuild_from_csv(spark: SparkSession, csv_root: str, target: str, layout: CsvLayout = WITH_HEADER) -> DataFrame:
    """Everything from CSV exports to the table of transformed orders.

    Under ``target``, ``raw`` holds the typed tables, ``checked`` those that
    meet the schema's constraints and the quarantined rows with their reasons,
    and ``orders_transformed`` the result, which is returned as stored.
    """
    target = target.rstrip("/")
    load_csv_tables(spark, csv_root, f"{target}/raw", layout)
    constrained_load(spark, f"{target}/raw", f"{target}/checked")
    orders, reviews = (loaded_table(spark, f"{target}/checked", name) for name in ("shop_orders", "order_reviews"))
    return replace_table(orders_transformed(orders, reviews), f"{target}/orders_transformed")[0]
