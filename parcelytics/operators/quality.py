"""Schema constraints checked as Spark jobs, and the load-time cleaning.

The store's schema declares primary keys, foreign keys, NOT NULL columns and
string lengths. Parquet cannot enforce them, so these jobs report violations.
Every check is a grouped aggregation or an anti join on pre-aggregated values,
so a hot key (a seller holding a tenth of all items) is combined map-side
before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TABLES, TableSpec


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_unmatched_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Keep every product; a category with no exact translation becomes NULL.

    The English name is never substituted. The translation keys are a small
    fixed list, de-duplicated so the join can never multiply products.
    """
    keys = (translation.select("product_category_name").where(F.col("product_category_name").isNotNull())
                       .distinct().withColumn("_known", F.lit(True)))
    return (products.join(keys, "product_category_name", "left")
                    .withColumn("product_category_name",
                                F.when(F.col("_known"), F.col("product_category_name")))
                    .select(products.columns))


def _key_value(spec: TableSpec) -> Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in spec.primary_key])


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys (one row per key value held by several rows) and NULL
    key parts (one row per table) of every keyed table."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        if not spec.primary_key:
            continue
        keyed = df.select(*spec.primary_key)
        dup = (keyed.where(~_any_null(spec.primary_key))
                    .groupBy(*spec.primary_key).agg(F.count(F.lit(1)).alias("row_count"))
                    .where(F.col("row_count") > 1)
                    .select(F.lit(name).alias("table_name"), F.lit("duplicate").alias("violation"),
                            _key_value(spec).alias("key_value"), "row_count"))
        nulls = (keyed.agg(F.count_if(_any_null(spec.primary_key)).alias("row_count"))
                      .where(F.col("row_count") > 0)
                      .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("violation"),
                              F.lit(None).cast("string").alias("key_value"), "row_count"))
        parts += [dup, nulls]
    return _union(parts)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL references that name no parent key, with their row counts.

    The child is reduced to one row per referenced value first, so the anti
    join moves distinct values only and a hot value cannot skew it.
    """
    refs = (child.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("orphan_value")).agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_column).alias("orphan_value"))
    return refs.join(keys, "orphan_value", "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        for fk in TABLES[name].foreign_keys:
            if fk.parent not in tables:
                continue
            parts.append(orphan_counts(df, fk.column, tables[fk.parent], fk.parent_column)
                         .select(F.lit(name).alias("child_table"), F.lit(fk.column).alias("child_column"),
                                 F.col("orphan_value").cast("string").alias("orphan_value"), "row_count"))
    return _union(parts)


def _per_column(df: DataFrame, name: str, exprs: dict[str, Column], value_name: str,
                with_rows: bool = False) -> DataFrame:
    """One aggregation pass over ``df``, then one output row per column."""
    rows = [F.count(F.lit(1)).alias("row_count")] if with_rows else []
    agg = df.agg(*[e.alias(c) for c, e in exprs.items()], *rows)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value_name))
                                  for c in exprs]))
    tail = ["row_count"] if with_rows else []
    return (agg.select(F.lit(name).alias("table_name"), stacked.alias("_c"), *tail)
               .select("table_name", "_c.*", *tail))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column (NOT NULL or key part)."""
    parts = []
    for name, df in tables.items():
        cols = TABLES[name].required_columns
        if cols:
            parts.append(_per_column(df, name, {c: F.count_if(F.col(c).isNull()) for c in cols}, "null_count"))
    return _union(parts)


def check_type_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer (in characters) than each limited column's declared length."""
    parts = []
    for name, df in tables.items():
        limited = TABLES[name].limited_columns
        if not limited:
            continue
        counts = _per_column(df, name, {c.name: F.count_if(F.length(c.name) > c.max_length) for c in limited},
                             "over_limit_count")
        lengths = df.sparkSession.createDataFrame([(name, c.name, c.max_length) for c in limited],
                                                  "table_name string, column_name string, max_length int")
        parts.append(counts.join(F.broadcast(lengths), ["table_name", "column_name"])
                           .select("table_name", "column_name", "max_length", "over_limit_count"))
    return _union(parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column and the table's row count."""
    parts = []
    for name, df in tables.items():
        exprs = {c: F.count_if(F.col(c).isNull()) for c in df.columns}
        parts.append(_per_column(df, name, exprs, "null_count", with_rows=True))
    return _union(parts)


def too_long(spec: TableSpec) -> Column:
    conds = [F.coalesce(F.length(c.name) > c.max_length, F.lit(False)) for c in spec.limited_columns]
    return reduce(lambda a, b: a | b, conds, F.lit(False))
