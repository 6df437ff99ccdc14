"""Data-quality jobs over the raw tables, and the constrained load that
turns them into clean tables plus a quarantine of violating rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.delivery import dedup_review_ids as dedup_reviews
from ..schemas import LOAD_ORDER, REPORT_ORDER, TABLES, TableSpec
from ..sources.scratch import ScratchTables
from .common import RawTables, materialize, output_dir

KEYED = [n for n in REPORT_ORDER if n != "geolocation"]


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_primary_keys(RawTables(spark, root).subset(KEYED))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys(RawTables(spark, root).subset(KEYED))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(RawTables(spark, root).subset(KEYED))


def check_type_limits(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_type_limits(RawTables(spark, root).subset(REPORT_ORDER))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.null_profile(RawTables(spark, root).subset(REPORT_ORDER))


def null_unmatched_category(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return Q.null_unmatched_category(t["products"], t["category_translation"])


def _local_reason(spec: TableSpec) -> Column:
    """Why a row fails on its own: a NULL key part, a NULL required column or
    an over-long string (first failure wins); NULL when it passes."""
    reason = None
    checks = []
    if spec.primary_key:
        checks.append((reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.primary_key]), "null_key"))
    others = [c for c in spec.required_columns if c not in spec.primary_key]
    if others:
        checks.append((reduce(lambda a, b: a | b, [F.col(c).isNull() for c in others]), "not_null"))
    if spec.limited_columns:
        checks.append((Q.too_long(spec), "too_long"))
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return reason if reason is not None else F.lit(None).cast("string")


FEW_KEYS = 200_000  # violating keys that are sent to every task, some 10 MB


def _flagged(rows: DataFrame, keys: DataFrame, reason: str, tables: ScratchTables) -> DataFrame:
    """Give rows that passed so far and whose key is among ``keys`` a reason.
    Violations are few as a rule; then the rows are not shuffled for it."""
    keys = tables.store(keys)
    marks = keys.withColumn("_bad", F.lit(True))
    rows = rows.join(F.broadcast(marks) if keys.count() <= FEW_KEYS else marks, keys.columns, "left")
    return rows.withColumn("_reason", F.when(F.col("_reason").isNull() & F.col("_bad"), F.lit(reason))
                                       .otherwise(F.col("_reason"))).drop("_bad")


def _stage(spec: TableSpec, raw: DataFrame, loaded: dict[str, DataFrame], tables: ScratchTables) -> DataFrame:
    """Distinct rows of one table with ``_reason`` (NULL = load it)."""
    cols = spec.column_names
    rows = raw
    if spec.name == "products" and "category_translation" in loaded:
        rows = Q.null_unmatched_category(rows, loaded["category_translation"])
    rows = rows.withColumn("_reason", _local_reason(spec))
    passed = rows.where(F.col("_reason").isNull())
    one_per_id = spec.name == "order_reviews"
    rows = rows.distinct()
    if one_per_id:
        rows = dedup_reviews(passed.drop("_reason")).withColumn("_reason", F.lit(None).cast("string")) \
            .unionByName(rows.where(F.col("_reason").isNotNull()))
    elif spec.primary_key:  # rows of one key that are not all equal
        content = F.xxhash64(*cols)
        shared = (passed.groupBy(*spec.primary_key).agg(F.min(content).alias("_low"), F.max(content).alias("_high"))
                        .where("_low != _high").select(*spec.primary_key))
        rows = _flagged(rows, shared, "duplicate_key", tables)
    for fk in spec.foreign_keys:
        if fk.parent in loaded:
            orphans = Q.orphan_counts(passed, fk.column, loaded[fk.parent], fk.parent_column)
            rows = _flagged(rows, orphans.select(F.col("orphan_value").alias(fk.column)), f"orphan_{fk.column}", tables)
    return rows.select(*cols, "_reason")


def load_levels(specs=LOAD_ORDER) -> list[list[TableSpec]]:
    """Tables grouped so that every table's parents sit in earlier groups."""
    placed: dict[str, int] = {}
    for spec in specs:
        parents = [fk.parent for fk in spec.foreign_keys if fk.parent != spec.name]
        placed[spec.name] = 1 + max((placed[p] for p in parents), default=-1)
    levels = [[] for _ in range(max(placed.values()) + 1)]
    for spec in specs:
        levels[placed[spec.name]].append(spec)
    return levels


def constrained_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the nine raw tables under the schema's constraints.

    Parents load first, so children are checked against what was actually
    loaded; tables of the same level (no key between them) load as
    concurrent Spark jobs. Each table is classified once and written once to
    ``<target>/tables/<table>``, partitioned by ``outcome``: the
    ``outcome=loaded`` partition is the clean table and ``outcome=quarantined``
    holds the violating rows with their ``reason`` and ``table_name``. Returns one row per table
    with its raw, loaded, quarantined and collapsed row counts.
    """
    t = RawTables(spark, root)
    target = target or output_dir(spark, root, "constrained_load")
    loaded: dict[str, DataFrame] = {}
    summary: dict[str, DataFrame] = {}

    def load(spec: TableSpec) -> tuple[str, DataFrame, DataFrame]:
        raw = t[spec.name]
        path = f"{target}/tables/{spec.name}"
        staged = _stage(spec, raw, loaded, tables)
        staged = (staged.withColumnRenamed("_reason", "reason").withColumn("table_name", F.lit(spec.name))
                  .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("loaded"))
                                          .otherwise(F.lit("quarantined"))))
        staged.write.mode("overwrite").option("compression", "zstd").partitionBy("outcome").parquet(path)
        written = spark.read.schema(staged.schema).parquet(path)
        rows_in = F.lit(raw.count()).cast("long")
        counts = (written.agg(F.count_if(F.col("outcome") == "loaded").alias("rows_loaded"),
                              F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined"),
                              F.count(F.lit(1)).alias("_staged"))
                  .select(F.lit(spec.name).alias("table_name"), rows_in.alias("rows_in"), "rows_loaded",
                          "rows_quarantined", (rows_in - F.col("_staged")).alias("rows_collapsed")))
        return spec.name, written.where(F.col("outcome") == "loaded").select(spec.column_names), counts

    with ScratchTables(spark, target) as tables:
        for level in load_levels():
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                for name, clean, counts in pool.map(load, level):
                    loaded[name], summary[name] = clean, counts
    out = reduce(lambda a, b: a.unionByName(b), [summary[s.name] for s in LOAD_ORDER])
    return materialize(out, f"{target}/summary")


def loaded_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The clean rows of one table of a constrained load."""
    schema = f"{', '.join(f'{c.name} {c.dtype.simpleString()}' for c in TABLES[name].columns)}, outcome string"
    stored = spark.read.schema(schema).parquet(f"{target}/tables/{name}")
    return stored.where(F.col("outcome") == "loaded").drop("outcome")


def quarantined_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every quarantined row of a constrained load: table, reason and the row as JSON."""
    parts = []
    for spec in LOAD_ORDER:
        rows = spark.read.parquet(f"{target}/tables/{spec.name}").where(F.col("outcome") == "quarantined")
        parts.append(rows.select(F.lit(spec.name).alias("table_name"), "reason",
                                 F.to_json(F.struct(*spec.column_names)).alias("row_json")))
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- Reference SQL (DuckDB, raw tables registered as views by name) --------

def _specs(names):
    from ..schemas import TABLES
    return [TABLES[n] for n in names]


def _key_sql(spec: TableSpec) -> str:
    return " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in spec.primary_key)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS table_name, 'duplicate' AS violation, {_key_sql(s)} AS key_value, count(*) AS row_count
FROM {s.name} WHERE {' AND '.join(k + ' IS NOT NULL' for k in s.primary_key)}
GROUP BY {', '.join(s.primary_key)} HAVING count(*) > 1
UNION ALL
SELECT '{s.name}', 'null_key', CAST(NULL AS VARCHAR), count(*) FROM {s.name}
WHERE {' OR '.join(k + ' IS NULL' for k in s.primary_key)} HAVING count(*) > 0"""
    for s in _specs(KEYED))

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS child_table, '{fk.column}' AS child_column, CAST(c.{fk.column} AS VARCHAR) AS orphan_value,
       count(*) AS row_count
FROM {s.name} c WHERE c.{fk.column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})
GROUP BY c.{fk.column}"""
    for s in _specs(KEYED) for fk in s.foreign_keys)

REQUIRED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {s.name}"
    for s in _specs(KEYED) for c in s.required_columns)

OVER_LENGTH_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, CAST({c.max_length} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS over_limit_count FROM {s.name}"
    for s in _specs(REPORT_ORDER) for c in s.limited_columns)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM {s.name}"
    for s in _specs(REPORT_ORDER) for c in s.column_names)

UNMATCHED_CATEGORY_NULLED_SQL = """SELECT p.product_id,
  CASE WHEN EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
       THEN p.product_category_name END AS product_category_name,
  p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
  p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p"""
