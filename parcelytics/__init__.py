"""Delivery analytics for a multi-seller marketplace, built on Spark.

The package loads and validates the marketplace's order, item, customer,
seller, product, payment, review and location tables; measures late
deliveries and how review scores differ for them; derives shipping distances
and order-level features; and trains, evaluates and applies an MLlib model
that flags orders likely to arrive late.

Layout:

* ``functions``  -- ``Column`` builders (late flag, whole-day differences,
  great-circle distance, bounding-box test).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (de-duplication, joins,
  roll-ups, reports, constraint checks, evaluation).
* ``sources``    -- reading and writing the stored tables (Parquet, CSV).
* ``plans``      -- end-to-end jobs that take a ``SparkSession`` and the folder
  holding the raw tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
