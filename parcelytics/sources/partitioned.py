"""A Parquet table partitioned by a month key, updated one partition at a time.

Incremental jobs (upserts, streaming sinks) replace only the partitions a
batch touches, with Spark's dynamic partition overwrite. It replaces exactly
the partitions present in the written data, and only once all of that is
written, so the new rows may come from the partitions that they replace. A
partition that is left without rows gets one marker row, which readers skip, so
that its old rows go as well.

Recent batches touch recent months, so a merge rewrites a small slice of the
table instead of all of it, and month filters prune partitions on read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "month_key"
LIVE = "is_live"  # false for the marker row of a month without rows
CODEC = "zstd"  # rows are mostly long ids, which Spark's default hardly shrinks, and merges write them again and again


def month_key(ts) -> Column:
    """``yyyymm`` of a timestamp as an integer; NULL for a NULL timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


class MonthPartitionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._stored_schema = T.StructType(list(schema.fields) + [
            T.StructField(LIVE, T.BooleanType()), T.StructField(PART, T.IntegerType())])

    def stored(self) -> DataFrame:
        """All rows with their partition key; empty if nothing is stored yet."""
        try:
            rows = self.spark.read.schema(self._stored_schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], self._stored_schema)
        return rows.where(LIVE).drop(LIVE)

    def read(self) -> DataFrame:
        return self.stored().select(self.schema.fieldNames())

    def in_months(self, keys: DataFrame) -> DataFrame:
        """Stored rows of the partitions listed in ``keys`` (a ``month_key``
        column); the NULL month counts like any other. The list of months is
        short at any data size, and as a filter it keeps Spark from reading
        other partitions."""
        months = [r[PART] for r in keys.select(PART).distinct().collect()]
        known = F.col(PART).isin([m for m in months if m is not None])
        return self.stored().where(known | F.col(PART).isNull() if None in months else known)

    def snapshot(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` beside the table (hidden from its readers) and read
        them back, so they outlive a later replacement of the partitions
        they were read from."""
        path = f"{self.path}/_{name}"
        rows.write.mode("overwrite").parquet(path, compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace_partitions(self, rows: DataFrame, months: DataFrame | None = None) -> None:
        """Make ``rows`` (with ``month_key``) the whole content of the
        partitions they fall in and of those listed in ``months``; other
        partitions stay as they are."""
        names = self._stored_schema.fieldNames()
        rows = rows.withColumn(LIVE, F.lit(True)).select(names)
        if months is not None:
            markers = months.select(PART).distinct().select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], F.lit(False).alias(LIVE), PART)
            rows = rows.unionByName(markers)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(PART).parquet(self.path, compression=CODEC))
