"""Parquet scans and table replacement.

Every scan projects and casts to the declared schema, so column order and
types are stable whatever wrote the files, and Catalyst can still push filters
and column pruning down into the Parquet reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from .scratch import hadoop_path, remove_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root`` with the declared column types."""
    spec = TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or TABLES)}


# A stored table keeps each version in a folder of its own. A version counts once
# an empty file in PUBLISHED carries its number and name, so readers see the whole
# old or the whole new table. Spark ignores both folders when it reads the table's
# path itself, which therefore fails instead of mixing versions.
VERSIONS, PUBLISHED = "_versions", "_published"


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and name of the latest complete version; 0 and None if none is."""
    folder = hadoop_path(spark, f"{path}/{PUBLISHED}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, None
    number, name = max((f.getPath().getName() for f in files.listStatus(folder)), default="0-").split("-")
    return int(number), name or None


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of what is now stored under ``path``, None if nothing is."""
    path = path.rstrip("/")
    name = _latest(spark, path)[1]
    return name and f"{path}/{VERSIONS}/{name}"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Replace what is stored under ``path``: yields an empty folder for the new
    version, which may be filled in several steps.

    When the block ends, the new version takes effect at once. If it fails,
    the new folder is removed and everything stays as it was. Earlier versions
    remain, so who has begun to read one can finish; remove their folders when
    no job from before their replacement runs any more. Of two replacements at
    the same time, the one that is complete last counts.
    """
    path, name = path.rstrip("/"), uuid.uuid4().hex
    folder = f"{path}/{VERSIONS}/{name}"
    try:
        yield folder
    except BaseException:
        remove_folder(spark, folder)
        raise
    mark = hadoop_path(spark, f"{path}/{PUBLISHED}/{_latest(spark, path)[0] + 1:012d}-{name}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The table stored under ``path``, in its latest complete version."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no table is stored under {path}")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Replace the table stored under ``path`` by the rows of ``df``, which may
    come from that table.

    Returns the stored table read back, so later steps start from the written
    files instead of recomputing the plan, and the number of rows written.
    """
    with replacing(df.sparkSession, path) as folder:
        df.write.partitionBy(*partition_by or []).parquet(folder)
    stored = df.sparkSession.read.parquet(folder).select(df.columns)
    return stored, stored.count()  # reads no columns, only the files' row counts


def register_views(spark: SparkSession, root: str, names=None) -> list[str]:
    """Register raw tables as temporary views under their own names, so a
    SQL query over them (``spark.sql``) can serve as a job's source. The views
    are lazy scans; Catalyst still prunes columns and pushes filters."""
    registered = []
    for name in (names or TABLES):
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def query_tables(spark: SparkSession, root: str, text: str, names=None) -> DataFrame:
    """The result of a SQL text that calls the raw tables by their names, as a
    source for other jobs. The session's own temporary views of these names are
    hidden from the text and in place again afterwards."""
    names = list(names or TABLES)
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables() if t.isTemporary and t.name in names}
    try:
        register_views(spark, root, names)
        return spark.sql(text)
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
        for name, view in own.items():
            view.createOrReplaceTempView(name)
