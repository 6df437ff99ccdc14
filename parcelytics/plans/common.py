"""Shared plumbing for the jobs: raw-table access and output locations."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources import read_table, replace_table


class RawTables:
    """Lazily read raw tables of one folder, each at most once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def subset(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Folder for a job's stored output, under the shared work folder and
    specific to the input folder, so runs over different inputs never mix."""
    tag = os.path.basename(root.rstrip("/")) + "-" + hashlib.sha1(root.encode()).hexdigest()[:10]
    return "/".join([work_dir(spark), "parcelytics", tag, *parts])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder below ``path`` and continue from its files.

    No other run writes there, so the result stays readable whatever runs
    later.

    Used for intermediates that several reports read: the lineage is cut, and
    a lost executor costs a re-read, not a recomputation of the joins.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_reports(spark: SparkSession, root: str, job: str,
                  reports: dict[str, DataFrame | Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Compute a job's small side results, all at the same time, and store each
    under its name in place of that of an earlier run; returns them as stored.
    A report may be a function, for one that needs jobs of its own."""

    def store(name: str) -> DataFrame:
        report = reports[name]
        report = report() if callable(report) else report
        return replace_table(report, output_dir(spark, root, "reports", job, name))[0]

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return dict(zip(reports, pool.map(store, reports)))


def fetched(df: DataFrame) -> DataFrame:
    """A result of a few rows, computed now, for reports that share it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
