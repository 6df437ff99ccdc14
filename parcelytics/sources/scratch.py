"""Tables that a job writes only for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = hadoop_path(spark, path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_folder(spark: SparkSession, path: str) -> None:
    target = hadoop_path(spark, path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class ScratchTables:
    """Intermediate tables in a new folder of their own below ``folder``.

    Reading a stored table back cuts the lineage: a lost executor costs a
    re-read. As a context manager, it removes its tables at the end, so nothing
    that is still to be computed may depend on them; ``drop`` removes one early.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder.rstrip('/')}/scratch-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        remove_folder(self.spark, self.paths.pop(id(stored)))

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        remove_folder(self.spark, self.folder)
