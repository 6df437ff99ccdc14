"""Cutting lineage in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from ..session import work_dir


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and go on from its files in the shared checkpoint
    folder: later steps see the same rows whatever executors are lost, and
    Spark removes the files once nothing refers to them.

    The same holds for the shuffle files of earlier steps. Spark learns that
    they are not needed when Python and the driver's JVM collect their garbage.
    Left to themselves they may do so long after the executors' disks are full,
    so it is asked for here."""
    spark = df.sparkSession
    work_dir(spark)
    done = df.checkpoint()
    del df  # it refers to the shuffles behind it
    gc.collect()
    spark._jvm.System.gc()
    return done
