"""Keep one whole row per key, chosen by an ordering.

This is an aggregation (``min`` over a struct that leads with the ordering
fields and ends with the whole row), not a window:
Spark combines rows map-side before the shuffle, so a key held by a third of
all rows still reaches its reducer as one row per map task instead of as one
giant group. Ties in the ordering fall through to the remaining columns, so
the choice is deterministic and repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(*names: str) -> list[Column]:
    """Ordering fields that sort NULL after every value."""
    out: list[Column] = []
    for n in names:
        out += [F.col(n).isNull(), F.col(n)]
    return out


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order``, then by
    all other columns."""
    cols = df.columns
    rest = [c for c in cols if c not in key]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*fields, F.struct(*[F.col(c) for c in rest]).alias("_row")))
    # The key columns come from the grouping itself, so Spark knows the result
    # stays hash-partitioned by them and a following join on the key reuses it.
    return (df.groupBy(*key)
              .agg(best.alias("_best"))
              .select([F.col(c) if c in key else F.col(f"_best._row.{c}").alias(c) for c in cols]))
