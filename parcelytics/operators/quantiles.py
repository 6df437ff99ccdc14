"""Exact quantiles without sending a column through one task.

``percentile`` and ``median`` hold every distinct value in the single task
that finishes a global aggregation. Here the value range is cut into
``buckets`` equal slices and counted with a grouped aggregation (map-side
combined); only the slices that hold a wanted rank are cut again, until each
holds at most ``max_collect`` values or a single distinct value. Those few
values are then fetched and read off. Each round is one pass over the data and
shrinks the candidate set about ``buckets``-fold, so a few rounds suffice at
any size; a value repeated in a third of all rows resolves as soon as its
slice's minimum equals its maximum. Several groups (for example the stages of
a report) are resolved together, in the same passes.

Quantiles are interpolated linearly between the two nearest ranks, as
``percentile`` does: 1, 2, 4 and 10 give 1.75, 3 and 5.5 at 0.25, 0.5, 0.75.
Infinite values take their ranks at the ends.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Slice:
    group: Hashable
    cond: Column      # selects the slice's rows
    offset: int       # rank of its first value within the group
    n: int
    lo: float
    hi: float


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    buckets: int = 1024, max_collect: int = 2048) -> list[float | None]:
    """Exact interpolated quantiles of the non-NULL values of ``column``."""
    one = df.select(F.lit(0).alias("_g"), F.col(column))
    return grouped_exact_quantiles(one, "_g", column, probs, buckets, max_collect).get(0, [None] * len(probs))


def grouped_exact_quantiles(df: DataFrame, group: str, column: str, probs: Sequence[float],
                            buckets: int = 1024, max_collect: int = 2048,
                            stats: dict | None = None) -> dict[Hashable, list[float | None]]:
    """Exact quantiles of ``column`` within each value of ``group``.

    ``stats`` may give each group's (count, min, max) of the non-NULL values
    when a caller has computed them already, saving one pass. The number of
    groups must be small: one row per group reaches the driver.
    """
    values = (df.select(F.col(group).alias("g"), F.col(column).cast("double").alias("v"))
                .where(F.col("v").isNotNull() & ~F.isnan("v")))
    if stats is None or any(n and math.isinf(v) for n, *ends in stats.values() for v in ends):
        finite = F.abs("v") < math.inf
        stats = {r["g"]: (r["n"], r["lo"], r["hi"], r["below"], r["above"]) for r in values.groupBy("g").agg(
            F.count_if(finite).alias("n"), F.min(F.when(finite, F.col("v"))).alias("lo"),
            F.max(F.when(finite, F.col("v"))).alias("hi"), F.count_if(F.col("v") == -math.inf).alias("below"),
            F.count_if(F.col("v") == math.inf).alias("above")).collect()}
        values = values.where(finite)
    wanted: dict[Hashable, dict[float, tuple[int, int, float]]] = {}
    slices: list[_Slice] = []
    infinite: dict[tuple, float] = {}
    for g, (n, lo, hi, *ends) in stats.items():
        below, above = ends or (0, 0)
        total = below + n + above
        if not total:
            continue
        wanted[g] = {p: (math.floor((total - 1) * p), math.ceil((total - 1) * p), (total - 1) * p) for p in probs}
        for rank in {r for a, b, _ in wanted[g].values() for r in (a, b)}:
            if not below <= rank < below + n:
                infinite[g, rank] = -math.inf if rank < below else math.inf
        if n:
            slices.append(_Slice(g, F.col("g").eqNullSafe(F.lit(g)), below, n, lo, hi))
    pending = {(g, r) for g, w in wanted.items() for a, b, _ in w.values() for r in (a, b)} - set(infinite)
    found = _resolve(values, slices, pending, buckets, max_collect) | infinite
    out: dict[Hashable, list[float | None]] = {}
    for g in stats:
        if g not in wanted:
            out[g] = [None for _ in probs]
            continue
        row = []
        for p in probs:
            a, b, h = wanted[g][p]
            low, high = found[(g, a)], found[(g, b)]
            row.append(low if low == high or math.isinf(low) else low + (h - a) * (high - low))
        out[g] = row
    return out


def _resolve(values: DataFrame, slices: list[_Slice], pending: set, buckets: int,
             max_collect: int) -> dict[tuple, float]:
    found: dict[tuple, float] = {}
    while pending:
        refine, fetch = [], []
        for s in slices:
            inside = [r for g, r in pending if g == s.group and s.offset <= r < s.offset + s.n]
            if not inside:
                continue
            if s.lo == s.hi:
                for r in inside:
                    found[(s.group, r)] = s.lo
            elif s.n <= max_collect:
                fetch.append((s, inside))
            else:
                refine.append(s)
        if fetch:
            _fetch(values, fetch, found)
        pending = {k for k in pending if k not in found}
        if not refine:
            break
        slices = _split(values, refine, buckets, pending)
    return found


def _fetch(values: DataFrame, fetch: list, found: dict) -> None:
    """Every small slice in one job: at most len(fetch) x max_collect rows."""
    tag = None
    for i, (s, _) in enumerate(fetch):
        tag = F.when(s.cond, F.lit(i)) if tag is None else tag.when(s.cond, F.lit(i))
    got: dict[int, list[float]] = {}
    for row in values.select(tag.alias("t"), "v").where(F.col("t").isNotNull()).collect():
        got.setdefault(row["t"], []).append(row["v"])
    for i, (s, inside) in enumerate(fetch):
        ordered = sorted(got.get(i, []))
        for r in inside:
            found[(s.group, r)] = ordered[r - s.offset]


def _bucket(s: _Slice, buckets: int) -> Column:
    width = (s.hi - s.lo) / buckets
    b = F.floor((F.col("v") - F.lit(s.lo)) / F.lit(width))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("long")


def _split(values: DataFrame, parents: list[_Slice], buckets: int, pending: set) -> list[_Slice]:
    """Cut each parent slice into equal-width buckets in one grouped pass and
    keep the buckets that hold a pending rank."""
    slice_id = bucket = None
    for i, s in enumerate(parents):
        b = _bucket(s, buckets)
        slice_id = F.when(s.cond, F.lit(i)) if slice_id is None else slice_id.when(s.cond, F.lit(i))
        bucket = F.when(s.cond, b) if bucket is None else bucket.when(s.cond, b)
    counts = (values.select(slice_id.alias("s"), bucket.alias("b"), "v")
                    .where(F.col("s").isNotNull())
                    .groupBy("s", "b")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                    .collect())  # at most len(parents) x buckets rows
    by_parent: dict[int, list] = {}
    for row in counts:
        by_parent.setdefault(row["s"], []).append(row)
    out = []
    for i, s in enumerate(parents):
        ranks = sorted(r for g, r in pending if g == s.group)
        running = s.offset
        for row in sorted(by_parent.get(i, []), key=lambda r: r["b"]):
            if any(running <= r < running + row["n"] for r in ranks):
                cond = s.cond & (_bucket(s, buckets) == F.lit(row["b"]))
                out.append(_Slice(s.group, cond, running, row["n"], row["lo"], row["hi"]))
            running += row["n"]
    return out


def approx_quantile_column(column: str, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Aggregate expression for approximate quantiles (``percentile_approx``).

    The rank error is at most ``n / accuracy`` and the sketch has a bounded
    size, so it is safe for a global aggregation at any scale."""
    return F.percentile_approx(F.col(column).cast("double"), list(probs), accuracy)
