"""Sharding by histogram sort.

Rows are ordered by a hash of their text, so that equal texts meet in a shard.
The boundaries between shards are found by counting, over all rows, the exact
bytes below candidate boundaries and looking closer where the wanted size lies,
a byte of the hash at a time. Only then do rows move, once.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import settled

DIGITS = 16  # bytes of the sort key: eight of the text's hash, eight of the row's


@dataclass
class Boundary:
    """A boundary in search: the bytes wanted below it, the leading digits of
    its key, and the bytes below every key that starts with them."""

    wanted: float
    digits: tuple[int, ...] = ()
    below: int = 0
    found: bool = False


def _digit(n: int) -> Column:
    word = F.col("__text_key" if n < 8 else "__row_key")
    return F.shiftrightunsigned(word, 56 - 8 * (n % 8)).bitwiseAND(255)


def _starts_with(digits: tuple[int, ...]) -> Column:
    return functools.reduce(Column.__and__, (_digit(i) == d for i, d in enumerate(digits)), F.lit(True))


def _from(digits: tuple[int, ...]) -> Column:
    """Whether a row's key is at or above the boundary with these digits."""
    above = F.lit(True)
    for i, d in reversed([*enumerate(digits)]):
        above = (_digit(i) > d) | ((_digit(i) == d) & above)
    return above


def find_boundaries(rows: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[tuple[int, ...]]:
    """Keys that cut ``rows`` (``size``, ``__text_key``, ``__row_key``) into
    ``shards`` ranges of nearly equal size. Each pass reads the rows once and
    returns at most 256 sums for each boundary still open."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    search = [Boundary(total * i / shards) for i in range(1, shards)]
    for n in range(DIGITS):
        prefixes = sorted({b.digits for b in search if not b.found})
        if not prefixes or not total:
            break
        which = F.coalesce(*(F.when(_starts_with(p), i) for i, p in enumerate(prefixes)))
        sums: dict[tuple[int, ...], dict[int, int]] = {p: {} for p in prefixes}
        counted = rows.select(which.alias("prefix"), _digit(n).alias("digit"), "size").where("prefix IS NOT NULL")
        for r in counted.groupBy("prefix", "digit").agg(F.sum("size").alias("size")).collect():
            sums[prefixes[r.prefix]][r.digit] = r.size
        for b in search:
            if b.found:
                continue
            here, below = b.digits, b.below
            for digit, size in sorted(sums[here].items()):
                if below + size >= b.wanted:
                    break
                below += size
            near_start = b.wanted - below <= below + size - b.wanted
            error = min(b.wanted - below, below + size - b.wanted) * shards / total
            # past the eighth byte a boundary would cut a group of equal texts
            b.found = error <= (group_tolerance if n == 7 else tolerance) or n == DIGITS - 1
            b.digits = (*here, digit if near_start or not b.found else digit + 1)
            b.below = below
    return [b.digits for b in search]


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = 0.001, group_tolerance: float = 0.02, cell_rows: int = 10_000) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    A row's size is the UTF-8 length of its text plus one; a NULL text has
    none. A shard's end misses its aim by at most the share ``tolerance`` of a
    shard, or by half a row. Equal texts share a shard, unless keeping them
    together would miss the aim by more than ``group_tolerance``: then the
    boundary goes through the group. Returns every input row with all its
    columns, ``shard`` and ``slot``, the row's place in its shard, counted from
    0 without gaps; columns of these names are replaced. Repeated rows have a
    slot each. An empty table gives an empty result. ``docs`` is read twice and
    must have the same rows each time.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = {"__text_key": F.xxhash64(text), "__row_key": F.xxhash64(F.lit("row"), id_col)}
    rows = settled(docs.select(
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), *(key.alias(name) for name, key in keys.items())))
    shard = F.lit(0)
    for digits in find_boundaries(rows, shards, tolerance, group_tolerance):
        shard = shard + _from(digits).cast("int")

    # Slots are numbered in cells of bounded size; a cell's first slot is the
    # number of rows in the shard's cells before it. Cells are counted on the
    # keys alone, so that whole rows are exchanged only once.
    cells = -(-rows.count() // (shards * cell_rows)) or 1
    place = {"__shard": shard, "__cell": F.pmod(F.xxhash64("__text_key", "__row_key"), F.lit(cells))}
    counts = rows.withColumns(place).groupBy("__shard", "__cell").count()
    before = counts.select("__shard", "__cell", F.expr(
        "sum(count) OVER (PARTITION BY __shard ORDER BY __cell) - count").alias("__before"))
    ranked = docs.withColumns(keys).withColumns(place).withColumn("__place", F.expr(
        "row_number() OVER (PARTITION BY __shard, __cell ORDER BY __text_key, __row_key)"))
    return ranked.join(before, ["__shard", "__cell"]).withColumns({
        "shard": F.col("__shard"), "slot": F.col("__before") + F.col("__place") - 1}).drop(
        *keys, *place, "__before", "__place")
