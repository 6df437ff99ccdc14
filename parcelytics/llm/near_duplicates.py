"""Near duplicates by an inverted join of MinHash signatures.

A text's signature holds, for each of its coordinates, the smallest hash of its
word shingles under that coordinate's hash function. Similar texts agree on
about as many coordinates as they share shingles. Texts are posted under their
coordinate values; to agree on enough coordinates, two texts must meet under
one of their rarest values, so frequent values are skipped. What meets there is
compared on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .lineage import settled
from .words import binary_parts, span_hashes, text_slices

MISSED = 1e-6  # accepted chance that a pair at the similarity limit is missed
MIX = np.uint64(0xBF58476D1CE4E5B9)
MANY_PAIRS = 1_000_000  # rows that joining one hub's classes may make; beyond it, they are compared in blocks
BLOCK_SHINGLES = 200_000


def match_threshold(similarity: Fraction, coordinates: int) -> int:
    """The largest number of agreeing coordinates that a pair of just this
    similarity falls short of with a chance of at most ``MISSED``."""
    p, missed = float(similarity), 0.0
    for n in range(coordinates + 1):
        missed += math.comb(coordinates, n) * p ** n * (1 - p) ** (coordinates - n)
        if missed > MISSED:
            return max(1, n)
    return coordinates


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * MIX
    return values ^ values >> np.uint64(29)


def shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of ``length`` words of every text, and
    the text each is from. Words are what ASCII white space separates, A-Z in
    lower case. Fewer words are one shingle; no words are none."""
    data, sizes = binary_parts(texts)
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)
    ends = np.cumsum(sizes)
    inside = ~((data == 0x20) | (data >= 0x09) & (data <= 0x0D))
    first = np.zeros(len(data) + 1, bool)
    first[(ends - sizes)] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.append(False, inside[:-1])))
    stops = np.flatnonzero(inside & (np.append(first[1:-1], True) | ~np.append(inside[1:], False))) + 1
    words = mixed(span_hashes(data, starts, stops - starts))
    text = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(text, minlength=len(texts))

    first_word = np.cumsum(counts) - counts
    kept = np.arange(len(words)) <= (first_word + np.maximum(counts - length, 0))[text]
    hashes = np.zeros(len(words), np.uint64)
    for i in range(length):
        part = np.where(i < counts[text], np.append(words[i:], np.zeros(min(i, len(words)), np.uint64)), np.uint64(i))
        hashes = mixed(hashes * np.uint64(3) + part)
    hashes, text = hashes[kept], text[kept]
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.int16 if len(texts) < 1 << 15 else np.int64), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
    return hashes[new], text[new]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values.view(np.int64)))


def shingle_sets(docs: DataFrame, length: int, coordinates: int | None) -> DataFrame:
    """Each row's ``id`` and ``text_key`` with the size of its shingle set, a
    key that equal sets share, and ``hashes``: the signature or, without
    ``coordinates``, the whole set. A coordinate's number is part of its
    values."""
    kind = docs.schema["id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mixed(np.arange(1, 1 + (coordinates or 0), dtype=np.uint64) * MIX)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                hashes, text = shingles(part, length)
                counts = np.bincount(text, minlength=len(part))
                some = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[some]
                keys = np.zeros(len(part), np.uint64)
                if len(some):
                    keys[some] = mixed(np.add.reduceat(mixed(hashes ^ MIX), starts) + counts[some].astype(np.uint64))
                if coordinates:
                    table = np.zeros((len(some), coordinates), np.uint64)
                    for i, salt in enumerate(salts if len(some) else []):
                        lowest = np.minimum.reduceat((hashes ^ salt) * (salt | np.uint64(1)), starts)
                        table[:, i] = lowest // np.uint64(coordinates) * np.uint64(coordinates) + np.uint64(i)
                    column = lists(table.ravel(), np.where(counts > 0, coordinates, 0))
                else:
                    column = lists(hashes, counts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(part)).columns[:2], pa.array(counts, pa.int64()),
                     pa.array(keys.view(np.int64)), column],
                    ["id", "text_key", "n_shingles", "set_key", "hashes"])
                at += len(part)

    return docs.select("id", "text_key", "text").mapInArrow(
        compute, f"id {kind}, text_key long, n_shingles long, set_key long, hashes array<long>")


def growing(df: DataFrame) -> DataFrame:
    """A side of a join that grows with the corpus. Small as it may be when
    compressed, it is not to be unpacked on Spark's driver for a broadcast."""
    return df.hint("merge")


def post(classes: DataFrame, coordinates: int, threshold: int) -> DataFrame:
    """Post classes under their rarest coordinate values: ``value``, ``set_key``.

    A class that holds ``threshold`` or more values that others hold too is
    posted under so many of them, rarest first, that any other class with
    ``threshold`` of its values is met at least once."""
    values = classes.select("set_key", F.explode("hashes").alias("value"))
    frequent = values.groupBy("value").count().where("count > 1")
    held = values.join(growing(frequent), "value").groupBy("set_key").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("held"))  # at most one per coordinate
    rare = F.slice("held", 1, F.size("held") - threshold + 1)
    return held.where(F.size("held") >= threshold).select("set_key", F.explode(rare["value"]).alias("value"))


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        row, value = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.minimum(np.searchsorted(common, value), max(len(common) - 1, 0))
        held = common[at] == value if len(common) else np.zeros(len(value), bool)
        order = np.argsort(at[held], kind="stable")
        sides.append((row[held][order], at[held][order]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), columns):
        parts = []
        for (row, at), sets in zip(sides, (left, right)):
            some = slice(*np.searchsorted(at, [start, start + columns]))
            part = np.zeros((len(sets), columns), np.float32)
            part[row[some], at[some] - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared.astype(np.int64)


def link_blocks(similarity: Fraction, threshold: int):
    """Links between two blocks of classes that are still apart: pairs whose
    signatures agree on ``threshold`` coordinates are compared on full sets.
    At most one link for each class comes out, however many pairs are similar."""
    up, down = similarity.numerator, similarity.denominator

    def link(left: pa.Table, right: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            signs = [np.stack(t.column("signature").to_numpy()) for t in (left, right)]
            agreeing = np.zeros((len(left), len(right)), np.int16)
            for a, b in zip(signs[0].T, signs[1].T):
                agreeing += a[:, None] == b
            homes = [t.column("component").to_numpy() for t in (left, right)]
            wanted = (agreeing >= threshold) & (homes[0][:, None] != homes[1])
            rows, columns = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
            if len(rows):
                sets = [t.column("hashes").take(pa.array(some)).to_numpy() for t, some in ((left, rows), (right, columns))]
                sizes = [np.array([len(s) for s in side]) for side in sets]
                similar = shared_shingles(list(sets[0]), list(sets[1])) * (up + down) >= (sizes[0][:, None] + sizes[1]) * up
                roots: dict[int, int] = {}

                def root(x: int) -> int:
                    while roots.setdefault(x, x) != x:
                        roots[x] = x = roots[roots[x]]
                    return x

                keys = [t.column("set_key").to_numpy() for t in (left, right)]
                for i, j in zip(*(x.tolist() for x in np.nonzero(similar & wanted[np.ix_(rows, columns)]))):
                    i, j = rows[i], columns[j]
                    a, b = root(int(homes[0][i])), root(int(homes[1][j]))
                    if a != b:
                        roots[a] = b
                        links.append((int(keys[0][i]), int(keys[1][j])))
        return pa.table({c: pa.array([pair[i] for pair in links], pa.int64()) for i, c in enumerate("ab")})

    return link


def link_large_groups(members: DataFrame, sets: DataFrame, signatures: DataFrame, similarity: Fraction, threshold: int) -> DataFrame:
    """Links between the classes of one hub where many are outside its ``main``
    component. Every block of those meets every block of all, in a task of its own."""
    rows = members.select("hub", "set_key", "component", "main", "blocks").join(
        sets.select("set_key", "hashes"), "set_key").join(signatures, "set_key").withColumn(
        "own", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = rows.where("component != main").withColumnRenamed("own", "left_block").withColumn("right_block", other)
    renewed = rows.select(*[F.col(c).alias(c) for c in rows.columns])  # apart from the left side's columns
    right = renewed.withColumnRenamed("own", "right_block").withColumn("left_block", other)
    key = ["hub", "left_block", "right_block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(link_blocks(similarity, threshold), "a long, b long")


def link_classes(postings: DataFrame, sets: DataFrame, signatures: DataFrame, similarity: Fraction, threshold: int) -> DataFrame:
    """Links between classes, enough to connect all that similar pairs connect.

    Under each value every class is compared with one hub: the most typical
    class, whose shingles most others have as well. Classes similar to their
    hub are connected by that. If a class is not similar to its hub but to some
    other class under the same value, those two either share a shingle that the
    hub lacks, or nearly all they have is in the hub. So only such pairs are
    compared. Where these are many, as among texts of which each differs from
    most others by just too much, they are counted in blocks, without a row for
    each pair.
    """
    up, down = similarity.numerator, similarity.denominator
    held = sets.select("set_key", F.explode("hashes").alias("shingle"))
    common = held.groupBy("shingle").count().where("count > 1")
    common = held.join(growing(common), "shingle").groupBy("set_key").agg(
        F.count("*").alias("common"), F.sum("count").alias("holders"))
    common = common.join(growing(sets.select("set_key", "n_shingles")), "set_key").where(
        F.col("common") * down >= F.col("n_shingles") * up)
    postings = settled(postings.join(growing(common), "set_key"))

    def enough(shared: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes a and b with so many in common are similar."""
        return shared * (up + down) >= (a + b) * up

    typical = F.max_by("set_key", F.struct(F.col("holders") / F.col("n_shingles"), "set_key"))
    hubs = postings.groupBy("value").agg(typical.alias("hub"))
    met = postings.join(growing(hubs), "value").where("set_key != hub").select("hub", "set_key", "common").distinct()
    hub_sets = sets.select(F.col("set_key").alias("hub"), F.col("hashes").alias("hub_set"))
    members = met.join(growing(sets), "set_key").join(growing(hub_sets), "hub")
    members = members.withColumn("shared", F.size(F.array_intersect("hashes", "hub_set")))
    members = settled(members.select(
        "hub", "set_key", "n_shingles", "common", "shared", F.array_except("hashes", "hub_set").alias("beyond"),
        enough(F.col("shared"), F.col("n_shingles"), F.size("hub_set")).alias("linked")))
    links = members.where("linked").select(F.col("hub").alias("a"), F.col("set_key").alias("b"))

    joined = connected_components(links).withColumnRenamed("node", "set_key")
    links = joined.select(F.col("component").alias("a"), F.col("set_key").alias("b"))  # connect the same classes
    members = members.join(growing(joined), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))

    # Only pairs across components are open, and one of each lies outside the
    # largest component that a hub's classes are in. The steps are settled one
    # by one: together they would be a plan of so many shuffles that Spark's
    # driver runs short of memory.
    apart = settled(members.groupBy("hub", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.min("n_shingles").alias("least")
    ).groupBy("hub").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.min("least").alias("least")).where(F.col("all") > F.col("most")))
    if apart.isEmpty():
        return links
    members = settled(members.join(apart.drop("most"), "hub"))

    # what the joins below would make: a row for each pair and shingle beyond
    # the hub that both have, and for each pair that has enough in the hub
    outside = F.col("component") != F.col("main")
    inner = members.where(outside & enough(F.col("shared"), F.col("n_shingles"), F.col("least")))
    held_beyond = members.select("hub", outside.alias("outside"), F.explode("beyond").alias("shingle")).groupBy("hub", "shingle").agg(
        (F.count_if("outside") * F.count("*")).alias("rows"))
    costs = held_beyond.select("hub", "rows").union(inner.select("hub", "all")).groupBy("hub").agg(F.sum("rows").alias("rows"))
    large = settled(costs.where(F.col("rows") > MANY_PAIRS).select("hub"))
    if not large.isEmpty():
        links = links.union(settled(link_large_groups(members.join(large, "hub"), sets, signatures, similarity, threshold)))
        members = members.join(large, "hub", "left_anti")

    def pairs(found: DataFrame, others: DataFrame, keys: list[str], bound: str) -> DataFrame:
        """Pairs of a class apart from its hub and another one, in different
        components, that have enough in ``bound`` to be similar."""
        p, q = found.alias("p"), others.alias("q")
        size = F.col("p.n_shingles"), F.col("q.n_shingles")
        return p.join(growing(q), keys).where(
            (F.col("p.component") != F.col("q.component")) & (F.col("q.linked") | (F.col("p.set_key") < F.col("q.set_key")))
            & enough(F.col(f"p.{bound}"), *size) & enough(F.col(f"q.{bound}"), *size)).select(
            F.col("p.set_key").alias("a"), F.col("q.set_key").alias("b"))

    beyond = members.select("hub", "set_key", "n_shingles", "common", "component", "linked", F.explode("beyond").alias("shingle"))
    several = beyond.groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.min("linked").alias("all")).where("n > 1 AND NOT all")
    beyond = beyond.join(growing(several.select("hub", "shingle")), ["hub", "shingle"])
    sharing = pairs(beyond.where("NOT linked"), beyond, ["hub", "shingle"], "common")

    within = members.drop("beyond")
    inner = within.where("NOT linked").where(enough(F.col("shared"), F.col("n_shingles"), F.col("least")))
    inside = pairs(inner, within, ["hub"], "shared")

    left, right = (sets.select(F.col("set_key").alias(k), F.col("hashes").alias(f"{k}_set")) for k in "ab")
    compared = sharing.union(inside).distinct().join(growing(left), "a").join(growing(right), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return links.union(compared.where(enough(shared, F.size("a_set"), F.size("b_set"))).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8, coordinates: int = 32) -> DataFrame:
    """Group rows whose texts are connected by similar pairs: pairs that share
    at least ``similarity`` of the shingles that either has.

    Returns one row for each input row: the id, ``n_shingles`` (the size of its
    set of distinct shingles), ``component_id`` (the smallest id of its group),
    ``kept`` (true for one row of each group, that with the smallest id) and
    ``text_key`` (a hash of the text, to tell rows of the same id apart).
    Texts of fewer words than a shingle have one shingle, all their words. NULL
    texts and those without words are each a group of their own. Repeated rows
    are near duplicates of each other. An empty table gives an empty result.

    Links are confirmed on full sets. A pair at the limit is missed with a
    chance of at most ``MISSED``.
    """
    limit = Fraction(str(similarity))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = shingle_sets(texts, shingle_words, coordinates)
    rows = settled(signed.withColumn("row", F.monotonically_increasing_id()))

    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"), F.any_value("hashes").alias("hashes"))
    postings = settled(post(classes, coordinates, match_threshold(limit, coordinates)))
    wanted = postings.select("set_key").distinct().join(classes.select("set_key", "first"), "set_key")
    one = wanted.select(F.col("first.id").alias("one_id"), F.col("first.text_key").alias("one_key")).distinct()
    again = texts.join(one, (F.col("text_key") == F.col("one_key")) & F.col("id").eqNullSafe(F.col("one_id")), "left_semi")
    sets = shingle_sets(again, shingle_words, None).join(wanted.select("set_key"), "set_key", "left_semi")
    sets = settled(sets.groupBy("set_key").agg(F.any_value("n_shingles").alias("n_shingles"), F.any_value("hashes").alias("hashes")))

    signatures = classes.select("set_key", F.col("hashes").alias("signature"))
    links = link_classes(postings, sets, signatures, limit, match_threshold(limit, coordinates))
    components = connected_components(links).withColumnRenamed("node", "set_key")
    rows = rows.drop("hashes").join(growing(components), "set_key", "left").withColumns({
        "component": F.coalesce("component", "set_key"),
        "wordless": F.when(F.col("n_shingles") == 0, F.col("row")).otherwise(-1)})
    first = F.struct(F.col("id").isNull(), "id", "row")
    firsts = rows.groupBy("component", "wordless").agg(F.min(first).alias("first"))
    return rows.join(firsts, ["component", "wordless"]).select(
        F.col("id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), "text_key")
