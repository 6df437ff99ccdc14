"""Exact duplicates by naming blocks.

Texts are cut into blocks of a fixed size. Equal blocks get the same integer
name, then equal pairs of neighbouring names get one name, and so on until a
text has a single name. Two texts of as many blocks have the same name exactly
if they are equal, so no text is taken for another one.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import settled


def normalised(text_col: str) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(block_bytes: int, each) -> Column:
    """``each`` of the blocks of the column ``data``; no bytes are one block."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length("data") - 1) / block_bytes).cast("int"))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: each(F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes))))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Give every row an integer name: its place in sorted order within its
    partition, and partitions one after the other."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(texts: DataFrame, block_bytes: int, fingerprint=F.xxhash64) -> tuple[int, DataFrame]:
    """Names of all distinct blocks of ``data``, listed by fingerprint.

    Listing them so lets a text find its blocks' names without moving the text
    again. That needs fingerprints that differ between blocks, which is checked
    on all blocks; if two share one, the next seed is tried. Returns the seed
    and the names.
    """
    for seed in itertools.count():
        blocks = texts.select(F.explode(_blocks(block_bytes, lambda b: b)).alias("block"))
        distinct = blocks.select(fingerprint(F.lit(seed), "block").alias("print"), "block").distinct()
        names = settled(_numbered(distinct, "block").select("print", "name"))
        if names.groupBy("print").count().where("count > 1").isEmpty():
            return seed, names


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 4096, fingerprint=F.xxhash64) -> DataFrame:
    """Group rows whose texts are equal up to the length of white space.

    Returns one row for each input row: the id, ``keep_id`` (the smallest id
    of its group), ``group_size``, ``kept``, ``text_sha256`` (of the
    normalised text) and ``text_key`` (a hash of the text as it is, to tell
    rows of the same id apart). NULL texts count as empty, and all empty texts are one
    group. Exactly one row of a group is kept, also if its id repeats; NULL ids
    come last. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.encode(normalised(text_col), "UTF-8").alias("data"))
    seed, names = name_blocks(texts, block_bytes, fingerprint)
    rows = settled(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", "text_key", F.sha2("data", 256).alias("text_sha256"),
        _blocks(block_bytes, lambda b: fingerprint(F.lit(seed), b)).alias("prints")))

    named = rows.select("row", F.size("prints").alias("blocks"), F.posexplode("prints").alias("at", "print"))
    named = settled(named.join(names, "print").select("row", "blocks", "at", "name"))
    whole = []
    for level in itertools.count():
        whole.append(named.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        named = named.where("blocks > 1")
        if named.isEmpty():
            break
        side = F.col("at") % 2
        pairs = named.groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        named = settled(pairs.join(names, ["left", "right"]).select(
            "row", F.ceil(F.col("blocks") / 2).alias("blocks"), "at", "name"))

    identities = whole[0]
    for more in whole[1:]:
        identities = identities.unionByName(more)
    identities = rows.drop("prints").join(identities, "row")
    first = F.struct(F.col("id").isNull(), "id", "row")
    groups = identities.groupBy("level", "name").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return identities.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "text_key")
