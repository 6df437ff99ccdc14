"""Finding licence texts by diagonal voting.

Every pair of neighbouring words in a document that also stands in a licence
template votes for an offset: the document's position minus the template's.
Where a template's text occurs, its votes meet at one offset, or at close ones
if words were added or left out. So an occurrence is a cluster of votes. It
counts only with the words that tell the licence from others, such as its name
and version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Words of a licence text, lower case, and the label they stand for.
    An ``exact`` template counts only where all its words stand in a row, any
    other only where all ``needed`` words are found."""

    label: str
    text: str
    exact: bool = False
    needed: str = ""

    @property
    def mark(self) -> str:
        """A word that every occurrence has, the first of the longest as they
        tend to be rare; empty if there is none."""
        return max((self.text if self.exact else self.needed).split(), key=len, default="")


def versions(name: str, number: str) -> tuple[str, ...]:
    """The usual ways to write a licence's name with its version."""
    return tuple(f"{name} {v}{number}" for v in ("version ", "v ", "v", ""))


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
GRANTED = ("licensed", "released", "distributed", "published", "available", "provided", "shared", "dual licensed")
WORKS = ("work", "text", "document", "book", "file", "image", "software", "code", "program", "data", "dataset")
#: What licences are called, by label. All words of a name are needed. A name
#: that has other meanings as well, like MIT, counts only beside words about licences.
NAMES = {
    "agpl-3.0": (*versions("affero general public license", "3"), *versions("agpl", "3"), "the agplv3", "under agplv3", "agplv3 license"),
    "apache-1.1": (*versions("apache license", "1 1"), *versions("apache software license", "1 1"), "apache 1 1"),
    "apache-2.0": (*versions("apache license", "2"), *versions("apache software license", "2"), "apache 2 0", "apache 2 license",
                   "apache v2 license"),
    "bsd": ("bsd license", "bsd licensed", "bsd style license", "bsd 2 clause", "bsd 3 clause", "bsd 4 clause", "2 clause bsd",
            "3 clause bsd", "4 clause bsd", *(f"{granted} under bsd" for granted in GRANTED)),
    "cc-by": ("creative commons attribution",),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "cc-by-nc-nd": ("cc by nc nd", *(f"creative commons attribution {nc} {nd}" for nc in ("noncommercial", "non commercial")
                                     for nd in ("noderivatives", "noderivs", "no derivatives", "no derivs"))),
    "cc-by-nc-sa": ("cc by nc sa", *(f"creative commons attribution {nc} {sa}" for nc in ("noncommercial", "non commercial")
                                     for sa in ("sharealike", "share alike"))),
    "cc-by-nd": ("cc by nd", *(f"creative commons attribution {nd}" for nd in ("noderivatives", "noderivs", "no derivatives", "no derivs"))),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "gpl-2.0": (*versions("general public license", "2"), *versions("gpl", "2"), "the gplv2", "under gplv2", "gplv2 license"),
    "gpl-3.0": (*versions("general public license", "3"), *versions("gpl", "3"), "the gplv3", "under gplv3", "gplv3 license"),
    "lgpl-2.0": (*versions("library general public license", "2"), *versions("lgpl", "2")),
    "lgpl-2.1": (*versions("lesser general public license", "2 1"), *versions("lgpl", "2 1")),
    "lgpl-3.0": (*versions("lesser general public license", "3"), *versions("lgpl", "3"), "the lgplv3", "under lgplv3", "lgplv3 license"),
    "isc": ("isc license", "isc licensed", "license identifier isc"),
    "mit": ("mit license", "mit licensed", "license identifier mit", "expat license", *(f"{granted} under mit" for granted in GRANTED)),
    "mpl-1.1": (*versions("mozilla public license", "1 1"), *versions("mpl", "1 1")),
    "mpl-2.0": (*versions("mozilla public license", "2"), *versions("mpl", "2")),
    "public-domain": ("dedicated to the public domain", "released into the public domain", "released to the public domain",
                      "placed in the public domain", "public domain dedication", "cc0 1 0", "cc0 license", "creative commons zero",
                      *(f"{work} is in the public domain" for work in WORKS)),
    "zlib": ("zlib license", "zlib licensed", "zlib libpng license", "license identifier zlib"),
}
#: Longer notices, found as well where a few of their words differ.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", needed="apache 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             needed="redistribution"),
    Template("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following "
             "disclaimer", needed="redistributions"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3", needed="general 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
             "provided that the above copyright notice and this permission notice appear in all copies", needed="permission fee"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", needed="permission"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", needed="mozilla 2"),
    Template("public-domain", "this work has been dedicated to the public domain", needed="public domain"),
    Template("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
             needed="altered misrepresented"),
    *(Template(f"{label}-{number.replace(' ', '.')}", f"{name} public license as published by the free software foundation either "
               f"version {number.removesuffix(' 0')} of the license", needed=f"{name} {number.removesuffix(' 0')}")
      for label, name, number in (("gpl", "general", "2 0"), ("gpl", "general", "3 0"), ("lgpl", "lesser general", "2 1"),
                                  ("lgpl", "lesser general", "3 0"), ("agpl", "affero general", "3 0"))),
    *(Template(f"{label}-{number.replace(' ', '.')}", f"version {number.removesuffix(' 0')} of the gnu {name} public license",
               needed=f"{name} {number.removesuffix(' 0')}")
      for label, name, number in (("gpl", "general", "2 0"), ("gpl", "general", "3 0"), ("lgpl", "lesser general", "2 1"),
                                  ("lgpl", "lesser general", "3 0"), ("agpl", "affero general", "3 0"))),
)
LICENCES = NOTICES + tuple(
    Template(label, spelled, needed=spelled) for label, names in NAMES.items() for name in names
    for spelled in sorted({name, name.replace("license", "licence")}))


def words(text_col: str) -> Column:
    """The text's words: runs of a-z, digits and non-ASCII characters, after
    A-Z became lower case. The Kelvin sign would turn into an ASCII k."""
    text = F.lower(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_extract_all(text, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def word_count(text_col: str) -> Column:
    """The number of ``words``; for that, case does not matter."""
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Word pairs of the templates with their positions; as small as the list
    of templates."""
    rows = []
    for number, t in enumerate(templates):
        parts = t.text.split()
        rows += [(number, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    pairs = spark.createDataFrame(rows, "template int, place int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def template_facts(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each template. ``needed`` has, for each word needed, the
    positions of the pairs that it is in."""
    rows = []
    for number, t in enumerate(templates):
        parts = t.text.split()
        needed = [[i for i, pair in enumerate(zip(parts, parts[1:])) if word in pair] for word in t.needed.split()]
        rows.append((number, t.label, t.exact, len(parts), needed))
    return spark.createDataFrame(rows, "template int, label string, exact boolean, length int, needed array<array<int>>")


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + LICENCES, id_col: str = "doc_id",
                  text_col: str = "text", drift: int = 3, coverage: float = 0.8) -> DataFrame:
    """Occurrences of licence templates in whole texts.

    Returns one row for each occurrence: the id, ``text_key`` (a hash that
    tells rows of the same id apart), ``label``, ``exact``, ``start`` and
    ``end`` (word positions from 0, end excluded) and ``covered``, the share of
    the template's word pairs that it has. Votes whose offsets differ by at
    most ``drift`` belong together; occurrences below ``coverage`` or without
    a needed word are dropped. Of inexact occurrences within one another only
    the longest is returned: "cc by nc sa" is not "cc by nc" as well. NULL, empty and one-word texts have none, and repeated rows count once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), words(text_col).alias("words"))
    marks = {t.mark for t in templates}
    if all(marks):
        texts = texts.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(marks)))))
    pairs = F.when(F.size("words") > 1, F.transform(
        F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1))))
    votes = texts.select("*", F.posexplode(pairs).alias("at", "pair"))
    known = F.broadcast(template_pairs(docs.sparkSession, templates))
    votes = votes.join(known, "pair").where(
        (F.get("words", F.col("at")) == F.col("first")) & (F.get("words", F.col("at") + 1) == F.col("second")))

    key = ["id", "text_key", "template"]
    diagonals = votes.groupBy(*key, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))
    diagonals = diagonals.join(F.broadcast(template_facts(docs.sparkSession, templates)), "template")
    full = F.size("places") == F.col("length") - 1
    exact = diagonals.where(F.col("exact") & full).select(
        "id", "text_key", "label", "exact", F.col("diagonal").alias("start"),
        (F.col("diagonal") + F.col("length")).alias("end"), F.lit(1.0).alias("covered"))

    diagonals = diagonals.where(~F.col("exact"))
    one = "PARTITION BY id, text_key, template ORDER BY diagonal"
    apart = diagonals.withColumn("apart", F.expr(f"coalesce(diagonal - lag(diagonal) OVER ({one}) > {drift}, true)"))
    clusters = apart.withColumn("cluster", F.expr(f"sum(int(apart)) OVER ({one})")).groupBy(
        *key, "label", "exact", "length", "needed", "cluster").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + 2).alias("end"))
    similar = clusters.withColumn("covered", F.size("found") / (F.col("length") - 1)).where(
        (F.col("covered") >= coverage) & F.forall("needed", lambda places: F.arrays_overlap(places, F.col("found"))))
    longest = similar.withColumn("reached", F.expr(
        "max(end) OVER (PARTITION BY id, text_key ORDER BY start, end DESC, covered DESC, template "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")).where("reached IS NULL OR end > reached")
    return exact.unionByName(longest.select(exact.columns))


def licence_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``find_licences`` finds, by document.

    Returns one row for each input row: the id, ``n_words``, ``n_base`` (places
    of the exact phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, else NULL), ``base_labels`` and ``labels`` (those of phrases,
    and all; distinct, sorted, joined by commas) and ``score``, the best share
    of a template found, 0 without any. Rows without words have no labels.
    """
    found = find_licences(docs, id_col=id_col, text_col=text_col)
    base = F.when(F.col("exact"), F.col("start"))
    found = found.groupBy("id", "text_key").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("covered").alias("score"))
    rows = docs.select(F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__key"), word_count(text_col).alias("n"))
    same = F.col("__id").eqNullSafe(F.col("id")) & (F.col("__key") == F.col("text_key"))
    joined = lambda c: F.coalesce(F.array_join(F.sort_array(c), ","), F.lit("")).alias(c)
    return rows.join(found, same, "left").select(
        F.col("__id").alias(id_col), F.col("n").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), joined("base_labels"), joined("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
