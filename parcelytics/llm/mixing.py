"""Mixing a corpus's sources to target weights by repeating documents.

Each source has a rate: how often its documents are to appear on average. How
often one document appears is drawn from the Poisson distribution with that
mean, by inverting it at a number that a hash of the document gives. So the
draw needs no state, repeats exactly, and is the same on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import settled

FEW_SOURCES = 10_000  # rates that are sent to every task, about 1 MB
LARGEST_MEAN = 64.0  # of a single draw; a larger rate is the sum of several


def poisson(mean: Column, seed: Column) -> Column:
    """A Poisson number with the given mean, decided by ``seed``."""
    draws = F.greatest(F.lit(1), F.ceil(mean / LARGEST_MEAN).cast("int"))
    part = mean / draws
    # beyond this count the distribution holds less than a double can tell
    most = F.ceil(part + 12 * F.sqrt(part) + 20).cast("int")

    def one_draw(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, draw), 11) / F.lit(float(1 << 53))
        start = F.struct(F.exp(-part).alias("term"), F.exp(-part).alias("below"), F.lit(0).alias("count"))

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * part / k
            return F.struct(term.alias("term"), (state["below"] + term).alias("below"),
                            (state["count"] + (state["below"] <= uniform).cast("int")).alias("count"))

        return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, draw: total + one_draw(draw))


def source_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str | None, float] | None,
                 smoothing: float, epochs: float) -> DataFrame:
    """The repetition rate of every source: its share of the mix, in bytes,
    over its share of the corpus, times ``epochs``."""
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + F.lit(1)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        sizes = sizes.join(given, F.col("source").cast("string").eqNullSafe(F.col("name"))).drop("name")
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    # one row of totals beside each source
    return sizes.join(F.broadcast(totals)).select(
        "source", (F.col("weight") / F.col("all_weights") * F.col("all_bytes") / F.col("bytes") * epochs).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5,
                epochs: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", copy_col: str = "copy") -> DataFrame:
    """Repeat documents so that sources take their target shares of the bytes,
    and shuffle the whole result.

    ``weights`` gives the shares by source (any scale; sources it leaves out
    get none). Without it a source's share is proportional to its bytes to the
    power ``smoothing``: 1 keeps the corpus's shares, 0 makes all equal. The
    result has about ``epochs`` times the bytes of the sources in the mix.

    Returns the rows' own columns and ``copy_col``, from 1, which replaces a
    column of that name. NULL is a source like any other. Documents with NULL
    or empty texts take part. Rows that are equal in id and text are drawn
    alike. An empty table gives an empty result.
    """
    rates = source_rates(docs, source_col, text_col, weights, smoothing, epochs)
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    columns = [docs[c] for c in docs.columns if c != copy_col]
    rates = settled(rates.toDF("__source", "__rate"))
    if rates.count() <= FEW_SOURCES:  # no shuffle of documents by source
        rates = F.broadcast(rates)
    mixed = docs.join(rates, docs[source_col].eqNullSafe(F.col("__source")))
    copies = mixed.select(*columns, key.alias("__key"), poisson(F.col("__rate"), key).alias("__count"))
    copies = copies.where("__count > 0").withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("__count"))))
    order = F.xxhash64(F.lit("order"), "__key", copy_col)
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop(
        "__key", "__count", "__order")
