"""Toxicity scores from character n-grams.

A logistic regression over which n-grams a text has, with each n-gram's
feature scaled by its naive Bayes log-count ratio: how much more often toxic
texts have it than clean ones. That combines the ratios' quick grasp of rare
but telling n-grams with the regression's weighing of frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import settled
from .words import text_slices

BITS = 20  # n-grams are told apart by as many bits of a hash
UNTAUGHT = -20.0  # intercept where nothing could be learnt
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams of lower-case texts with a blank at
    either end, and the text that each one is from."""
    lowered = [f" {t.lower()} ".ljust(length) for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    hashes = np.zeros(max(0, len(chars) - length + 1), np.uint64)
    for i in range(length):
        hashes = hashes * MULTIPLIER + chars[i:i + len(hashes)]
    text = np.repeat(np.arange(len(texts)), sizes)[:len(hashes)]
    inside = np.ones(len(chars), bool)  # not reaching into the next text
    for i in range(1, length):
        inside[np.cumsum(sizes) - i] = False
    inside = inside[:len(hashes)]
    return ((hashes * MULTIPLIER) >> np.uint64(64 - BITS)).astype(np.int64)[inside], text[inside]


class Model:
    """Weights of the chosen n-grams and the intercept."""

    def __init__(self, grams: np.ndarray, length: int, weights: np.ndarray, intercept: float):
        self.length, self.weights, self.intercept = length, weights, intercept
        self.place = np.full(1 << BITS, -1, np.int32)
        self.place[grams] = np.arange(len(grams))

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (text, feature) that occur, each once."""
        grams, text = ngrams(texts, self.length)
        place = self.place[grams]
        pairs = np.unique(text[place >= 0] * len(self.weights) + place[place >= 0])
        return pairs // len(self.weights), pairs % len(self.weights)

    def score(self, texts: list[str]) -> np.ndarray:
        text, feature = self.present(texts)
        return 1 / (1 + np.exp(-self.intercept - np.bincount(text, self.weights[feature], len(texts))))


def lowest(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows, those with the smallest hashes in the
    column ``order``; each hash comes once."""
    total = rows.count()
    if total > most:
        # hashes are uniform, so this share of their range holds about as many rows
        rows = rows.where(F.col("order") < int(-(1 << 63) + (1 << 64) * (most / total)))
    rows = settled(rows.dropDuplicates(["order"]))
    if total > most:
        drawn = sorted(r.order for r in rows.select("order").collect())  # about ``most`` numbers
        if len(drawn) > most:
            rows = rows.where(F.col("order") < drawn[most])
    return rows


def draw(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the distinct ``rows``, those with the smallest hashes
    of all their columns. The same rows are drawn on every run."""
    return lowest(rows.withColumn("order", F.xxhash64(*rows.columns)), most).drop("order")


def draw_labelled(texts: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """What ``draw`` finds in the join of ``texts`` (``id``, ``text``) and
    ``labels`` (``id``, ``label`` 0 or 1). Only hashes of all texts are joined;
    the texts of the drawn rows are then read where they are."""
    hashes = texts.select("id", F.array(*[F.xxhash64("id", "text", F.lit(x)) for x in (0, 1)]).alias("orders"))
    drawn = lowest(hashes.join(labels, "id").select("id", "label", F.get("orders", "label").alias("order")), most)
    rows = texts.join(F.broadcast(drawn), "id").where(F.xxhash64("id", "text", "label") == F.col("order"))
    return settled(rows.dropDuplicates(["order"]).select("id", "text", "label"))


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", length: int = 5,
          features: int = 1024, sample_rows: int = 20_000, id_col: str = "doc_id",
          labels: DataFrame | None = None) -> Model:
    """Fit the classifier to rows with a text and a label 0 or 1. The labels may
    be in a table of their own, ``labels``, by the same id.

    At most ``sample_rows`` rows are used, drawn by a hash; rows with the same
    text but other ids are drawn apart, and repeated rows count once.
    ``features`` is the number of n-grams that the regression weighs, those
    whose shares in toxic and clean texts differ most clearly.
    Rows without a label are left out. Without rows of both labels nothing can
    be learnt to tell texts apart, so every text gets a score next to 0.
    """
    texts = labelled.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                            *([] if labels else [F.col(label_col).alias("label")]))
    known, label = F.col("label").isin(0, 1), F.col("label").cast("int")
    if labels:
        labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        rows = draw_labelled(texts, labels.where(known).withColumn("label", label), sample_rows)
    else:
        rows = draw(texts.where(known).withColumn("label", label), sample_rows)
    toxic, clean = (rows.where(F.col("label") == x).count() for x in (1, 0))
    if not toxic or not clean:
        return Model(np.zeros(0, np.int64), length, np.zeros(1), UNTAUGHT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            labels, at = batch.column("label").to_numpy(), 0
            for part in text_slices(batch.column("text")):
                grams, text = ngrams(part.to_pylist(), length)
                pairs = np.unique(text << BITS | grams)
                label = labels[at + (pairs >> BITS)]
                for x in (0, 1):
                    totals[x] += np.bincount(pairs[label == x] & (1 << BITS) - 1, minlength=1 << BITS)
                at += len(part)
        gram = np.flatnonzero(totals.any(axis=0))
        for some in np.array_split(gram, len(gram) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, totals[1][some], totals[0][some])],
                                             ["gram", "toxic", "clean"])

    counts = rows.mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    in_toxic, in_clean = (F.col("toxic") + 1) / (toxic + 2), (F.col("clean") + 1) / (clean + 2)
    clear = F.abs(in_toxic - in_clean) / F.sqrt((F.col("toxic") + F.col("clean") + 1))
    chosen = counts.select("gram", F.log(in_toxic / in_clean).alias("ratio"), clear.alias("clear")).orderBy(
        F.desc("clear"), "gram").limit(features).collect()
    grams, ratios = np.array([r.gram for r in chosen]), np.array([r.ratio for r in chosen])
    model = Model(grams, length, ratios, 0.0)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column("text")):
                table = np.zeros((len(part), len(ratios)))
                text, feature = model.present(part.to_pylist())
                table[text, feature] = ratios[feature]
                ends = pa.array(np.arange(len(part) + 1) * len(ratios), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(part)),
                                                  pa.ListArray.from_arrays(ends, pa.array(table.ravel()))], ["label", "scaled"])
                at += len(part)

    vectors = rows.select("label", "text").mapInArrow(scale, "label int, scaled array<double>").select(
        "label", array_to_vector("scaled").alias("features"))
    fitted = LogisticRegression(regParam=0.01, maxIter=50, standardization=False, labelCol="label").fit(vectors)
    return Model(grams, length, ratios * fitted.coefficients.toArray(), float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each whole text's score, 0 to 1, under the name ``into``, replacing
    a column of that name. NULL counts as an empty text; equal texts have equal
    scores, and every row keeps its other columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score([t or "" for t in part.to_pylist()]) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(into, score(F.col(text_col)))
