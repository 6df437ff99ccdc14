"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one adds token ids. Every result is
written, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelytics.llm.encoding import encode
from parcelytics.llm.exact_duplicates import exact_duplicates
from parcelytics.llm.keeping import keep_decided
from parcelytics.llm.mixing import mix_sources
from parcelytics.llm.near_duplicates import near_duplicates
from parcelytics.llm.queries import TOXIC_FROM, documents, toxicity_model
from parcelytics.llm.toxicity import score_toxicity
from parcelytics.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text does not look toxic, learnt from the labels. All
    are kept if the labels do not cover both toxic and clean documents."""
    scored = score_toxicity(docs, toxicity_model(spark, docs, sf_dir), into="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_decided(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_decided(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that no source dominates, in random order."""
    return mix_sources(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids. ``round_trip`` says whether the ids
    decode to the text again."""
    encoded = encode(docs, decoded_into="__decoded")
    return encoded.withColumn("round_trip", F.col("__decoded") == F.coalesce("text", F.lit(""))).drop("__decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Results are written to a
    new folder under the cluster's shared one."""
    docs = documents(spark, sf_dir)
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
