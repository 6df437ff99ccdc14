"""The corpus operators applied to the tables of one folder, with the settings
used in production. Each returns one row for each document, page or search
result; whole texts are reduced to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .clustering import cluster_vectors
from .encoding import encode
from .exact_duplicates import exact_duplicates
from .lexical_search import search_documents
from .licenses import licence_summary
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .pieces import encode_pieces
from .sharding import shard_documents
from .token_counts import prefix_token_counts
from .toxicity import Model, score_toxicity, train
from .url_filters import judge_urls

TOXIC_FROM = 0.3  # texts that score as much count as toxic

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with large sources toned down: each source's share follows
    the square root of its size."""
    return mix_sources(documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates(documents(spark, root), shingle_words=3, similarity=0.85)
    # by id, so that all rows of a repeated document agree
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    they decode to."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode(documents(spark, root).select("doc_id", "text"), decoded_into="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    return licence_summary(documents(spark, root))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    return shard_documents(documents(spark, root), shards=8).select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def held_out(id_col: str = "doc_id"):
    """A quarter of the documents, whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    labels = table(spark, root, "labels").where(~held_out())
    return train(docs, labels=labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root).select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, root), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    docs = prefix_token_counts(documents(spark, root).select("doc_id", "text"))
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.coalesce(
        F.get("prefix_tokens", F.size("prefix_tokens") - 1), F.lit(0)).cast("long").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > 512)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages"), rules)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(documents(spark, root))


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of SentencePiece tokens of every document, begin and end
    included, and digests of its packed ids and of the text they decode to."""
    encoded = encode_pieces(documents(spark, root).select("doc_id", "text"), decoded_into="decoded")
    return encoded.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding among 40, with the summed distances of
    its cluster and of all, and a digest of the cluster's centroid."""
    found = cluster_vectors(table(spark, root, "embeddings"))
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    about = sums.withColumn("inertia", F.expr("sum(cluster_inertia) OVER ()")).join(found.centroids, "cluster").select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    # a row for each of the 40 clusters
    return found.members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return search_documents(documents(spark, root), table(spark, root, "benchmark"))
