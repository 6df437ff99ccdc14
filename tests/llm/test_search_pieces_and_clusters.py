"""Ranked search, SentencePiece tokens and heap-bounded clusters against brute
force and the library, on small and odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from parcelytics.llm.clustering import cluster_vectors
from parcelytics.llm.lexical_search import search_documents
from parcelytics.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces

# the other columns' names clash with those used inside
SCHEMA = "doc_id long, text string, query int, score long, rank int, doc long, ids string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, *[None] * 5) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def random_texts(count):
    rng = random.Random(4)
    alphabets = ["aeinrst ", "ab cdeé \n\t▁12日本語<s>😀\x00ñ", "-= ", "etaoin.,' "]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60))) for _ in range(count)]


def test_pieces_are_those_of_the_library(spark, library):
    texts = [None, "", " ", "  two  blanks ", "<s>", "x" * 30_000, "long text " * 5000, " " * 5000, *random_texts(800)]
    docs = table(spark, [*enumerate(texts), (3, texts[3])])
    rows = encode_pieces(docs, decoded_into="back").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want and r.back == library.decode(want)
    assert encode_pieces(docs.limit(0)).count() == 0


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(6)
    lists = [[rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 12))]
             for _ in range(500)]
    rows = spark.createDataFrame([(i, bytearray(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(lists)],
                                 "doc_id int, token_ids binary")
    got = {r.doc_id: r.text for r in decode_pieces(rows).collect()}
    assert got == {i: library.decode(ids) for i, ids in enumerate(lists)}


def test_longest_pieces_that_do_not_stand_are_given_up():
    # a vocabulary in which the longest match is often not what merging gives
    pieces = [(t, -float(i), 1) for i, t in enumerate(["bc", "ab", "cd", "abc", "▁", "a", "b", "c", "d"])]
    vocabulary = PieceVocabulary(pieces, "?").prepare()
    for text in ("abcd", "ababcd", "cdab", "abab", "bcbcd", "dabcabcd"):
        assert vocabulary.split(text) == vocabulary.merge(text)


def brute_force_search(docs, queries, count):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    number, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c in counted:
            longer = 25 + 75 * c.total() * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * longer)) for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("postings", [20, 1_000_000])
def test_search_finds_the_best_documents(spark, monkeypatch, postings):
    monkeypatch.setattr("parcelytics.llm.lexical_search.BLOCK_POSTINGS", postings)
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "ÄxyZ1"]
    texts = [" ".join(words[min(int(rng.expovariate(0.12)), 39)] for _ in range(rng.randint(1, 40))) for _ in range(400)]
    docs = [*enumerate(texts), (500, None), (501, ""), (502, "..."), (None, texts[0]), (7, texts[7]), *((600 + i, texts[5]) for i in range(30))]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)] + [(30, None), (31, "!"), (32, "unknown"), (33, texts[5].lower())]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    got = search_documents(table(spark, docs).repartition(3), asked, count=10, queries_at_once=20)
    assert sorted(map(tuple, got.collect())) == brute_force_search(docs, queries, 10)


def test_search_of_empty_tables(spark):
    none, some = table(spark, []), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_documents(none, some).count() == 0
    assert search_documents(table(spark, [(1, "a")]), some.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def plain_clusters(rows, clusters, rounds):
    ids, vectors = [i for i, _ in rows], np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), rows[i][1]))
    centroids = vectors[order[:clusters]]

    def squares():
        return ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        nearest = squares().argmin(axis=1)
        centroids = np.array([vectors[nearest == i].sum(axis=0) // max((nearest == i).sum(), 1) if (nearest == i).any() else c
                              for i, c in enumerate(centroids)])
    return Counter(zip(ids, squares().argmin(axis=1).tolist(), squares().min(axis=1).tolist())), centroids.tolist()


def test_clusters_equal_those_of_comparing_all(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 5))
    rows = [(i, (middles[i % 6] + rng.normal(size=5) * 0.4).tolist()) for i in range(3000)]
    rows += [(4000 + i, [0.5] * 5) for i in range(1500)] + [rows[10], (9000, [3e5] * 5)]  # copies, a repeated row, a far one
    odd = [(5000, None), (5001, [1.0] * 4), (5002, [1.0, None, 1.0, 1.0, 1.0]), (5003, [float("nan")] * 5), (5004, [])]
    table_ = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(3)
    for clusters, rounds in ((12, 6), (1, 2), (40, 0)):
        got = cluster_vectors(table_, clusters=clusters, rounds=rounds, dimensions=5)
        want, centroids = plain_clusters(rows, clusters, rounds)
        assert Counter(map(tuple, got.members.collect())) == want
        assert [r.centroid for r in got.centroids.orderBy("cluster").collect()] == centroids
    few = cluster_vectors(table_.where("vec_id < 3"), dimensions=5)
    assert few.centroids.count() == 3 and {r.distance for r in few.members.collect()} == {0}
    assert cluster_vectors(table_.where("vec_id < 0"), dimensions=5).members.count() == 0
