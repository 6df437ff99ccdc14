"""Ranked search for the documents that share the most telling words with a
query, by the Best Position Algorithm.

Each task turns its documents, a block at a time, into impact lists: for every
term of the queries, the documents that hold it by falling impact. A query reads
its terms' lists from the top, all at the same pace. Each document found is
looked up in the other lists directly, which gives its full score and marks its
place in every list. Up to the first unmarked place of a list all documents are
known, so no unknown one can score more than the impacts at these places add up
to. Once that is less than the lowest of the best scores so far, the search of
the block ends. The best scores stay for a task's next blocks, which end sooner.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_POSTINGS = 1_000_000
FOUND = "query int, doc long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, in
    UTF-8; only A-Z are lower-cased."""
    return TERM.findall(text.lower()) if text else []


def texts_of(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, bytes | None]]:
    at = 0
    for part in text_slices(batch.column(column)):
        for text in part.cast(pa.binary()).to_pylist():
            yield at, text
            at += 1


def count_terms(wanted: frozenset[bytes]):
    """For each wanted term, the documents that hold it. The empty term stands
    for all documents with terms and for the number of all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for batch in batches:
            for _, text in texts_of(batch, "text"):
                terms = terms_of(text)
                documents += bool(terms)
                length += len(terms)
                holding.update(wanted.intersection(terms))
        rows = [(b"", documents, length), *((t, n, 0) for t, n in holding.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["term", "documents", "length"])

    return count


class ImpactLists:
    """The postings of a block of documents. ``order`` has them list by list,
    each by falling impact; ``keys`` and ``place`` lead from a term and a
    document straight to their posting's place there."""

    def __init__(self, terms: int, documents: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        order = np.lexsort((doc, -impact, term))
        self.documents = documents
        self.doc, self.impact = doc[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(terms + 1))
        keys = term[order] * documents + self.doc
        self.place = np.argsort(keys)
        self.keys = keys[self.place]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        start, end = self.ends[terms], self.ends[terms + 1]
        terms, weights, start, end = (x[start < end] for x in (terms, weights, start, end))
        seen = np.zeros(len(self.doc), bool)
        known = np.zeros(self.documents, bool)
        first_unseen, read, pace = start.copy(), start.copy(), 8
        while len(terms):
            places = np.concatenate([np.arange(a, min(a + pace, b)) for a, b in zip(read, end)])
            read, pace = np.minimum(read + pace, end), pace * 2
            new = np.unique(self.doc[places])
            new = new[~known[new]]
            known[new] = True
            if len(new):  # direct accesses to all lists
                keys = terms[:, None] * self.documents + new
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                held = self.keys[at] == keys
                place = self.place[at]
                seen[place[held]] = True
                best.add(new, (np.where(held, self.impact[place], 0) * weights[:, None]).sum(axis=0))
            for i, (a, b) in enumerate(zip(first_unseen, end)):
                rest = seen[a:b]
                first_unseen[i] = b if rest.all() else a + rest.argmin()
            open_ = first_unseen < end
            if not open_.any() or (self.impact[first_unseen[open_]] * weights[open_]).sum() < best.lowest():
                break


class Best:
    """The ``count`` best documents of a query so far: scores above 0 and ids,
    highest first, ties to smaller ids."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.block_ids = self.ids

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        fit = scores >= max(self.lowest(), 1)
        scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, self.block_ids[docs[fit]])
        order = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[order], ids[order]

    def lowest(self) -> int:
        """The score that a document must reach to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 0


def impact(times: int, length: int, documents: int, all_terms: int) -> int:
    """How much a term counts in a document of ``length`` terms."""
    longer = 25 + 75 * length * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 8 * longer)


def search_blocks(queries: list[Counter], weights: dict[bytes, int], documents: int, all_terms: int, count: int):
    """The best documents of one task for each query."""
    number = {t: i for i, t in enumerate(weights)}
    asked = [[t for t in q if weights.get(t)] for q in queries]
    asked = [(np.array([number[t] for t in ts], np.int64), np.array([q[t] * weights[t] for t in ts], np.int64))
             for ts, q in zip(asked, queries)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in queries]
        ids, postings = [], []

        def finish() -> None:
            if postings:
                lists = ImpactLists(len(number), len(ids), *np.array(postings, np.int64).T)
                for (terms, weight), found in zip(asked, best):
                    found.block_ids = np.array(ids)
                    lists.search(terms, weight, found)
            ids.clear()
            postings.clear()

        for batch in batches:
            doc_ids = batch.column("doc").to_pylist()
            for row, text in texts_of(batch, "text"):
                terms = terms_of(text)
                for term, times in Counter(filter(number.__contains__, terms)).items():
                    postings.append((number[term], len(ids), impact(times, len(terms), documents, all_terms)))
                ids.append(doc_ids[row])
                if len(postings) >= BLOCK_POSTINGS:
                    finish()
        finish()
        for query, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), query, np.int32)), pa.array(found.ids), pa.array(found.scores)],
                    ["query", "doc", "score"])

    return search


def search_documents(docs: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_id: str = "item_id", query_text: str = "text", queries_at_once: int = 5000) -> DataFrame:
    """For each query, the ``count`` documents with the highest scores above 0.

    Returns the query's id, ``rank`` (from 1, ties to smaller document ids), the
    document's id and ``score``. A term weighs more the fewer documents hold
    it, and counts as often as the query has it; in a document it counts more
    the more often it stands there and the shorter the document is.

    NULL and empty texts have no terms: such documents are never found and such
    queries find nothing. Documents without an id count but are not returned.
    Repeated documents are found each, repeated rows of ``queries`` once. The
    documents are read twice for every ``queries_at_once`` queries, which
    bounds what the driver and a task hold of them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(query_id, F.col(query_text).alias("text")).where("text IS NOT NULL").distinct()
    waiting, parts = asked.toLocalIterator(), []
    while some := list(itertools.islice(waiting, queries_at_once)):
        parts.append(search_some(rows, queries, some, count, query_id))
    if not parts:
        kind = queries.schema[query_id].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"{query_id} {kind}, rank int, {id_col} long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select(query_id, "rank", F.col("doc").alias(id_col), "score")


def search_some(rows: DataFrame, queries: DataFrame, some: list, count: int, query_id: str) -> DataFrame:
    terms = [Counter(terms_of(r.text.encode())) for r in some]
    counted = rows.select("text").mapInArrow(count_terms(frozenset().union(*terms)), "term binary, documents long, length long")
    totals = {bytes(r.term): r for r in counted.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect()}
    everything = totals.pop(b"", None)
    documents, all_terms = (everything.documents, everything.length) if everything else (0, 0)
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.documents + 1))) for t, r in totals.items()}
    found = rows.where("doc IS NOT NULL").mapInArrow(search_blocks(terms, weights, documents, all_terms, count), FOUND)
    # at most ``count`` rows for each query and task
    found = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC, doc)")).where(F.col("rank") <= count)
    names = rows.sparkSession.createDataFrame([(i, r[query_id]) for i, r in enumerate(some)],
                                              f"query int, {query_id} {queries.schema[query_id].dataType.simpleString()}")
    return found.join(F.broadcast(names), "query")
