"""Judging URLs by host and path rules with a sorted sweep.

A host written backwards by labels (``net.example.www.``) starts with the
backwards host of each domain above it, so a rule covers an interval of keys,
and the intervals of rules are nested or apart. URLs and rules are dealt out by
key ranges and sorted; a sweep over a range keeps the rules whose interval it
is in on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 64  # keys drawn to place each boundary between ranges


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    in lower case; empty for NULL or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def range_boundaries(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut a sample of ``keys`` into ranges of equal number. They
    only decide where rows are worked on. A frequent key is there repeatedly."""
    wanted = ranges * SAMPLE_PER_RANGE
    share = min(1.0, wanted / max(1, keys.count()))
    drawn = sorted(r[0] for r in keys.sample(share, seed=0).limit(2 * wanted).collect())
    return [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range, key and kind, rules before URLs. Each entry of the
    stack holds the paths of one host's rules, by length."""
    stack: list[tuple[str, str, dict[int, dict[str, str]]]] = []
    current = None
    for batch in batches:
        rules, verdicts, keep = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("range", "key", "is_url", "host", "path", "verdict"))
        for i, (part, key, is_url, host, path, verdict) in enumerate(zip(*columns)):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                stack[-1][2].setdefault(len(path), {})[path] = verdict
                continue
            best = ("", None)
            for _, rule_host, by_length in stack:
                for length, paths in by_length.items():
                    found = paths.get(path[:length])
                    if found and len(rule_host) + length >= len(best[0]):
                        best = (rule_host + path[:length], found)
            keep.append(i)
            rules.append(best[0] if best[1] else None)
            verdicts.append(best[1])
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column("id"), kept.column("host"), kept.column("path"), pa.array(rules, pa.string()),
             pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (``host``, ``path``, ``verdict``) to every URL.

    A rule fits URLs of its host and all subdomains whose path starts with the
    rule's; of several the longest decides. Returns one row for each input row:
    the id, ``host``, ``path``, ``rule`` (host and path of the deciding rule, or
    NULL) and ``verdict`` (the rule's, or ``otherwise``). NULL URLs and those
    without ``://`` have empty hosts and fit no rule. Rules with a NULL are left
    out; if a rule is listed with two verdicts, "block" counts.

    Rows of one key are spread over all ranges that it fills, so that a host
    with a large part of all URLs is shared by many tasks.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    boundaries = range_boundaries(urls.select("key"), int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.arrow_udf("array<int>")
    def ranges(first: pa.Array, last: pa.Array) -> pa.Array:
        """The first and last range that keys between two keys can be in."""
        return pa.array([[bisect_left(boundaries, a), bisect_right(boundaries, b)]
                         for a, b in zip(first.to_pylist(), last.to_pylist())], pa.list_(pa.int32()))

    spread = F.pmod(F.xxhash64("id", "path"), F.get("ranges", F.lit(1)) - F.get("ranges", F.lit(0)) + 1)
    dealt = urls.withColumn("ranges", ranges("key", "key")).select(
        (F.get("ranges", F.lit(0)) + spread).cast("int").alias("range"), "key", F.lit(True).alias("is_url"), "id", "host",
        "path", F.lit(None).cast("string").alias("verdict"))
    usable = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    usable = usable.withColumn("key", host_key(F.col("host")))
    # keys under "net." end before "net/", as "/" follows "."
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    placed = usable.withColumn("ranges", ranges("key", end)).select(
        F.explode(F.sequence(F.get("ranges", F.lit(0)), F.get("ranges", F.lit(1)))).alias("range"), "key",
        F.lit(False).alias("is_url"), F.lit(None).cast(pages.schema[id_col].dataType).alias("id"), "host", "path", "verdict")
    mixed = dealt.unionByName(placed).repartitionById(len(boundaries) + 1, "range").sortWithinPartitions("range", "key", "is_url")
    kind = pages.schema[id_col].dataType.simpleString()
    judged = mixed.mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
