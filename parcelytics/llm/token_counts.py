"""Exact token counts for every prefix of a text.

A BPE encoding can be grown from left to right: the encoding of a word's
prefix is the encoding of a shorter prefix plus one token, and that token is
the only one that merging would leave standing beside the token before it.
So one pass over a word fills a table of counts for all its prefixes, and the
tables of a text's words add up to the table of the text. The table answers
how many tokens a truncated text has, or how much of it fits a budget,
without encoding anything again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import ByteBpe, default_vocabulary
from .words import SPACE, character_classes, split_words, text_slices


class PrefixCounter:
    """Token counts of words' prefixes, remembered for repeated words.
    ``remember`` bounds the words and token pairs kept in memory."""

    def __init__(self, bpe: ByteBpe, remember: int = 500_000):
        self.bpe, self.remember = bpe, remember
        self.spaces = {chr(c) for c in np.flatnonzero(character_classes() == SPACE)}
        # tokens are numbered in the order of their making, single bytes first
        self.size = 256 + len(bpe.pair_keys)
        number = np.zeros(bpe.size, np.int64)
        number[bpe.byte_ids], number[bpe.pair_made] = np.arange(256), 256 + bpe.pair_ranks
        left, right, made = (number[ids] for ids in (*np.divmod(bpe.pair_keys, bpe.size), bpe.pair_made))
        self.merges = dict(zip((left * self.size + right).tolist(), made.tolist()))
        by_making = np.argsort(made)
        self.left_part, self.right_part = ([*range(256), *part[by_making].tolist()] for part in (left, right))
        self.ids = {bpe.token_bytes[i]: int(number[i]) for i in (*bpe.byte_ids, *bpe.pair_made)}
        self.beginnings = {t[:n] for t in self.ids for n in range(len(t) + 1)}
        self.places: dict[bytes, tuple] = {}
        self.beside: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def place(self, data: bytes) -> tuple[dict[int, tuple], list[tuple[int, int]], bytes]:
        """What tells how to go on after ``data``: the longest end of it that a
        token begins with. With it come the places that follow by the next
        byte, as far as they are known, and the tokens that ``data`` ends with,
        longest first, each with its length."""
        while data not in self.beginnings:
            data = data[1:]
        known = self.places.get(data)
        if known is None:
            ends = [(len(data) - i, self.ids[data[i:]]) for i in range(len(data)) if data[i:] in self.ids]
            known = self.places[data] = ({}, ends, data)
        return known

    def stand_side_by_side(self, left: int, right: int) -> bool:
        """Whether encoding both tokens' bytes in a row gives just the two.

        Their merges are undone from the last one back. The two stay apart if
        at no time the tokens on either side of the border had a merge that
        came before the next one within a side."""
        if len(self.beside) >= 2 * self.remember:
            self.beside.clear()
        key, before, apart = left * self.size + right, self.size, None
        while apart is None:
            if self.merges.get(left * self.size + right, before) < before:
                apart = False
            elif left < 256 and right < 256:
                apart = True
            elif left > right:
                before, left = left, self.right_part[left]
            else:  # of equal merges the one further left comes first
                before, right = right + 1, self.left_part[right]
        self.beside[key] = apart
        return apart

    def count_words(self, words: list[str]) -> list[bytes]:
        """For each word, int32 counts by the character its prefix ends with.
        New words are taken in sorted order, so that each one goes on from
        the prefix it shares with the word before."""
        if len(self.words) >= self.remember:
            self.words.clear()
        previous, last, counts, places = b"", [-1], [0], [self.place(b"")]
        tokens, beside = self.size, self.beside
        for word in sorted({w for w in words if w not in self.words}):
            data = word.encode()
            shared = next((i for i, (a, b) in enumerate(zip(previous, data)) if a != b), min(len(previous), len(data)))
            del last[shared + 1:], counts[shared + 1:], places[shared + 1:]
            place = places[-1]
            for end, byte in enumerate(data[shared:], shared + 1):
                following = place[0].get(byte)
                if following is None:
                    following = place[0][byte] = self.place(place[2] + bytes([byte]))
                place = following
                places.append(place)
                for size, token in place[1]:
                    if size == end:
                        break
                    left = last[end - size]
                    fits = beside.get(left * tokens + token)
                    if fits or fits is None and self.stand_side_by_side(left, token):
                        break
                last.append(token)
                counts.append(counts[end - size] + 1)
            previous = data
            table = counts[1:]
            if len(data) > len(word):
                table = [c for c, after in zip(table, [*data[1:], 0]) if after & 0xC0 != 0x80]
            if word in ("'re", "'ve", "'ll"):  # cut short, these are a quote and a letter
                table[1] = 2
            self.words[word] = array("i", table).tobytes()
        return [self.words[w] for w in words]

    def count_with_specials(self, text: str) -> np.ndarray:
        """Counts for a text that holds special tokens' strings. A prefix that
        ends inside such a string has it as ordinary text."""
        parts, done, before = [], 0, ""
        for piece in regex.split("(" + "|".join(map(regex.escape, self.bpe.special)) + ")", text):
            if piece in self.bpe.special:
                inside = [self.count_texts([before + piece[:n]])[0][-1] for n in range(1, len(piece))]
                here = int(parts[-1][-1]) if before else done
                parts.append(np.array([*(done + n for n in inside), here + 1], np.int32))
                done, before = here + 1, ""
            elif piece:
                parts.append(done + self.count_texts([piece])[0])
                before = piece
        return np.concatenate(parts)

    def count_texts(self, texts: list[str]) -> list[np.ndarray]:
        words = split_words(texts)
        first, index = words.distinct()
        raw = words.data.tobytes()
        distinct = [raw[a:a + n].decode() for a, n in zip(words.starts[first].tolist(), words.lengths[first].tolist())]
        ends = np.append(0, words.text_ends)
        tables = self.count_words(distinct)
        sizes = np.array([len(t) // 4 for t in tables], np.int64)
        flat = np.frombuffer(b"".join(tables), np.int32)
        table_ends = np.cumsum(sizes)
        length = sizes[index]
        stop = np.append(0, np.cumsum(length))
        totals = np.append(0, np.cumsum(flat[table_ends - 1][index])).astype(np.int64)
        before = np.repeat(totals[ends[:-1]], np.diff(ends))
        place = np.repeat(table_ends[index] - length - stop[:-1], length) + np.arange(stop[-1])
        result = (flat[place] + np.repeat(totals[:-1] - before, length)).astype(np.int32)
        # White space before a word is split so that its last character joins
        # the word. A prefix that ends there has all of it as one word.
        leading = np.array([w[0] in self.spaces for w in distinct], bool)
        blank = leading & np.array([w[-1] in self.spaces for w in distinct], bool)
        joined = np.flatnonzero(blank[index[:-1]] & leading[index[1:]]) + 1
        joined = joined[~np.isin(joined, ends)]
        runs = self.count_words([distinct[index[i - 1]] + distinct[index[i]][0] for i in joined])
        for i, run in zip(joined, runs):
            result[stop[i]] = totals[i - 1] - before[i] + np.frombuffer(run, np.int32)[-1]
        return np.split(result, stop[ends[1:-1]])


def prefix_token_counts(docs: DataFrame, text_col: str = "text", into: str = "prefix_tokens",
                        vocabulary: str | None = None) -> DataFrame:
    """Add a table of token counts (``array<int>``) under the name ``into``,
    replacing a column of that name: entry n is the number of tokens of the
    text's first n characters, exactly as if they were encoded alone.

    NULL and empty texts have an empty table. Every row keeps its other
    columns, repeated rows too.
    """
    bpe = ByteBpe.load(vocabulary or default_vocabulary())
    docs = docs.drop(into)
    names = [*docs.columns, into]
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(bpe)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(text_col), 1 << 19):
                texts = [t or "" for t in part.to_pylist()]
                plain = iter(counter.count_texts([t for t in texts if not any(s in t for s in bpe.special)]))
                tables = [counter.count_with_specials(t) if any(s in t for s in bpe.special) else next(plain)
                          for t in texts]
                offsets = np.cumsum([0, *map(len, tables)]).astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, np.concatenate(tables).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(part)).columns, column], names)
                at += len(part)

    return docs.mapInArrow(count, schema)


def tokens_of_prefix(counts: Column | str, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters (of all, if fewer)."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    characters = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(counts))
    return F.when(characters <= 0, 0).otherwise(F.get(counts, characters - 1))


def characters_within(counts: Column | str, budget: int) -> Column:
    """The longest prefix, in characters, of at most ``budget`` tokens."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    fits = F.array_position(F.reverse(F.transform(counts, lambda n: n <= budget)), True)
    return F.when(fits == 0, 0).otherwise(F.size(counts) - fits + 1)
