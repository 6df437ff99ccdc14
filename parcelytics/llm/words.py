"""Splitting batches of texts into the words of byte-level BPE.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out for all characters of a batch at once from their classes.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
HASH_BASE = 0x9E3779B97F4A7C15 | 1


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "?" for c in range(0x110000))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            classes[found.start():found.end()] = kind
    return classes


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int = HASH_BASE) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, the same wherever it stands."""
    with np.errstate(over="ignore"):
        powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(data), b, np.uint64)))
                           for b in (base, pow(base, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:-1]))
        return (sums[starts + lengths] - sums[starts]) * inverse[starts]


@dataclass
class Words:
    """Words of a batch: the texts' bytes, where each word starts, its length,
    and the number of words up to the end of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_ends: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """An index of one occurrence of every distinct word, and for each
        word the position of its equal in that index.

        Words are told apart by a rolling hash; every word is then compared
        with its representative, and if one differs another base is tried.
        """
        base = HASH_BASE
        while True:
            hashes = span_hashes(self.data, self.starts, self.lengths, base)
            _, first, index = np.unique(hashes, return_index=True, return_inverse=True)
            shift = self.starts[first][index] - self.starts
            if (self.lengths[first][index] == self.lengths).all() \
                    and (self.data[np.repeat(shift, self.lengths) + np.arange(len(self.data))] == self.data).all():
                return first, index
            base = (base * 5 + 2) % (1 << 64) | 1

    def take(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated bytes and the lengths of some of the words."""
        lengths = self.lengths[index]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[index] - ends + lengths, lengths) + np.arange(lengths.sum())], lengths


def split_words(texts: list[str], special: tuple[str, ...] = ()) -> Words:
    """Split texts into words; strings in ``special`` are words of their own
    and end the text before them."""
    parts, part_ends, whole = [], [0], []
    for text in texts:
        if special and any(s in text for s in special):
            for piece in regex.split("(" + "|".join(map(regex.escape, special)) + ")", text):
                if piece in special:
                    whole.append(len(parts))
                parts.append(piece)
        else:
            parts.append(text)
        part_ends.append(len(parts))
    joined = "".join(parts)
    size = len(joined)
    bounds = np.cumsum([0, *map(len, parts)])
    chars = np.append(np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.zeros(3, np.uint32))
    kinds = character_classes()[chars[:size]]

    edge = np.zeros(size + 4, bool)  # where a part starts or the last one ends
    edge[bounds] = True
    edge[size:] = True
    start = edge.copy()
    start[1:size] |= kinds[1:] != kinds[:-1]
    # the last white space before a word is apart from the rest; a blank joins the word
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:size]) if size else np.empty(0, np.int64)
    start[last] = True
    start[last[chars[last] == ord(" ")] + 1] = False
    # contractions: a lone quote that starts a word, and the letters after it
    quote = np.flatnonzero((chars[:size] == ord("'")) & start[:size] & ~edge[1:size + 1])
    one, two = chars[quote + 1], chars[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ~edge[quote + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                               | (one == ord("l")) & (two == ord("l")))
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    for part in whole:
        start[bounds[part] + 1:bounds[part + 1]] = False

    starts = np.flatnonzero(start[:size])
    text_ends = np.searchsorted(starts, bounds[part_ends[1:]])
    data = np.frombuffer(joined.encode(), np.uint8)
    if len(data) > size:
        wide = chars[:size]
        widths = 1 + (wide >= 0x80).astype(np.int64) + (wide >= 0x800) + (wide >= 0x10000)
        starts = (np.cumsum(widths) - widths)[starts]
    return Words(data, starts, np.diff(np.append(starts, len(data))), text_ends)


def text_slices(texts: pa.Array, max_bytes: int = 1 << 18):
    """Cut an Arrow string array into slices of at most ``max_bytes`` of text
    (a single longer text is a slice of its own), so that what a task holds
    at once does not depend on the size of Spark's batches."""
    ends = np.cumsum(np.array(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and the length of each value."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], np.diff(offsets)
