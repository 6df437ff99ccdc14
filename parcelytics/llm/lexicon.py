"""A lexicon of frequent words as a minimal acyclic transducer.

Words share their prefixes and their suffixes. Every edge carries a number;
the numbers along a word's path add up to the word's rank in the sorted
lexicon, and the rank picks the word's token ids. The automaton is one flat
array of integers, so a file of it can be memory-mapped and shared by all
Python processes of a machine.
"""

from __future__ import annotations

import io

import numpy as np


def build_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Compile words and their token ids; the result is for ``Lexicon``."""
    ordered = sorted(words)
    states: dict[tuple, int] = {}  # (accepts, edges) -> number, suffixes first
    path: list[list] = [[False, []]]  # the states along the previous word that are still open

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            path[-1][1].append((word[len(path) - 1], states.setdefault((accepts, tuple(edges)), len(states))))

    previous = b""
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared, previous)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    close(0, previous)
    root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))

    reach, keys, targets, skips = [], [], [], []
    for state, (accepts, edges) in enumerate(states):
        below = int(accepts)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(below)
            below += reach[target]
        reach.append(below)
    ids = [words[w] for w in ordered]
    parts = [keys, targets, skips, [s[0] for s in states], np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    def __init__(self, table: np.ndarray):
        ends = 7 + np.cumsum(np.append(0, table[1:7]))
        self.root = int(table[0])
        self.keys, self.targets, self.skips, self.accepts, self.offsets, self.ids = (
            table[a:b] for a, b in zip(ends, ends[1:]))

    @classmethod
    def map_file(cls, path: str) -> Lexicon:
        return cls(np.load(path, mmap_mode="r"))

    def find(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The rank of each word (concatenated bytes and lengths), or -1.
        All words take one step along their paths at a time."""
        rank = np.full(len(lengths), -1)
        if not len(self.keys):
            return rank
        start = np.cumsum(lengths) - lengths
        at, state, total = np.arange(len(lengths)), np.full(len(lengths), self.root), np.zeros(len(lengths), np.int64)
        step = 0
        while len(at):
            ended = lengths[at] == step
            known = ended & (self.accepts[state] == 1)
            rank[at[known]] = total[known]
            at, state, total = at[~ended], state[~ended], total[~ended]
            keys = state * 256 + data[start[at] + step]
            edge = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[edge] == keys
            at, edge = at[found], edge[found]
            state, total = self.targets[edge], total[found] + self.skips[edge]
            step += 1
        return rank


def to_file_bytes(table: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, table)
    return out.getvalue()
