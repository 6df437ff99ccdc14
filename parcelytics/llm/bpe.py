"""Byte-level BPE on whole batches of words.

A vocabulary file (``tokenizers`` JSON) is read once on the driver into small
numpy tables that travel to the tasks. Tasks split a batch of texts into words
(``words.py``) and merge all its distinct words together, so the cost follows
the number of distinct words and not the length of the texts.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

NO_MERGE = np.iinfo(np.int64).max


def default_vocabulary() -> str:
    """The vocabulary used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a vocabulary file:
    printable Latin-1 stands for itself, the rest is numbered from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class ByteBpe:
    """Tables of one byte-level BPE vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        chars = byte_characters()
        to_byte = {c: b for b, c in enumerate(chars)}
        size = max([*vocab.values(), *special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for text, i in special.items():
            self.token_bytes[i] = text.encode()
        self.special = special
        self.size = size
        self.byte_ids = np.array([vocab[c] for c in chars], np.int64)
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(left * size + right)
        self.pair_keys = (left * size + right)[order]
        self.pair_ranks, self.pair_made = order, made[order]
        # Merging every occurrence of the best pair at once is exact only if a
        # token can take part in merges no earlier than the one that makes it.
        born = np.full(size, -1)
        born[made] = np.arange(len(made))
        if len(set(made.tolist())) < len(made) or (np.maximum(born[left], born[right]) >= np.arange(len(made))).any():
            raise ValueError("the vocabulary's merges are not in the order of their making")

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        if data["model"]["type"] != "BPE" or (data["pre_tokenizer"] or {}).get("type") != "ByteLevel" \
                or data["normalizer"] or data["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        return cls(data["model"]["vocab"], merges, {t["content"]: t["id"] for t in data["added_tokens"]})

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; rank ``NO_MERGE`` if none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE), self.pair_made[at]

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as concatenated bytes and byte lengths;
        returns the concatenated ids and each word's number of ids.

        In each pass every word merges all occurrences of its best pair, and
        words without a mergeable pair leave the working set.
        """
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            rank, made = self.find_pairs(ids[:-1], ids[1:])
            rank = np.append(np.where(word[:-1] == word[1:], rank, NO_MERGE), NO_MERGE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = best != NO_MERGE
            done_ids.append(ids[~open_])
            done_words.append(word[~open_])
            hit = open_ & (rank == best)
            # of overlapping occurrences (a run of one token) take every other
            at = np.flatnonzero(hit)
            run = np.append(True, np.diff(at) > 1)[:len(at)]
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            ids[at] = made[at]
            open_[at + 1] = False
            ids, word = ids[open_], word[open_]
        ids, word = (np.concatenate([np.empty(0, np.int64), *x]) for x in (done_ids, done_words))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(lengths))
