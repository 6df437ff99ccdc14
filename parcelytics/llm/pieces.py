"""SentencePiece BPE encoding and decoding of a text column.

SentencePiece merges the best-scored pair of neighbours again and again. Its
result is the only way to cut a text into pieces such that encoding any two
neighbours together gives the same two pieces. So a text is encoded from left
to right: take the longest piece that matches (an Aho-Corasick automaton finds
all matches in one pass), check it against the piece before by merging the two
anew, go on to shorter ones if it does not stand, and step back if none does.
Positions that cannot be passed are marked in a bit field and never tried again.

Token ids are stored as little-endian unsigned 32-bit integers, the form in which
training programs map token files into memory.
"""

from __future__ import annotations

import codecs
import math
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

SPACE = "▁"  # stands for a blank in the pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces in a model file

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def default_model() -> str:
    """The model used when a caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceVocabulary:
    """Pieces and scores of one model, and the encodings of words seen so far.
    ``remember`` bounds the words and pairs of pieces kept in memory."""

    def __init__(self, pieces: list[tuple[str, float, int]], unknown_text: str, remember: int = 300_000):
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.scores = {text: score for text, score, kind in pieces if kind == NORMAL}
        self.byte_ids = [i for i, (_, _, kind) in enumerate(pieces) if kind == BYTE]
        self.control = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == CONTROL}
        self.surface = [text.replace(SPACE, " ").encode() if kind == NORMAL else
                        bytes([self.byte_ids.index(i)]) if kind == BYTE else
                        unknown_text.encode() if kind == UNKNOWN else b""
                        for i, (text, _, kind) in enumerate(pieces)]
        self.remember = remember
        self.automaton = None

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        pieces = [(p.piece, p.score, p.type) for p in model.pieces]
        form = model.normalizer_spec
        known = {kind for _, _, kind in pieces} <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not known or not model.trainer_spec.byte_fallback \
                or form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix \
                or any(SPACE in text.lstrip(SPACE) for text, _, kind in pieces if kind == NORMAL):
            raise ValueError(f"{path} is not a BPE model with byte fallback for unchanged texts")
        return cls(pieces, model.trainer_spec.unk_surface)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "automaton": None, "cut": None, "words": None, "stand": None}

    def prepare(self) -> PieceVocabulary:
        """Build what each process makes for itself."""
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, len(text))
        self.automaton.make_automaton()
        # Cut where no piece goes on: before blanks, around characters that join
        # no others, and between letters and other characters.
        joined = {text.lstrip(SPACE) for text in self.ids if len(text) > 1} - {""}
        letters, others = ({c for text in joined for c in text if c.isalpha() == alpha} for alpha in (True, False))
        if any(len({*map(str.isalpha, text)}) > 1 for text in joined):
            letters, others = letters | others, set()
        runs = "|".join(f"[{re.escape(''.join(sorted(kind)))}]+" for kind in (letters, others) if kind)
        self.cut = re.compile(f"{SPACE}*(?:{runs})|{SPACE}+|.", re.DOTALL)
        self.words: dict[str, bytes] = {}
        self.stand: dict[tuple[str, str], bool] = {}
        return self

    def merge(self, text: str) -> list[str]:
        """The definition: merge the neighbours with the best score, the first
        of equals, until none form a piece."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -math.inf:
            at = pairs.index(best)
            made = parts[at] + parts[at + 1]
            parts[at:at + 2] = [made]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + made, -math.inf)
            if at < len(pairs):
                pairs[at] = score(made + parts[at + 1], -math.inf)
        return parts

    def stands_after(self, left: str, piece: str) -> bool:
        """Whether the piece stays as it is behind ``left`` (empty at the start)."""
        known = self.stand.get((left, piece))
        if known is None:
            if len(self.stand) >= self.remember:
                self.stand.clear()
            known = self.stand[left, piece] = self.merge(left + piece) == [p for p in (left, piece) if p]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character without a piece is one by itself."""
        longest, left = [], ""
        for last, size in self.automaton.iter_long(word):
            piece = word[last - size + 1:last + 1]
            if not self.stands_after(left, piece):
                return self.search(word)
            longest.append(piece)
            left = piece
        return longest or [word]

    def search(self, word: str) -> list[str]:
        """The pieces of a word whose longest matches don't stand."""
        sizes: list[list[int]] = [[] for _ in word]
        for last, size in self.automaton.iter(word):
            sizes[last - size + 1].append(size)  # shortest first
        failed = bytearray(len(word) // 8 + 1)
        taken: list[tuple[int, int]] = []  # start of each piece, and which of its matches
        at, option, left = 0, len(sizes[0]) - 1, ""
        while at < len(word):
            while option >= 0:
                end = at + sizes[at][option]
                if not failed[end >> 3] >> (end & 7) & 1 and self.stands_after(left, word[at:end]):
                    break
                option -= 1
            if option >= 0:
                taken.append((at, option))
                left, at = word[at:end], end
                option = len(sizes[at]) - 1 if at < len(word) else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at, option = taken.pop()
                left = word[taken[-1][0]:at] if taken else ""
                option -= 1
        starts = [start for start, _ in taken]
        return [word[a:b] for a, b in zip(starts, [*starts[1:], len(word)])]

    def encode(self, text: str) -> bytes:
        """The text's ids without begin and end."""
        if not text:
            return b""
        if len(self.words) >= self.remember:
            self.words.clear()
        parts = self.cut.findall(SPACE + text.replace(" ", SPACE))
        found, made = self.words, {}
        for word in {*parts}.difference(found):
            ids = [i for piece in self.split(word)
                   for i in ([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])]
            # long words hardly come again
            (found if len(word) <= 40 else made)[word] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join([found[w] if w in found else made[w] for w in parts])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids. Begin and end have none, and the blank that
        encoding puts before a text is taken off again."""
        numbers = [i for i in np.frombuffer(ids, "<u4").tolist() if self.surface[i]]
        data = b"".join([self.surface[i] for i in numbers])
        if numbers and numbers[0] not in self.byte_ids and data.startswith(b" ") and self.surface[numbers[0]] != b" \xe2\x81\x87 ":
            data = data[1:]
        return data.decode("utf-8", "each_byte")


def encode_pieces(docs: DataFrame, text_col: str = "text", into: str = "token_ids", decoded_into: str | None = None,
                  model: str | None = None, begin: bool = True, end: bool = True) -> DataFrame:
    """Add each text's packed token ids (binary) under the name ``into``,
    replacing a column of that name.

    The ids are those of the ``sentencepiece`` library, with its begin and end
    ids if asked for. NULL and empty texts have no others. With
    ``decoded_into``, the text that the ids decode to is added in the same
    pass. Every row keeps its other columns, repeated rows too.
    """
    vocabulary = PieceVocabulary.load(model or default_model())
    first, last = (np.array([vocabulary.control[name]] if wanted else [], "<u4").tobytes()
                   for name, wanted in (("<s>", begin), ("</s>", end)))

    @F.arrow_udf("struct<ids: binary, text: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = vocabulary.prepare()
        for texts in batches:
            for part in text_slices(texts):
                ids = [first + pieces.encode(t or "") + last for t in part.to_pylist()]
                back = [pieces.decode(i) if decoded_into else None for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.string())], ["ids", "text"])

    both = docs.withColumn("__encoded", encoded(F.col(text_col))).withColumn(into, F.col("__encoded.ids"))
    if decoded_into:
        both = both.withColumn(decoded_into, F.col("__encoded.text"))
    return both.drop("__encoded")


def decode_pieces(docs: DataFrame, ids_col: str = "token_ids", into: str = "text", model: str | None = None) -> DataFrame:
    """Add the text of packed token ids under the name ``into``, replacing a
    column of that name. NULL decodes to an empty text, bytes that are no valid
    UTF-8 to U+FFFD each."""
    vocabulary = PieceVocabulary.load(model or default_model())

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([vocabulary.decode(i or b"") for i in ids.to_pylist()], pa.string())

    return docs.withColumn(into, text(F.col(ids_col)))
