"""BPE encoding and decoding of a text column.

The most frequent words of the corpus are encoded once and compiled into a
lexicon (``lexicon.py``), a file that every machine maps into memory. Tasks
look their words up there and merge only the words it lacks, so the ids are
always those of the vocabulary, whatever the lexicon holds.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.scratch import ScratchTables
from .bpe import ByteBpe, default_vocabulary
from .lexicon import Lexicon, build_lexicon, to_file_bytes
from .words import binary_parts, split_words, text_slices


SLICE_BYTES = 1 << 19  # of text encoded at once; more of it repeats more words


def frequent_words(docs: DataFrame, text_col: str, limit: int) -> list[str]:
    """The corpus's most frequent runs of letters, each with its leading space:
    as many as can be told from rarer ones by their count, at most ``limit``.

    The driver first gets the number of words by order of magnitude (sixteen
    steps for each doubling of the count), then only the words above the step
    where the limit is reached.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(r" ?\p{L}+"), F.lit(0))).alias("word"))
    repeated = words.groupBy("word").count().where("count > 1").withColumn("step", F.floor(16 * F.log2("count")))
    with ScratchTables(docs.sparkSession, work_dir(docs.sparkSession)) as tables:
        repeated = tables.store(repeated)
        total, lowest = 0, None
        for r in sorted(repeated.groupBy("step").count().collect(), key=lambda r: -r.step):
            total += r["count"]
            if total > limit:
                break
            lowest = r.step
        if lowest is None:
            return []
        return [r.word for r in repeated.where(F.col("step") >= lowest).select("word").collect()]


def publish_lexicon(spark: SparkSession, bpe: ByteBpe, words: list[str]) -> str:
    """Compile the lexicon, put it into the shared work folder and have Spark
    copy it to every executor, also to those that join later. Returns the
    file's name for ``SparkFiles``. It is named after its content."""
    keys = [w.encode() for w in words]
    ids, counts = bpe.merge(*binary_parts(pa.array(keys, pa.binary())))
    entries = dict(zip(keys, (x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1]))))
    entries |= {text.encode(): [i] for text, i in bpe.special.items()}
    data = to_file_bytes(build_lexicon(entries))
    name = f"lexicon-{hashlib.sha256(data).hexdigest()[:32]}.npy"
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(target.toString())
    return name


@functools.lru_cache(maxsize=2)
def mapped_lexicon(name: str) -> Lexicon:
    return Lexicon.map_file(SparkFiles.get(name))


def encode_texts(texts: list[str], bpe: ByteBpe, lexicon: Lexicon) -> pa.Array:
    words = split_words(texts, tuple(bpe.special))
    first, index = words.distinct()
    data, lengths = words.take(first)
    place = lexicon.find(data, lengths)
    unseen = place < 0
    ids, counts = bpe.merge(data[np.repeat(unseen, lengths)], lengths[unseen])
    place[unseen] = len(lexicon.offsets) - 1 + np.arange(len(counts))
    entries = pa.concat_arrays([
        pa.LargeListArray.from_arrays(pa.array(lexicon.offsets), pa.array(lexicon.ids)),
        pa.LargeListArray.from_arrays(pa.array(np.cumsum(np.append(0, counts))), pa.array(ids))])
    found = entries.take(pa.array(place[index]))
    ends = (found.offsets.to_numpy() - found.offsets[0].as_py())[np.append(0, words.text_ends)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten().cast(pa.int32()))


def decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The texts of lists of token ids, from the bytes of all tokens."""
    found = tokens.take(ids.flatten())
    data = memoryview(found.buffers()[2] or b"")
    starts = np.frombuffer(found.buffers()[1], np.int64)
    ends = starts[np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(ids), 0)))]
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


def encode(docs: DataFrame, text_col: str = "text", into: str = "token_ids", decoded_into: str | None = None,
           vocabulary: str | None = None, lexicon_words: int = 50_000) -> DataFrame:
    """Add each text's token ids (``array<int>``) under the name ``into``,
    replacing a column of that name.

    The ids are those of the ``tokenizers`` library without added special
    tokens; a special token's string inside a text becomes that token. NULL
    and empty texts have no ids. With ``decoded_into``, the text that the ids
    decode to is added in the same pass. Every row keeps its other columns,
    repeated rows too. ``lexicon_words`` bounds the lexicon (and what is
    collected to build it); it changes the speed, never the ids.
    """
    bpe = ByteBpe.load(vocabulary or default_vocabulary())
    name = publish_lexicon(docs.sparkSession, bpe, frequent_words(docs, text_col, lexicon_words))

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, tokens = mapped_lexicon(name), pa.array(bpe.token_bytes, pa.large_binary())
        for texts in batches:
            for part in text_slices(texts, SLICE_BYTES):
                ids = encode_texts([t or "" for t in part.to_pylist()], bpe, lexicon)
                back = decode_ids(ids, tokens) if decoded_into else pa.nulls(len(ids), pa.string())
                yield pa.StructArray.from_arrays([ids, back], ["ids", "text"])

    both = docs.withColumn("__encoded", encoded(F.col(text_col))).withColumn(into, F.col("__encoded.ids"))
    if decoded_into:
        both = both.withColumn(decoded_into, F.col("__encoded.text"))
    return both.drop("__encoded")


def decoded(ids_col: str = "token_ids", vocabulary: str | None = None) -> Column:
    """The text of a column of token ids, special tokens included. Bytes that
    are no valid UTF-8 become U+FFFD; NULL becomes an empty text."""
    tokens = pa.array(ByteBpe.load(vocabulary or default_vocabulary()).token_bytes, pa.large_binary())

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, tokens)

    return text(F.col(ids_col))
