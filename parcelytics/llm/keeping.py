"""Acting on per-row decisions of the duplicate operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_decided(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (id, ``text_key``, ``kept``)
    keeps. Of rows equal in id and text, of which only some are kept, one
    stays. Only the rows to drop are looked up, as they are the fewer."""
    verdict = decisions.groupBy(F.col(id_col).alias("__id"), F.col("text_key").alias("__key")).agg(
        F.min("kept").alias("__all"), F.max("kept").alias("__some")).where("NOT __all")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key"))
    marked = docs.join(verdict, same, "left")
    sure = marked.where("__some IS NULL").select(docs.columns)
    one_of = marked.where("__some").dropDuplicates(["__id", "__key"]).select(docs.columns)
    return sure.unionByName(one_of)
