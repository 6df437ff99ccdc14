"""CSV exports of the raw tables.

Format: comma separated, columns in schema order, fields quoted with doubled
inner quotes where needed, NULL as an empty unquoted field and the empty string
as ``""``. ``CsvLayout`` says what differs between exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES

# Spark reads both an unquoted empty field and a quoted "" as the null marker
# when the marker is the empty string. A marker that never occurs in the data
# keeps "" as an empty string while an unquoted empty field stays NULL.
_NULL_MARKER = "\u0000"


@dataclass(frozen=True)
class CsvLayout:
    """``header``: every file starts with the column names, which must be those
    of the schema. ``timestamp_format``: a Spark pattern, or None for ISO dates
    and times with a blank or a ``T`` between them and any fraction.
    ``multiline``: the tables whose text may hold quoted line breaks. One task
    reads such a file whole, so export these tables as many files."""

    header: bool = False
    timestamp_format: str | None = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
    multiline: frozenset[str] = frozenset({"order_reviews"})


PLAIN = CsvLayout()
WITH_HEADER = CsvLayout(header=True, timestamp_format=None, multiline=frozenset(TABLES))


def read_csv_table(spark: SparkSession, path: str, name: str, fail_fast: bool = True,
                   layout: CsvLayout = PLAIN) -> DataFrame:
    """Read one exported table with its declared schema, bound by position."""
    timestamps = {"timestampNTZFormat": layout.timestamp_format} if layout.timestamp_format else {}
    return (spark.read.schema(TABLES[name].schema)
            .option("header", layout.header)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NULL_MARKER)
            .option("multiLine", name in layout.multiline)
            .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .options(**timestamps)
            .option("enforceSchema", not layout.header)
            .csv(path))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Export a table in the format ``read_csv_table`` reads."""
    (df.write.mode("overwrite")
       .option("header", "false")
       .option("quote", '"')
       .option("escape", '"')
       .option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .csv(path))
