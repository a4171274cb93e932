"""Records of CSV files whose whole text is held in a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.text import null_na_tokens

# All loops are possessive, so a long file takes neither stack nor second attempts.
INNER = '[^"]*+(?:""[^"]*+)*+'
QUOTED = f'"{INNER}"'
# A value in quotation marks, a plain one, or one whose quotation never closes: that takes the rest of the file.
VALUE = f'(?:{QUOTED}[^,\\n]*+|(?!")[^,\\n]*+|"(?s:.*+))'
RECORD = f"{VALUE}(?:,{VALUE})*+(?:\\n|\\z)"

UNCLOSED = "a quotation never closes"
TOO_LONG = "more values than the header"


def values_of(record: Column) -> Column:
    """The values of one record's text, without the marks around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({VALUE})"), F.lit(1))
    bare = lambda v: F.replace(F.regexp_replace(v, f'^"({INNER})"', "$1"), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda v: F.when(v.startswith('"'), bare(v)).otherwise(v))


def written_end(record: Column) -> Column:
    """The last value of a record as it is written."""
    return F.element_at(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({VALUE})"), F.lit(1)), -1)


def read_records(files: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per record of ``files`` (source_file, file_modified, content), its values bound by header name.

    ``columns`` maps header names to result columns; other values are ignored.
    Values that are absent, or missing at a record's end, are null, and so are
    missing-value tokens. Quoted values may hold commas, line breaks and doubled
    quotation marks; a mark within a plain value is part of it. Records end with
    LF or CRLF. A leading byte order mark and empty lines are skipped.

    ``record_no`` counts a file's data records from 1. Number 0 is the header,
    without values; every readable file has it, also an empty one. ``reason``
    says why a record can't be used, and ``record`` then holds its text. A file
    whose last quotation never closes is one such row, without a number.
    """
    text = F.regexp_replace(F.coalesce("content", F.lit("")), "^\\x{FEFF}", "")
    lines = F.transform(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: F.regexp_replace(r, "\\r?\\n\\z", ""))
    split = files.select("source_file", "file_modified", F.filter(lines, lambda r: r != "").alias("lines"))
    last = written_end(F.coalesce(F.try_element_at("lines", F.lit(-1)), F.lit("")))
    split = split.withColumn("unclosed", last.startswith('"') & ~last.rlike(f"^{QUOTED}"))
    # The header is taken before the lines are dealt out, so that no row carries the whole file.
    split = split.withColumn("header", values_of(F.coalesce(F.get("lines", F.lit(0)), F.lit(""))))
    dealt = (F.when(F.size("lines") == 0, F.array(F.lit(""))).when(F.col("unclosed"), F.array(F.array_join("lines", "\n")))
             .otherwise(F.col("lines")))
    rows = split.select("source_file", "file_modified", "unclosed", "header", F.posexplode(dealt).alias("no", "record"))
    rows = rows.withColumn("values", F.when(~F.col("unclosed"), values_of(F.col("record"))))
    reason = F.when(F.col("unclosed"), UNCLOSED).when(F.size("values") > F.size("header"), TOO_LONG)
    usable = (F.col("no") > 0) & reason.isNull()
    bound = lambda name: F.get("values", F.array_position("header", name).cast("int") - 1)
    return rows.select(
        "source_file", "file_modified", F.when(~F.col("unclosed"), F.col("no").cast("long")).alias("record_no"),
        reason.alias("reason"), F.when(reason.isNotNull(), F.col("record")).alias("record"),
        *[null_na_tokens(F.when(usable, bound(name))).alias(column) for name, column in columns.items()])


def data_records(records: DataFrame) -> DataFrame:
    """The usable data records of ``read_records``."""
    return records.where((F.col("record_no") > 0) & F.col("reason").isNull()).drop("reason", "record")


def broken_records(records: DataFrame) -> DataFrame:
    """Records and whole files that can't be used, with the reason and their text."""
    return records.where(F.col("reason").isNotNull()).select("source_file", "record_no", "reason", "record")
