"""Report exports: one CSV per portfolio, read with a declared schema.

Two entry points produce the same shape. ``report_folder_scan`` takes report
lines already landed as a table (one row per data line, tagged with its file);
``scan_report_folder`` reads a folder of CSV exports itself, grouping files by
header so that columns bind by name, never by position.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areascope.operators.joins import join_small
from areascope.functions.text import file_stem, null_na_tokens

REPORT_TEXT_COLUMNS = ["name", "project_name", "stage", "interest", "why_important"]

# Header spellings of the export files and the column each one feeds.
REPORT_HEADERS = {"Name": "name", "ProjectName": "project_name", "Stage": "stage",
                  "Interest": "interest", "WhyImportant": "why_important"}

REPORT_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("file_modified", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in REPORT_TEXT_COLUMNS],
])

SCAN_COLUMNS = ["portfolio", "source_file", "line_no", "file_modified", *REPORT_TEXT_COLUMNS]


def conform_report_lines(lines: DataFrame) -> DataFrame:
    """Cast landed report lines to the declared schema (no inference)."""
    return lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in REPORT_LINE_SCHEMA.fields])


def report_folder_scan(lines: DataFrame) -> DataFrame:
    """Tag each report line with its portfolio and null missing-value tokens.

    The portfolio is the file's base name with every '.csv' removed. Text is
    otherwise kept exactly: white space, case, Unicode and line breaks.
    """
    lines = conform_report_lines(lines)
    return lines.select(
        file_stem(F.col("source_file")).alias("portfolio"),
        "source_file", "line_no", "file_modified",
        *[null_na_tokens(F.col(c)).alias(c) for c in REPORT_TEXT_COLUMNS],
    )


# ---------------------------------------------------------------- CSV files

def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the plain files directly in ``folder``.

    Paths are ``folder`` + '/' + the file's name, as ``source_file`` holds them.
    """
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append((f"{folder.rstrip('/')}/{name}", status.getModificationTime()))
    return sorted(out)


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return (line or "").lstrip("﻿")
    finally:
        stream.close()


def decoded_file_name():
    """The scanned file's base name; '+' is kept as '+', not read as a space."""
    name = F.col("_metadata.file_name")
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read headed CSV files; all columns are strings unless a schema is given.

    Missing-value tokens such as ``N/A`` become null in string columns.

    Quoted values may hold line breaks (multi-line records), so a file is
    read by one task; parallelism comes from the number of files.
    """
    reader = (spark.read.option("header", header).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    read = reader.csv(paths)
    texts = [f.name for f in read.schema.fields if isinstance(f.dataType, T.StringType)]
    return read.withColumns({name: null_na_tokens(F.col(f"`{name}`")) for name in texts})


def scan_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV export in ``folder`` into the report_folder_scan shape.

    Files are grouped by their header line; each group is one CSV scan whose
    columns are then selected by name, so files with reordered or extra
    columns line up. Missing report columns are null. ``line_no`` counts data
    records within a file in file order; ``file_modified`` is the file's time.
    """
    files = list_files(spark, folder)
    if not files:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("portfolio", T.StringType())] + REPORT_LINE_SCHEMA.fields))
    groups: dict[str, list[str]] = {}
    for path, _ in files:
        groups.setdefault(_first_line(spark, path), []).append(path)
    times = spark.createDataFrame([(p, t) for p, t in files],
                                  "source_file string, modified_ms long")
    parts = []
    for header, paths in sorted(groups.items()):
        columns = [c.strip() for c in next(csv.reader([header]), [])]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        raw = (scan_csv(spark, paths, schema)
               .withColumn("source_file", F.concat(F.lit(folder.rstrip("/") + "/"),
                                                   decoded_file_name()))
               .withColumn("_row", F.monotonically_increasing_id()))
        picked = [F.col(f"`{src}`").alias(dst) if src in columns
                  else F.lit(None).cast("string").alias(dst)
                  for src, dst in REPORT_HEADERS.items()]
        parts.append(raw.select("source_file", "_row", *picked))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    from pyspark.sql import Window
    # Multi-line CSV files are not split, so each file is already read by one
    # task; numbering its lines there adds no skew the read did not have.
    order = Window.partitionBy("source_file").orderBy("_row")
    lines = (lines.withColumn("line_no", F.row_number().over(order).cast("long"))
             .transform(lambda rows: join_small(rows, times, "source_file"))
             .withColumn("file_modified", F.timestamp_millis(F.col("modified_ms")))
             .drop("_row", "modified_ms"))
    return report_folder_scan(lines)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV (quotes escaped by doubling)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", False).csv(path))
