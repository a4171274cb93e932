"""Streaming ingestion of report lines.

Report lines may arrive in any number of batches, in any order and more than
once. The combined report keeps, per distinct content, the first copy by
(source_file, line_no): each micro-batch adds the first copies among its own
lines to the published table, which is merged on content. So the stream keeps
no lines as state beside the table.
Organisation counts are taken from a table of distinct contents kept the same
way, so they stay whole when a stream starts with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from areascope.operators.aggregates import count_by
from areascope.plans.report import COMBINED_COLUMNS, CONTENT, combined_report
from areascope.sources import store
from areascope.sources.reports import REPORT_LINE_SCHEMA, report_folder_scan
from areascope.functions.text import qualify_name
from areascope.streaming.tables import content_key, merge_into, read_merged, run_to_end


# The copy of a content that counts is the least by these.
FIRST = ["source_file", "line_no"]


def read_report_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPORT_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _qualified(lines: DataFrame) -> DataFrame:
    scanned = report_folder_scan(lines)
    return scanned.withColumn("project_name", qualify_name(F.col("portfolio"), F.col("project_name")))


def ingest_reports(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Run the ingestion to the end of the available input; return the table.

    A checkpoint that still holds lines as state, as earlier versions wrote it,
    can't be continued: the source is then read once more, which the table bears.
    """
    if store.exists(spark, f"{checkpoint}/state"):
        checkpoint = f"{checkpoint}/lines"
    merge = merge_into(table, CONTENT, FIRST)
    stream = report_folder_scan(read_report_stream(spark, source, files_per_batch))
    run_to_end(stream.writeStream.foreachBatch(lambda lines, n: merge(combined_report(lines), n)), checkpoint)
    schema = StructType([StructField(c, LongType() if c == "line_no" else StringType()) for c in COMBINED_COLUMNS])
    return read_merged(spark, table, schema, CONTENT, FIRST)


def named_contents_stream(lines: DataFrame) -> DataFrame:
    """Streaming de-duplication: each distinct line content of an organisation once, as a digest."""
    rows = _qualified(lines).where(F.col("name").isNotNull())
    return rows.select(content_key(CONTENT).alias("_key"), "name").dropDuplicates(["_key"])


def count_organisations(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Take in all available lines; return the distinct contents per raw organisation name so far."""
    stream = named_contents_stream(read_report_stream(spark, source, files_per_batch))
    writer = stream.writeStream.outputMode("append").foreachBatch(merge_into(table, ["_key"], ["name"]))
    run_to_end(writer, checkpoint)
    return count_by(read_merged(spark, table, stream.schema, ["_key"], ["name"]), "name", "project_count")
