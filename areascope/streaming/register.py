"""Streaming merge of register responses into the latest-state project table.

Responses may arrive in any order and more than once. A streaming
aggregation keeps, per project, the greatest record under the merge rule
(ModifiedOn, then request time, response id and position), so a late
response never replaces a newer record. Non-200 responses are written to a
quarantine, one part per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.plans.register import PROJECT_FIELDS, RANK, UPSERT_COLUMNS, project_records
from areascope.sources.odata import RESPONSE_SCHEMA
from areascope.streaming.tables import merge_into, read_merged, run_to_end


def read_response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def latest_projects_stream(responses: DataFrame) -> DataFrame:
    recs = project_records(responses).where(F.col("project_id").isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in RANK], *[F.col(c) for c in PROJECT_FIELDS])).alias("_b")
    return recs.groupBy("project_id").agg(best).select(
        "project_id", *[F.col(f"_b.{c}").alias(c) for c in RANK + PROJECT_FIELDS])


def upsert_projects(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Run the merge to the end of the available responses; return the table."""
    responses = read_response_stream(spark, source, files_per_batch)
    bad = (responses.where(F.col("status_code") != 200)
           .select("response_id", "entity", "requested_at", "status_code"))
    bad_query = (bad.writeStream.format("parquet").option("path", quarantine)
                 .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    latest = latest_projects_stream(responses)
    writer = latest.writeStream.outputMode("update").foreachBatch(merge_into(table, ["project_id"], RANK, greatest=True))
    run_to_end(writer, f"{checkpoint}/projects")
    bad_query.awaitTermination()
    return read_merged(spark, table, latest.schema, ["project_id"], RANK, greatest=True).select(*UPSERT_COLUMNS)
