"""The monthly downloads: report exports and member lists as raw CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.functions.stages import stage_number
from areascope.functions.text import file_stem
from areascope.operators.joins import join_small
from areascope.plans.report import combined_report, file_staleness
from areascope.session import materialize
from areascope.sources import store
from areascope.sources.csv_text import broken_records, data_records, read_records
from areascope.sources.reports import REPORT_HEADERS, REPORT_TEXT_COLUMNS

MEMBER_HEADERS = {"Name": "name", "Latitude": "latitude", "Longitude": "longitude", "Type": "org_type"}
PLAIN_NUMBER = "^-?[0-9]+(\\.[0-9]+)?\\z"
# What identifies one delivery of a report.
EXPORT = ["network", "portfolio", "month"]
UPDATE_COLUMNS = ["portfolio", *REPORT_TEXT_COLUMNS, "source_file", "record_no"]


def report_records(files: DataFrame) -> DataFrame:
    """Every record of the report exports; see ``csv_text.read_records``."""
    return read_records(files, REPORT_HEADERS)


def report_export_import(records: DataFrame) -> DataFrame:
    """The usable report lines of the exports, tagged with their portfolio."""
    return data_records(records).select(file_stem(F.col("source_file")).alias("portfolio"), "source_file", "record_no",
                                        "file_modified", *REPORT_TEXT_COLUMNS)


def member_records(files: DataFrame) -> DataFrame:
    """Every record of the member lists; see ``csv_text.read_records``."""
    return read_records(files, MEMBER_HEADERS)


def organisation_list_import(records: DataFrame) -> DataFrame:
    """The listed organisations. Coordinates that aren't plain decimal numbers are null and flagged."""
    number = lambda c: F.when(F.col(c).rlike(PLAIN_NUMBER), F.col(c).cast("double")).alias(c)
    other = lambda c: F.coalesce(~F.col(c).rlike(PLAIN_NUMBER), F.lit(False))
    return data_records(records).select("source_file", "record_no", "name", number("latitude"), number("longitude"), "org_type",
                                        (other("latitude") | other("longitude")).alias("bad_coordinate"))


def _export_of(path: Column) -> list[Column]:
    """Network, portfolio and month of a file '<folder>/<month>/<network>/<file>'."""
    parts = F.split(path, "/")
    return [F.try_element_at(parts, F.lit(-2)).alias("network"), file_stem(path).alias("portfolio"),
            F.try_element_at(parts, F.lit(-3)).alias("month")]


def deliveries(records: DataFrame) -> DataFrame:
    """The distinct (network, portfolio, month) with a readable file, also one without lines."""
    return records.where(F.col("record_no") == 0).select(*_export_of(F.col("source_file"))).distinct()


def report_month_changes(records: DataFrame) -> DataFrame:
    """What differs between each export and the latest earlier one of the same network and portfolio.

    Each line counts for its own month and, as previous state, for the next
    month delivered. One aggregation then holds both states of an entry beside each other.
    """
    in_time = Window.partitionBy("network", "portfolio").orderBy("month")
    exports = deliveries(records).withColumn("first", F.lag("month").over(in_time).isNull()).withColumn(
        "next", F.lead("month").over(in_time))
    entries = data_records(records).where(F.col("name").isNotNull() & F.col("project_name").isNotNull()).select(
        *_export_of(F.col("source_file")), "name", "project_name", stage_number(F.col("stage")).alias("at"))
    states = join_small(entries, exports, EXPORT).select(
        "network", "portfolio", "name", "project_name", F.explode(F.array(
            F.struct(F.when(~F.col("first"), F.col("month")).alias("month"), F.lit(None).cast("int").alias("before"), F.col("at").alias("now")),
            F.struct(F.col("next").alias("month"), F.col("at").alias("before"), F.lit(None).cast("int").alias("now")))).alias("state"))
    both = (states.where(F.col("state.month").isNotNull())
            .groupBy(F.col("state.month").alias("month"), "network", "portfolio", "name", "project_name")
            .agg(F.max("state.before").alias("previous_stage"), F.max("state.now").alias("stage")))
    change = (F.when(F.col("previous_stage").isNull(), "new").when(F.col("stage").isNull(), "gone")
              .when(F.col("stage") > F.col("previous_stage"), "advanced").when(F.col("stage") < F.col("previous_stage"), "fell_back"))
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def latest_report(records: DataFrame) -> DataFrame:
    """The combined report over the latest readable export of every network and portfolio."""
    latest = deliveries(records).groupBy("network", "portfolio").agg(F.max("month").alias("month"))
    lines = report_export_import(records).select("*", *[c for c in _export_of(F.col("source_file"))[::2]])
    current = join_small(lines, latest, EXPORT).withColumn("line_no", F.col("record_no"))
    return combined_report(current).withColumnRenamed("line_no", "record_no").select(*UPDATE_COLUMNS)


def organisations_to_locate(report: DataFrame, members: DataFrame) -> DataFrame:
    """The distinct organisations of the report that no member list gives both coordinates for."""
    located = members.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select("name")
    return report.select("name").where(F.col("name").isNotNull()).distinct().join(located, "name", "left_anti")


def monthly_update(spark: SparkSession, files: DataFrame, members: DataFrame, table: str,
                   target_modified: dt.datetime | None = None) -> DataFrame:
    """Rebuild the combined report at ``table`` if a downloaded file is newer; return the stored one.

    ``target_modified`` defaults to the commit time of the stored tables. The report, the
    organisations to locate and the records set aside are published in one
    step, so a run that stops leaves all of them as they were. Their names
    are ``report``, ``organisations_to_locate`` and ``set_aside``.
    """
    if target_modified is None:
        target_modified = store.modified_time(spark, table)
    stored = store.read_member(spark, table, "report")
    if stored is not None and not file_staleness(files, target_modified).first()["rebuild"]:
        return stored
    records, listed = materialize(report_records(files), "export-records"), materialize(member_records(members), "member-records")
    report = materialize(latest_report(records), "latest-report")
    store.publish_together({
        "report": report, "organisations_to_locate": organisations_to_locate(report, organisation_list_import(listed)),
        "set_aside": broken_records(records).unionByName(broken_records(listed))}, table)
    return store.read_member(spark, table, "report")
