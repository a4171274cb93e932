"""The combined report and everything derived line by line from it.

``combined_report`` merges all portfolios' lines, qualifies project names by
portfolio and drops repeated content; ``clean_report`` normalises region
names, fills defaults and derives the stage numbers of both pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.stages import (NOT_AVAILABLE, STAGE_LABELS, label_of, project_ended,
                                        stage_number, status_color, view_stage_number)
from areascope.functions.text import qualify_name, rename_region, wrap_fixed
from areascope.operators.aggregates import count_by, positions
from areascope.operators.joins import Measured, join_small, measure
from areascope.sources import store
from areascope.sources.reports import report_folder_scan

CONTENT = ["portfolio", "name", "project_name", "stage", "interest", "why_important"]
COMBINED_COLUMNS = [*CONTENT, "source_file", "line_no"]


# A line's place among all files is file rank * FILE_STEP + line number; line numbers are below 2**63.
FILE_STEP = "10000000000000000000BD"


def file_ranks(scanned: DataFrame) -> Measured:
    """Each distinct source file with its 0-based rank in code-point order.

    The rank is distributed, so no task sorts all files.
    """
    spread = scanned.select(F.lit(0).alias("_g"), "source_file")
    return measure(positions(spread, "_g", "source_file", "file_rank").drop("_g"), "file-ranks")


def combined_report(scanned: DataFrame) -> DataFrame:
    """One row per distinct line content over all portfolios.

    ``project_name`` becomes '<portfolio> - <project>'. Lines equal in all of
    the content columns (nulls equal) collapse to the first copy by
    (source_file, line_no); copies in different portfolios both stay.

    The first copy is found by a hash aggregation over the content with the
    minimum of one decimal number per line, which holds the rank of its source
    file and the line number in full.
    """
    ranks = file_ranks(scanned)
    qualified = scanned.withColumn("project_name", qualify_name(F.col("portfolio"), F.col("project_name")))
    keyed = join_small(qualified, ranks, "source_file").withColumn(
        "_ord", F.expr(f"cast(file_rank * {FILE_STEP} + line_no as decimal(38,0))"))
    first = keyed.groupBy(*CONTENT).agg(F.min("_ord").alias("_ord"))
    first = first.withColumn("file_rank", F.expr(f"cast(_ord div {FILE_STEP} as int)")).withColumn(
        "line_no", F.expr(f"cast(_ord % {FILE_STEP} as bigint)"))
    return join_small(first, ranks, "file_rank").select(*COMBINED_COLUMNS)


def clean_report(combined: DataFrame) -> DataFrame:
    """Region names normalised, defaults filled, stage numbers derived."""
    renamed = combined.select("source_file", "line_no",
                              *[rename_region(F.col(c)).alias(c) for c in CONTENT])
    filled = (renamed
              .withColumn("stage", F.coalesce("stage", F.lit(NOT_AVAILABLE)))
              .withColumn("interest", F.coalesce("interest", F.lit(NOT_AVAILABLE))))
    number = stage_number(F.col("stage"))
    return filled.select(
        "source_file", "line_no", "portfolio", "name", "project_name", "stage", "interest",
        "why_important", number.alias("stage_number"),
        view_stage_number(number, F.col("interest")).alias("view_stage_number"))


def organisation_project_counts(combined: DataFrame) -> DataFrame:
    """Combined-report lines per organisation name as spelled, before renaming."""
    return count_by(combined, "name", "project_count")


def report_staleness(scanned: DataFrame, target_modified: dt.datetime | None) -> DataFrame:
    """One row: newest report time, the stored table's time and whether to rebuild."""
    newest = scanned.agg(F.max("file_modified").alias("newest_report"), F.count("*").alias("_n"))
    target = F.lit(target_modified).cast("timestamp")
    rebuild = (F.when(F.col("_n") == 0, F.lit(False))
               .when(target.isNull(), F.lit(True))
               .otherwise(F.coalesce(F.col("newest_report") > target, F.lit(False))))
    return newest.select("newest_report", target.alias("target_modified"), rebuild.alias("rebuild"))


def file_staleness(files: DataFrame, target_modified: dt.datetime | None = None) -> DataFrame:
    """One row: how many files there are, the newest of them and whether to rebuild.

    ``files`` has source_file and file_modified of every file, whatever it
    holds. Of equally new files the least name counts. Equal times need no
    rebuild, and neither does an empty folder.
    """
    newest = F.min(F.struct((-F.unix_micros(F.col("file_modified").cast("timestamp"))).alias("age"), "source_file", "file_modified"))
    found = files.agg(F.count("*").alias("files"), newest.alias("_newest"))
    modified = F.col("_newest.file_modified").cast("timestamp")
    target = F.lit(target_modified).cast("timestamp")
    rebuild = (F.col("files") > 0) & (target.isNull() | (modified > target))
    return found.select("files", F.col("_newest.source_file").alias("newest_file"), modified.alias("newest_modified"),
                        target.alias("target_modified"), F.coalesce(rebuild, F.lit(False)).alias("rebuild"))


def report_folder_staleness(spark: SparkSession, folder: str,
                            target_modified: dt.datetime | None) -> DataFrame:
    """The staleness row for a folder of CSV exports, from its file listing alone."""
    from areascope.sources.reports import list_files
    times = [(dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc),) for _, ms in list_files(spark, folder)]
    listing = spark.createDataFrame(times, "file_modified timestamp")
    return report_staleness(listing, target_modified)


def refresh_combined_report(spark: SparkSession, scanned: DataFrame, table: str,
                            target_modified: dt.datetime | None = None,
                            audit_table: str | None = None) -> DataFrame:
    """Rebuild the combined report at ``table`` when a report is newer than it.

    ``target_modified`` defaults to the commit time of the stored table. When
    fresh, the stored table is returned unchanged; otherwise it is rebuilt in
    full as a new version (never appended) and, if ``audit_table`` is given,
    the per-file load audit is written beside it.
    """
    if target_modified is None:
        target_modified = store.modified_time(spark, table)
    decision = report_staleness(scanned, target_modified).first()
    stored = store.read_latest(spark, table)
    if decision["rebuild"]:
        combined = combined_report(scanned)
        store.publish(combined, table)
        stored = store.read_latest(spark, table)
        if audit_table:
            store.publish(report_load_audit(scanned, stored), audit_table)
    if stored is None:
        return combined_report(scanned).where(F.lit(False))
    return stored.select(*COMBINED_COLUMNS)


def report_load_audit(scanned: DataFrame, combined: DataFrame) -> DataFrame:
    """Per report file: lines arrived, repeated, lacking a name or stage, kept."""
    no_digit = F.col("stage").isNull() | ~F.col("stage").rlike("[0-9]")
    # The portfolio follows from the file; as part of the key it needs no sorting.
    per_line = (scanned.groupBy("source_file", "portfolio", "line_no")
                .agg(F.count("*").alias("_rows"),
                     F.max("file_modified").alias("_mod"),
                     F.sum(F.col("name").isNull().cast("long")).alias("_null_names"),
                     F.sum(no_digit.cast("long")).alias("_no_digit")))
    per_file = (per_line.groupBy("source_file", "portfolio")
                .agg(F.max("_mod").alias("file_modified"),
                     F.sum("_rows").alias("rows"),
                     F.count("*").alias("lines"),
                     F.sum("_null_names").alias("null_names"),
                     F.sum("_no_digit").alias("no_stage_digit")))
    kept = combined.groupBy("source_file").agg(F.count("*").alias("kept"))
    return (per_file.join(kept, "source_file", "left")
            .select("source_file", "portfolio", "file_modified", "rows", "lines", "null_names",
                    "no_stage_digit", F.coalesce("kept", F.lit(0)).cast("long").alias("kept")))


def organisation_view(cleaned: DataFrame, width: int = 50) -> DataFrame:
    """The organisation page's bar for every named line."""
    ended = project_ended(F.col("stage_number"), F.col("interest"))
    return (cleaned.where(F.col("name").isNotNull())
            .select("source_file", "line_no", "name", "project_name", "stage_number",
                    label_of(F.col("stage_number"), STAGE_LABELS).alias("stage_label"),
                    "interest", ended.alias("ended"),
                    status_color(ended).alias("color"),
                    wrap_fixed(F.col("why_important"), width).alias("why_wrapped")))


def single_organisation_view(view: DataFrame, org_name: str) -> DataFrame:
    """The bars of one organisation, chosen by exact name."""
    return view.where(F.col("name") == F.lit(org_name))


def stage_distribution(cleaned: DataFrame) -> DataFrame:
    """Lines per (portfolio, stage number), with ended and 'Yes' decisions."""
    at3 = F.col("stage_number") == 3
    ended = at3 & F.col("interest").contains("Decision No")
    yes = at3 & F.col("interest").contains(" Yes - ")
    return (cleaned.where(F.col("portfolio").isNotNull())
            .groupBy("portfolio", "stage_number")
            .agg(F.count("*").alias("lines"),
                 F.sum(ended.cast("long")).alias("ended_lines"),
                 F.sum(yes.cast("long")).alias("yes_lines")))


def selector_lists(cleaned: DataFrame) -> DataFrame:
    """Dropdown entries of the three pages with their 0-based sorted position."""
    kinds = cleaned.select(F.explode(F.array(
        F.struct(F.lit("organisation").alias("kind"), F.col("name").alias("value")),
        F.struct(F.lit("project").alias("kind"), F.col("project_name").alias("value")),
        F.struct(F.lit("portfolio").alias("kind"), F.col("portfolio").alias("value")))).alias("e"))
    values = kinds.select("e.kind", "e.value").where(F.col("value").isNotNull()).distinct()
    return positions(values, "kind", "value")


# ---------------------------------------------------------- reference SQL
FILE_STALENESS_SQL = """SELECT count(*) AS files, arg_min(source_file, (-epoch_us(file_modified), source_file)) AS newest_file,
       max(file_modified) AS newest_modified, CAST(NULL AS TIMESTAMP) AS target_modified, count(*) > 0 AS rebuild
FROM report_files"""

# Plain SQL statements of the same results over tables registered under their
# input names, written as brute force (window de-duplication, no indexes).

def _na(col: str) -> str:
    from areascope.functions.text import NA_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


SCANNED_CTE = f"""scanned AS (
  SELECT replace(regexp_replace(source_file, '^.*/', ''), '.csv', '') AS portfolio,
         source_file, line_no, file_modified,
         {_na('name')} AS name, {_na('project_name')} AS project_name, {_na('stage')} AS stage,
         {_na('interest')} AS interest, {_na('why_important')} AS why_important
  FROM report_rows)"""

COMBINED_CTE = """combined AS (
  SELECT portfolio, name, project_name, stage, interest, why_important, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, name, project_name, stage, interest, why_important
                                 ORDER BY source_file, line_no) AS rn
    FROM (SELECT portfolio, name, portfolio || ' - ' || project_name AS project_name, stage, interest,
                 why_important, source_file, line_no FROM scanned) q) d
  WHERE rn = 1)"""

CLEANED_CTE = """cleaned0 AS (
  SELECT source_file, line_no, replace(portfolio, 'STP: ', 'ICS: ') AS portfolio,
         replace(name, 'STP: ', 'ICS: ') AS name, replace(project_name, 'STP: ', 'ICS: ') AS project_name,
         coalesce(replace(stage, 'STP: ', 'ICS: '), 'Not Available') AS stage,
         coalesce(replace(interest, 'STP: ', 'ICS: '), 'Not Available') AS interest,
         replace(why_important, 'STP: ', 'ICS: ') AS why_important
  FROM combined),
cleaned1 AS (
  SELECT *, coalesce(TRY_CAST(NULLIF(regexp_extract(stage, '[0-9]+', 0), '') AS INTEGER), 0) AS stage_number
  FROM cleaned0),
cleaned AS (
  SELECT source_file, line_no, portfolio, name, project_name, stage, interest, why_important, stage_number,
         CASE WHEN stage_number > 3 THEN stage_number + 1
              WHEN stage_number = 3 AND contains(interest, ' Yes - ') THEN 4
              ELSE stage_number END AS view_stage_number
  FROM cleaned1)"""

REPORT_CTES = f"WITH {SCANNED_CTE},\n{COMBINED_CTE},\n{CLEANED_CTE}"

REPORT_FOLDER_SCAN_SQL = f"""WITH {SCANNED_CTE}
SELECT portfolio, source_file, line_no, file_modified, name, project_name, stage, interest, why_important
FROM scanned"""

CLEAN_REPORT_SQL = f"{REPORT_CTES}\nSELECT * FROM cleaned"

COMBINED_REPORT_SQL = f"{REPORT_CTES}\nSELECT * FROM combined"

ORGANISATION_PROJECT_COUNTS_SQL = f"""{REPORT_CTES}
SELECT name, count(*) AS project_count FROM combined WHERE name IS NOT NULL GROUP BY name"""

REPORT_STALENESS_CHECK_SQL = """SELECT max(file_modified) AS newest_report, CAST(NULL AS TIMESTAMP) AS target_modified,
       count(*) > 0 AS rebuild
FROM report_rows"""

REPORT_LOAD_AUDIT_SQL = f"""{REPORT_CTES}
, kept AS (SELECT source_file, count(*) AS kept FROM combined GROUP BY source_file)
SELECT s.source_file, min(s.portfolio) AS portfolio, max(s.file_modified) AS file_modified,
       count(*) AS rows, count(DISTINCT s.line_no) AS lines,
       sum(CASE WHEN s.name IS NULL THEN 1 ELSE 0 END) AS null_names,
       sum(CASE WHEN s.stage IS NULL OR NOT regexp_matches(s.stage, '[0-9]') THEN 1 ELSE 0 END) AS no_stage_digit,
       coalesce(max(k.kept), 0) AS kept
FROM scanned s LEFT JOIN kept k ON s.source_file = k.source_file
GROUP BY s.source_file"""

ORGANISATION_VIEW_SQL = f"""{REPORT_CTES}
SELECT source_file, line_no, name, project_name, stage_number,
       list_extract(['No Information', 'Knowledge', 'Interest', 'Decision', 'Implementation', 'Adoption',
                     'Spread', 'Sustained'], stage_number + 1) AS stage_label,
       interest,
       CASE WHEN stage_number = 3 AND contains(interest, 'Decision No') THEN 'Yes' ELSE 'No' END AS ended,
       CASE WHEN stage_number = 3 AND contains(interest, 'Decision No') THEN 'teal' ELSE 'blue' END AS color,
       array_to_string(regexp_extract_all(coalesce(why_important, ''), '[^\\n]{{50}}'), '<br>') AS why_wrapped
FROM cleaned WHERE name IS NOT NULL"""

SINGLE_ORGANISATION_VIEW_SQL = f"""WITH v AS ({ORGANISATION_VIEW_SQL})
SELECT * FROM v WHERE name = (SELECT min(name) FROM v)"""

STAGE_DISTRIBUTION_SQL = f"""{REPORT_CTES}
SELECT portfolio, stage_number, count(*) AS lines,
       sum(CASE WHEN stage_number = 3 AND contains(interest, 'Decision No') THEN 1 ELSE 0 END) AS ended_lines,
       sum(CASE WHEN stage_number = 3 AND contains(interest, ' Yes - ') THEN 1 ELSE 0 END) AS yes_lines
FROM cleaned WHERE portfolio IS NOT NULL GROUP BY portfolio, stage_number"""

SELECTOR_LISTS_SQL = f"""{REPORT_CTES}
, vals AS (SELECT DISTINCT 'organisation' AS kind, name AS value FROM cleaned WHERE name IS NOT NULL
           UNION SELECT DISTINCT 'project', project_name FROM cleaned WHERE project_name IS NOT NULL
           UNION SELECT DISTINCT 'portfolio', portfolio FROM cleaned WHERE portfolio IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS INTEGER) AS position
FROM vals"""
