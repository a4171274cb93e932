"""The whole refresh run behind the three pages.

Order: report freshness check and (if stale) combined report rebuild, then
the boundary freshness check and conversion of stale files, then the eight
page tables, each published as a new version of its own table so a failed
run leaves the previous tables readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areascope.operators.joins import measure
from areascope.plans import areas, boundaries, organisations, projects, report
from areascope.session import load_table
from areascope.sources import store
from areascope.sources.geojson import geojson_feature_scan
from areascope.sources.reports import report_folder_scan

PAGE_TABLES = ["organisation_summary", "organisation_view", "project_view", "portfolio_view",
               "selector_lists", "ics_summary", "ics_highlight", "area_layers"]


def generate(spark: SparkSession, tables_dir: str, output: str,
             report_modified: dt.datetime | None = None,
             boundary_stored: dict[str, dt.datetime] | None = None) -> DataFrame:
    """Refresh stale inputs and publish the page tables below ``output``.

    ``report_modified`` is the stored combined report's time (default: the
    commit time of ``output/combined_report``); ``boundary_stored`` maps
    boundary files to their stored copies' times (default: the cache's log).
    Returns (table_name, row_count) per published table.
    """
    scanned = report_folder_scan(load_table(spark, tables_dir, "report_rows"))
    combined = report.refresh_combined_report(spark, scanned, f"{output}/combined_report", report_modified,
                                              audit_table=f"{output}/report_load_audit")
    raw_boundaries = load_table(spark, tables_dir, "boundaries")
    boundaries.refresh_boundary_cache(spark, raw_boundaries, f"{output}/boundary_cache", boundary_stored)

    cleaned = report.clean_report(combined)
    counts = report.organisation_project_counts(combined)
    listed = load_table(spark, tables_dir, "organisations")
    # Names are matched once; the written summary holds every name's project list.
    pairs = measure(organisations.name_matches(organisations.organisation_counts_joined(listed, counts), cleaned))
    summary = organisations.organisation_summary(listed, counts, cleaned, pairs)
    summary = store.read_latest(spark, _publish(summary, output, "organisation_summary"))
    view = projects.project_view(summary, cleaned, summary.select("name", "projects"), pairs=pairs)
    view = store.read_latest(spark, _publish(view, output, "project_view"))
    features = geojson_feature_scan(raw_boundaries)
    ics = areas.ics_summary(features, load_table(spark, tables_dir, "ics_locations"), summary)
    ics = store.read_latest(spark, _publish(ics, output, "ics_summary"))
    lsoa = areas.lsoa_profile(features, load_table(spark, tables_dir, "lsoa_ethnicity"),
                              load_table(spark, tables_dir, "lsoa_age"), load_table(spark, tables_dir, "lsoa_imd"))
    la = areas.la_profile(features, load_table(spark, tables_dir, "la_imd"),
                          load_table(spark, tables_dir, "la_population"), load_table(spark, tables_dir, "la_ethnicity"))
    rest = {
        "organisation_view": report.organisation_view(cleaned),
        "portfolio_view": projects.portfolio_view(view, cleaned),
        "selector_lists": report.selector_lists(cleaned),
        "ics_highlight": areas.ics_highlight(ics),
        "area_layers": areas.area_layers(la, lsoa, ics),
    }
    for name, df in rest.items():
        _publish(df, output, name)
    rows = []
    for name in PAGE_TABLES:
        rows.append((name, store.read_latest(spark, f"{output}/{name}").count()))
    return spark.createDataFrame(rows, T.StructType([T.StructField("table_name", T.StringType()),
                                                     T.StructField("row_count", T.LongType())]))


def _publish(df: DataFrame, output: str, name: str) -> str:
    base = f"{output}/{name}"
    store.publish(df, base)
    return base
