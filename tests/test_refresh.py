import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from areascope.plans import report
from areascope.sources import geojson, store
from areascope.sources.reports import REPORT_LINE_SCHEMA, report_folder_scan

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


def lines(spark, when):
    rows = [("exports/a/Local.csv", 1, when, "Trust A", "Alpha", "1 - Knowledge", None, None),
            ("exports/a/Local.csv", 2, when, "Trust A", "Alpha", "1 - Knowledge", None, None)]
    return report_folder_scan(spark.createDataFrame(rows, REPORT_LINE_SCHEMA))


def test_report_staleness_rules(spark):
    scanned = lines(spark, T1)
    check = lambda target: report.report_staleness(scanned, target).first()["rebuild"]
    assert check(None) is True and check(T1) is False and check(T2) is False
    assert check(T1 - dt.timedelta(seconds=1)) is True
    empty = scanned.where(F.lit(False))
    assert report.report_staleness(empty, None).first()["rebuild"] is False


def test_refresh_rebuilds_only_when_stale(spark, workdir):
    table = f"{workdir}/combined"
    first = report.refresh_combined_report(spark, lines(spark, T1), table, None).collect()
    assert len(first) == 1
    versions = store.committed_versions(spark, table)
    again = report.refresh_combined_report(spark, lines(spark, T1), table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    assert store.committed_versions(spark, table) == versions
    report.refresh_combined_report(spark, lines(spark, T2), table, T1)
    assert len(store.committed_versions(spark, table)) == len(versions) + 1


def boundary_rows(spark, when_a, when_b):
    feat = lambda code: json.dumps({"type": "Feature", "properties": {"LAD21CD": code, "LAD21NM": code},
                                    "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}})
    rows = [("b/a.geojson", 0, when_a, feat("E1")), ("b/a.geojson", 1, when_a, "{broken"),
            ("b/b.geojson", 0, when_b, feat("E2"))]
    return spark.createDataFrame(rows, "source_file string, feature_no long, file_modified timestamp, feature string")


def test_line_numbers_keep_their_file_however_large(spark):
    rows = [("exports/a/A.csv", 2 ** 32 + 5, T1, "Trust A", "Alpha", "1", None, None),
            ("exports/a/A.csv", 2 ** 63 - 1, T1, "Trust B", "Alpha", "1", None, None),
            ("exports/a/B.csv", 7, T1, "Trust C", "Beta", "1", None, None)]
    got = report.combined_report(report_folder_scan(spark.createDataFrame(rows, REPORT_LINE_SCHEMA)))
    assert {(r["name"], r["source_file"], r["line_no"]) for r in got.collect()} == {(r[3], r[0], r[1]) for r in rows}


def test_stored_times_do_not_depend_on_the_time_zone(spark, workdir):
    import os
    import time
    table = f"{workdir}/combined"
    report.refresh_combined_report(spark, lines(spark, T1), table, None)
    written = store.modified_time(spark, table)
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        for hours, rebuild in ((1, True), (-1, False)):
            files = spark.createDataFrame([("a.csv", written + dt.timedelta(hours=hours))],
                                          "source_file string, file_modified timestamp")
            assert report.file_staleness(files, written).first()["rebuild"] is rebuild
            assert report.report_staleness(files, written).first()["rebuild"] is rebuild
    finally:
        os.environ["TZ"] = before or "UTC"
        time.tzset()
