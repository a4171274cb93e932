"""A hand-checked example of the membership rules (all rows are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from areascope.plans import organisations, projects, report
from areascope.sources.reports import REPORT_LINE_SCHEMA, report_folder_scan

T0 = dt.datetime(2024, 1, 1)
X = "x"
LINES = [
    ("exports/a/Local.csv", 1, T0, "Trust A", "Alpha", "3 - Decision", "Decision Yes - agreed", X * 120),
    ("exports/a/Local.csv", 2, T0, "Trust A", "Alpha", "3 - Decision", "Decision Yes - agreed", X * 120),
    ("exports/a/Local.csv", 3, T0, "Trust AB", "Alpha 2", "3 - Decision", "Decision No - cost", X * 49),
    ("exports/a/Local.csv", 4, T0, "Trust (North)", "Beta", "4 - Implementation", None, None),
    ("exports/a/Local Delivery.csv", 1, T0, "STP: East", "Gamma", "7 - Sustained", None, X * 50),
    ("exports/a/Local Delivery.csv", 2, T0, "Trust A", "Gamma", None, None, None),
    ("exports/a/Local Delivery.csv", 3, T0, "Newcomer", "Delta", "3 - Decision", None, None),
]
ORGS = [("Trust A", 52.0, 0.1, "t"), ("Trust AB", 52.1, 0.2, "t"), ("Trust (North)", 52.2, 0.3, "t"),
        ("ICS: East", 52.3, 0.4, "ICS"), ("Idle", 52.4, 0.5, "t")]


@pytest.fixture(scope="module")
def example(spark):
    lines = spark.createDataFrame(LINES, REPORT_LINE_SCHEMA)
    orgs = spark.createDataFrame(ORGS, "name string, latitude double, longitude double, org_type string")
    combined = report.combined_report(report_folder_scan(lines))
    cleaned = report.clean_report(combined)
    counts = report.organisation_project_counts(combined)
    summary = organisations.organisation_summary(orgs, counts, cleaned)
    return {"orgs": orgs, "combined": combined, "cleaned": cleaned, "summary": summary}


def test_combined_drops_the_repeat(example):
    rows = example["combined"].collect()
    assert len(rows) == 6
    assert {r["project_name"] for r in rows} >= {"Local - Alpha", "Local Delivery - Gamma"}


def test_summary_lists_follow_patterns_and_file_order(example):
    got = sorted((r["name"], r["latitude"] is not None, r["project_count"], r["projects"])
                 for r in example["summary"].collect())
    assert got == sorted([
        ("Trust A", True, 2, "Local Delivery - Gamma<br>Local - Alpha<br>Local - Alpha 2"),
        ("Trust AB", True, 1, "Local - Alpha 2"),
        ("Trust (North)", True, 1, ""),
        ("ICS: East", True, 0, "Local Delivery - Gamma"),
        ("ICS: East", False, 1, "Local Delivery - Gamma"),
        ("Idle", True, 0, ""),
        ("Newcomer", False, 1, "Local Delivery - Delta"),
    ])


def test_stage_rules_and_wrapping(example):
    view = report.organisation_view(example["cleaned"])
    got = {(r["source_file"].split("/")[-1], r["line_no"]): (r["stage_number"], r["ended"], r["why_wrapped"])
           for r in view.collect()}
    assert got[("Local.csv", 1)] == (3, "No", X * 50 + "<br>" + X * 50)
    assert got[("Local.csv", 3)] == (3, "Yes", "")
    assert got[("Local Delivery.csv", 1)] == (7, "No", X * 50)
    assert got[("Local Delivery.csv", 2)] == (0, "No", "")
    stages = {(r["source_file"].split("/")[-1], r["line_no"]): r["view_stage_number"]
              for r in example["cleaned"].collect()}
    assert stages[("Local.csv", 1)] == 4 and stages[("Local.csv", 4)] == 5 and stages[("Local Delivery.csv", 1)] == 8


def test_project_view_rows(example):
    view = projects.project_view(example["summary"], example["cleaned"])
    got = sorted((r["selected_project"], r["name"]) for r in view.collect())
    assert got == sorted([
        ("Local - Alpha", "Trust A"), ("Local - Alpha", "Trust AB"), ("Local - Alpha 2", "Trust AB"),
        ("Local Delivery - Delta", "Newcomer"), ("Local Delivery - Gamma", "Trust A"),
        ("Local Delivery - Gamma", "ICS: East"), ("Local Delivery - Gamma", "ICS: East"),
    ])
    exact = projects.project_view(example["summary"], example["cleaned"], match="exact")
    assert ("Local - Alpha", "Trust AB") not in {(r[0], r[1]) for r in exact.collect()}


def test_portfolio_prefixes(example):
    got = example["cleaned"].transform(projects.portfolio_projects).collect()
    pairs = {(r["portfolio"], r["project"]): r["own"] for r in got}
    assert len(pairs) == 7
    assert pairs[("Local", "Local Delivery - Gamma")] is False
    assert pairs[("Local Delivery", "Local Delivery - Gamma")] is True


def test_counts_sum_to_named_lines(example):
    total = example["combined"].where(F.col("name").isNotNull()).count()
    counts = report.organisation_project_counts(example["combined"])
    assert counts.agg(F.sum("project_count")).first()[0] == total


def test_normalize_first_joins_old_and_new_spellings(example):
    rows = organisations.organisation_counts_joined(
        example["orgs"], report.organisation_project_counts(example["combined"]), normalize_first=True)
    east = [(r["latitude"] is not None, r["project_count"]) for r in rows.collect() if r["name"] == "ICS: East"]
    assert east == [(True, 1)]


def test_selector_and_overlaps_read_the_report_once(example, workdir):
    example["cleaned"].write.parquet(f"{workdir}/report")
    stored = example["cleaned"].sparkSession.read.parquet(f"{workdir}/report")
    for query, rows in ((projects.portfolio_projects, 7), (projects.project_name_overlaps, 1)):
        found = query(stored)
        assert found.count() == rows
        assert not [f for f in found.inputFiles() if workdir in f]
