"""Laws of the jobs on the odd tables: counts add up, positions have no gaps."""

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from areascope import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_audit_adds_up(spark, odd):
    audit = jobs.report_load_audit(spark, odd).collect()
    combined = jobs.combined_report_refresh(spark, odd).count()
    assert sum(r["kept"] for r in audit) == combined
    assert all(r["kept"] <= r["lines"] <= r["rows"] for r in audit)


def test_selector_positions_have_no_gaps(spark, odd):
    rows = jobs.selector_lists(spark, odd).collect()
    for kind in {r["kind"] for r in rows}:
        values = sorted((r["position"], r["value"]) for r in rows if r["kind"] == kind)
        assert [p for p, _ in values] == list(range(len(values)))
        assert [v for _, v in values] == sorted(v for _, v in values)


def test_captures_lie_in_components(spark, odd):
    comp = {r["name"]: r["component"] for r in jobs.name_capture_components(spark, odd).collect()}
    for r in jobs.org_name_captures(spark, odd).collect():
        assert comp[r["pattern_name"]] == comp[r["matched_name"]]


def test_highlight_flags_sum_to_named_rows(spark, odd):
    rows = jobs.ics_highlight(spark, odd).collect()
    ics = jobs.ics_summary(spark, odd).collect()
    for s in {r["selected_ics"] for r in rows}:
        assert sum(r["flag"] for r in rows if r["selected_ics"] == s) == sum(1 for r in ics if r["name"] == s)


def test_layer_geometry_binds_by_code(spark, odd):
    feats = {(r["layer"], r["code"]) for r in jobs.geojson_feature_scan(spark, odd).collect() if r["geom_type"]}
    level = {"LA": "la", "LSOA": "lsoa", "ICS": "ics"}
    for r in jobs.area_layer_geometry(spark, odd).collect():
        assert (level[r["level"]], r["area_key"]) in feats


def test_export_parses_back(spark, odd, workdir):
    import json
    rows = jobs.geojson_layer_export(spark, odd, f"{workdir}/layers").collect()
    geo = jobs.area_layer_geometry(spark, odd).collect()
    want = Counter((g["level"], g["area_key"], g["area_name"], g["metric"], g["value"], g["geom_type"],
                    json.dumps(g["coordinates"])) for g in geo)
    got = Counter()
    for r in rows:
        f = json.loads(r["feature"])
        p, geom = f["properties"], f["geometry"]
        coords = geom["coordinates"] if geom["type"] == "MultiPolygon" else [geom["coordinates"]]
        assert (p["level"], p["area_key"], p["metric"]) == (r["level"], r["area_key"], r["metric"])
        got[(p["level"], p["area_key"], p["area_name"], p["metric"], p["value"], geom["type"],
             json.dumps([[[[float(x) for x in pt] for pt in ring] for ring in part] for part in coords]))] += 1
    assert got == want


def test_approximate_counts_and_quantiles(spark, odd):
    exact = {r["portfolio"]: r["n"] for r in jobs.clean_report(spark, odd)
             .where("portfolio is not null and name is not null")
             .groupBy("portfolio").agg(F.count_distinct("name").alias("n")).collect()}
    for r in jobs.distinct_organisations_approx(spark, odd).collect():
        assert abs(r["organisations_est"] - exact[r["portfolio"]]) <= 0.05 * exact[r["portfolio"]]
    lsoa = jobs.lsoa_profile(spark, odd).collect()
    for r in jobs.lsoa_metric_quantiles_approx(spark, odd).collect():
        vals = [x[r["metric"]] for x in lsoa if x[r["metric"]] is not None]
        if not vals:
            assert r["value"] is None
            continue
        n, tol = len(vals), 0.01 * len(vals)
        # With tied values the rank of a value is an interval; q * n must fall inside it.
        assert sum(1 for v in vals if v < r["value"]) <= r["q"] * n + tol
        assert sum(1 for v in vals if v <= r["value"]) >= r["q"] * n - tol


def test_dashboard_counts_match_queries(spark, odd, workdir):
    out = {r["table_name"]: r["row_count"] for r in jobs.dashboard_generate(spark, odd, f"{workdir}/site").collect()}
    assert out["organisation_summary"] == jobs.organisation_summary(spark, odd).count()
    assert out["project_view"] == jobs.project_view(spark, odd).count()
    assert out["area_layers"] == jobs.area_layers(spark, odd).count()
    again = {r["table_name"]: r["row_count"] for r in jobs.dashboard_generate(spark, odd, f"{workdir}/site").collect()}
    assert again == out


def test_dashboard_matches_names_once(spark, data_dir, workdir, monkeypatch):
    from areascope.plans import organisations
    calls, match = [], organisations.regex_pairs
    monkeypatch.setattr(organisations, "regex_pairs", lambda *sides: calls.append(1) or match(*sides))
    jobs.dashboard_generate(spark, f"{data_dir}/sf0.001", f"{workdir}/site")
    assert len(calls) == 1


def _spelling_key(s):
    t = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return "ics: " + t[len("stp: "):] if t.startswith("stp: ") else t


def _variants_brute_force(listed, reported):
    lines = Counter(n for n in reported if n is not None)
    spellings = {n for n in listed if n is not None} | set(lines)
    keys = Counter(_spelling_key(s) for s in spellings)
    return sorted((s, _spelling_key(s), s in set(listed), lines.get(s, 0))
                  for s in spellings if keys[_spelling_key(s)] >= 2)


def test_name_variants_equal_brute_force(spark, odd):
    scanned = [r["name"] for r in jobs.report_folder_scan(spark, odd).select("name").collect()]
    listed = [r["name"] for r in spark.read.parquet(os.path.join(odd, "organisations.parquet")).select("name").collect()]
    got = sorted(tuple(r) for r in jobs.org_name_variants(spark, odd).collect())
    assert got == _variants_brute_force(listed, scanned)


def test_name_variants_fold_case_width_space_and_prefix(spark):
    from areascope.plans.organisations import org_name_variants
    # Made-up organisation spellings: case, doubled spaces, full-width letters,
    # a ligature and the old region prefix.
    listed = ["Trust  A", "STP: North", "ｆine Trust", "Lone"]
    reported = ["trust a", "ICS: north", "ICS: north", "ﬁne trust", None, "Lone "]
    orgs = spark.createDataFrame([(n,) for n in listed], "name string")
    scanned = spark.createDataFrame([(n,) for n in reported], "name string")
    got = sorted(tuple(r) for r in org_name_variants(orgs, scanned).collect())
    assert got == _variants_brute_force(listed, reported)
    assert {g[1] for g in got} == {"trust a", "ics: north", "fine trust", "lone"}


def test_one_project_is_its_share_of_all(spark, odd):
    every = [tuple(r) for r in jobs.project_view(spark, odd).collect()]
    names = sorted({r[0] for r in every}, key=lambda name: (len(name), name))
    for project in (names[0], names[-1], "no such project", "Fa"):
        found = [tuple(r) for r in jobs.single_project_view(spark, odd, project).collect()]
        assert Counter(found) == Counter(r for r in every if r[0] == project)
