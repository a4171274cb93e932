import json
import os

from areascope.sources import geojson, reports


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_report_folder_binds_columns_by_header(spark, workdir):
    folder = os.path.join(workdir, "reports")
    os.makedirs(folder)
    # Made-up report exports: two header orders, a quoted line break, NA tokens and a '+' in a name.
    write(os.path.join(folder, "Local.csv"),
          'Name,ProjectName,Stage,Interest,WhyImportant\n'
          'Trust A,Alpha,3 - Decision,N/A,"two\nlines"\n'
          'Trust B,Beta,NA,Decision No - cost,\n')
    write(os.path.join(folder, "Digital + Data.csv.csv"),
          'ProjectName,Name,Extra,Stage\n'
          'Gamma,Trust C,ignored,1 - Knowledge\n')
    got = reports.scan_report_folder(spark, folder).collect()
    rows = {(r["portfolio"], r["line_no"]): r for r in got}
    assert set(rows) == {("Local", 1), ("Local", 2), ("Digital + Data", 1)}
    a = rows[("Local", 1)]
    assert (a["name"], a["project_name"], a["interest"], a["why_important"]) == ("Trust A", "Alpha", None, "two\nlines")
    b = rows[("Local", 2)]
    assert b["stage"] is None and b["why_important"] is None
    c = rows[("Digital + Data", 1)]
    assert (c["name"], c["project_name"], c["stage"], c["interest"]) == ("Trust C", "Gamma", "1 - Knowledge", None)
    assert c["source_file"].endswith("/Digital + Data.csv.csv") and c["file_modified"] is not None


def test_csv_round_trip(spark, workdir):
    df = spark.createDataFrame([("a,b", 'say "hi"\nthere')], "x string, y string")
    out = os.path.join(workdir, "out")
    reports.write_csv(df, out)
    back = reports.scan_csv(spark, out).collect()
    assert [tuple(r) for r in back] == [("a,b", 'say "hi"\nthere')]


def test_geojson_files_collection_and_lines(spark, workdir):
    f1 = {"type": "Feature", "properties": {"LAD21CD": "E06000001", "LAD21NM": "One"},
          "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}
    f2 = dict(f1, properties={"LAD21CD": "E06000002", "LAD21NM": "Two"})
    write(os.path.join(workdir, "districts.geojson"), json.dumps({"type": "FeatureCollection", "features": [f1, f2]}))
    write(os.path.join(workdir, "tile-000.geojson"), json.dumps(f2) + "\n" + json.dumps(f1) + "\n")
    rows = geojson.scan_geojson_files(spark, [os.path.join(workdir, "districts.geojson"),
                                              os.path.join(workdir, "tile-000.geojson")])
    scanned = {(r["source_file"].split("/")[-1], r["feature_no"]): r["code"]
               for r in geojson.geojson_feature_scan(rows).collect()}
    assert scanned == {("districts.geojson", 0): "E06000001", ("districts.geojson", 1): "E06000002",
                       ("tile-000.geojson", 0): "E06000002", ("tile-000.geojson", 1): "E06000001"}


def test_folder_staleness_from_listing(spark, workdir):
    import datetime as dt

    from areascope.plans import report
    folder = os.path.join(workdir, "reports")
    os.makedirs(folder)
    write(os.path.join(folder, "Local.csv"), "Name\nTrust A\n")
    os.utime(os.path.join(folder, "Local.csv"), (1_700_000_000, 1_700_000_000))
    newest = dt.datetime(2023, 11, 14, 22, 13, 20)
    row = report.report_folder_staleness(spark, folder, None).first()
    assert row["newest_report"] == newest and row["rebuild"] is True
    assert report.report_folder_staleness(spark, folder, newest).first()["rebuild"] is False
    empty = os.path.join(workdir, "none")
    os.makedirs(empty)
    assert report.report_folder_staleness(spark, empty, None).first()["rebuild"] is False


def test_quoted_comma_in_a_header_and_missing_value_tokens(spark, workdir):
    import os

    from areascope.sources.reports import scan_csv, scan_report_folder
    os.makedirs(f"{workdir}/r")
    with open(f"{workdir}/r/Local.csv", "w") as f:
        f.write('"Ref, old",Name,ProjectName,Stage\n7,Trust A,Alpha,N/A\n')
    row = scan_report_folder(spark, f"{workdir}/r").first()
    assert (row["name"], row["project_name"], row["stage"]) == ("Trust A", "Alpha", None)
    assert tuple(scan_csv(spark, f"{workdir}/r/Local.csv").first()) == ("7", "Trust A", "Alpha", None)
