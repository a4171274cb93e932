"""The monthly import against a parser that reads character by character, and plain Python on top of it."""

import datetime as dt
import os
import re

import pytest

from areascope import jobs
from areascope.functions.text import NA_TOKENS
from areascope.plans import exports
from areascope.sources import csv_text, store

OLD = dt.datetime(2026, 1, 1)


def parse(text):
    """(records without empty lines, whether a quotation never closes)."""
    text = text.removeprefix("﻿")
    records, record, value, i = [], [], "", 0
    while i < len(text):
        if text[i] == '"' and not value and (i == 0 or text[i - 1] in ",\n"):
            i += 1
            while i < len(text) and (text[i] != '"' or text[i + 1:i + 2] == '"'):
                value += text[i]
                i += 1 + (text[i] == '"')
            if i >= len(text):
                return [], True
            i += 1
        elif text[i] == ",":
            record, value, i = record + [value], "", i + 1
        elif text[i] == "\n" or text[i:i + 2] == "\r\n":
            records, record, value, i = records + [record + [value]], [], "", i + 1 + (text[i] == "\r")
        else:
            value, i = value + text[i], i + 1
    if record or value:
        records.append(record + [value])
    return [r for r in records if r != [""]], False


def read(files, names):
    """({file: [(record number, values)]} of readable files, {(file, record number)} of what is set aside)."""
    usable, broken = {}, set()
    for path, text in files:
        records, unclosed = parse(text or "")
        if unclosed:
            broken.add((path, None))
            continue
        header = records[0] if records else []
        usable[path] = []
        for no, record in enumerate(records[1:], 1):
            if len(record) > len(header):
                broken.add((path, no))
                continue
            values = [record[header.index(n)] if n in header and header.index(n) < len(record) else None for n in names]
            usable[path].append((no, [None if v in NA_TOKENS else v for v in values]))
    return usable, broken


def made_up_files():
    """Small files with everything that goes wrong in downloads; all names are made up."""
    head = "Name,ProjectName,Stage,Interest,WhyImportant"
    a = "downloads/2026-01/north/Net Zero.csv.csv"
    return [
        (a, f"﻿{head}\r\nA,p,1 - x,,\"line\r\nbreak, \"\"quoted\"\"\"\r\n\r\nB,p,2,N/A\r\nB,p,3 - y,\"NA\",x\r\nA,q,no,,\r\n"),
        ("downloads/2026-02/north/Net Zero.csv", f"{head}\nA,p,9,,\nbroken off,\"never closed\nB,p,3,,\n"),  # does not count
        ("downloads/2026-04/north/Net Zero.csv",
         '"Ref, old","WhyImportant","Stage",ProjectName,Name\n1,w,4,p,A\n2,w,1,p,B\n3,w,1,r,C\n4,w,1,r,C,too many\n5,w,4,p,A\n6'),
        ("downloads/2026-05/north/Net Zero.csv", f"{head}\n"),
        ("downloads/2026-05/south/Net Zero.csv", "Name,ProjectName,Stage\nA,p,1\n 5\" pipe ,p,1\n,,\n"),
        ("downloads/2026-05/south/Local.csv", ""),
        ("downloads/2026-06/south/Local.csv", "\n\nName,Name\nx,y\n\"\"\"\",z")]


def tables(spark, workdir, data_dir, name):
    """The folder of sample tables ``name``, or one with the made-up files."""
    if name != "made-up":
        return os.path.join(data_dir, name)
    spark.createDataFrame([(p, OLD, t) for p, t in made_up_files()], "source_file string, file_modified timestamp, content string"
                          ).write.parquet(f"{workdir}/report_files.parquet")
    members = [("members/a.csv", OLD, 'Longitude,Name,Type,Latitude\n-1.5,A,t,52\n"52,1",B,t,51.\n1e3,C,,1\nNA,D,t,x\n+1,E,t,\n1.5\n,F,t,2,3\n')]
    spark.createDataFrame(members, "source_file string, file_modified timestamp, content string"
                          ).write.parquet(f"{workdir}/member_files.parquet")
    return workdir


def texts(spark, folder, name):
    return [(r["source_file"], r["content"]) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def stem(path):
    return path.split("/")[-1].replace(".csv", "")


REPORT = ["Name", "ProjectName", "Stage", "Interest", "WhyImportant"]
SETS = ["made-up", "sf0.001", "odd"]


@pytest.mark.parametrize("name", SETS)
def test_imports_match_reading_character_by_character(spark, workdir, data_dir, name):
    folder = tables(spark, workdir, data_dir, name)
    usable, broken = read(texts(spark, folder, "report_files"), REPORT)
    rows = jobs.report_export_import(spark, folder, f"{workdir}/aside").drop("file_modified").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(((stem(p), p, no, *v) for p, own in usable.items() for no, v in own), key=str)
    aside = store.read_latest(spark, f"{workdir}/aside").collect()
    assert {(r["source_file"], r["record_no"]) for r in aside} == broken and all(r["reason"] and r["record"] for r in aside)

    usable, broken = read(texts(spark, folder, "member_files"), ["Name", "Latitude", "Longitude", "Type"])
    number = lambda v: float(v) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v or "") else None
    expected = [(p, no, n, number(a), number(b), t, any(v is not None and number(v) is None for v in (a, b)))
                for p, own in usable.items() for no, (n, a, b, t) in own]
    assert sorted(map(tuple, jobs.organisation_list_import(spark, folder).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name", SETS)
def test_month_changes_match_comparing_exports_one_by_one(spark, workdir, data_dir, name):
    folder = tables(spark, workdir, data_dir, name)
    states = {}
    for path, own in read(texts(spark, folder, "report_files"), REPORT)[0].items():
        _, month, network, _ = path.split("/")
        state = states.setdefault((network, stem(path)), {}).setdefault(month, {})
        for _, (org, project, stage, *_) in own:
            if org is not None and project is not None:
                digits = re.search("[0-9]+", stage or "")
                state[org, project] = max(state.get((org, project), 0), int(digits[0]) if digits else 0)
    expected = set()
    for (network, portfolio), months in states.items():
        for before, now in zip(sorted(months), sorted(months)[1:]):
            for entry in months[before].keys() | months[now].keys():
                old, new = months[before].get(entry), months[now].get(entry)
                if old != new:
                    change = "new" if old is None else "gone" if new is None else "advanced" if new > old else "fell_back"
                    expected.add((now, network, portfolio, *entry, old, new, change))
    found = [tuple(r) for r in jobs.report_month_changes(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("name", SETS)
def test_the_monthly_report_holds_the_latest_exports_once(spark, workdir, data_dir, name):
    folder = tables(spark, workdir, data_dir, name)
    usable, _ = read(texts(spark, folder, "report_files"), REPORT)
    latest = {}
    for path in usable:
        latest[path.split("/")[2], stem(path)] = max(path.split("/")[1], latest.get((path.split("/")[2], stem(path)), ""))
    first = {}
    for path in sorted(usable):
        for no, (org, project, *rest) in usable[path]:
            if latest[path.split("/")[2], stem(path)] == path.split("/")[1]:
                first.setdefault((stem(path), org, project and f"{stem(path)} - {project}", *rest), (path, no))
    table = f"{workdir}/monthly"
    report = jobs.monthly_update_run(spark, folder, table)
    assert sorted(map(tuple, report.collect()), key=str) == sorted((k + v for k, v in first.items()), key=str)
    members, _ = read(texts(spark, folder, "member_files"), ["Name", "Latitude", "Longitude"])
    located = {n for own in members.values() for _, (n, *place) in own if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v or "") for v in place)}
    names = [r["name"] for r in store.read_member(spark, table, "organisations_to_locate").collect()]
    assert sorted(names) == sorted({k[1] for k in first if k[1] is not None} - located)
    again = jobs.monthly_update_run(spark, folder, table)
    assert store.committed_versions(spark, table) == [0] and sorted(map(str, again.collect())) == sorted(map(str, report.collect()))


def test_a_stopped_update_leaves_all_tables_as_they_were(spark, workdir, data_dir, monkeypatch):
    folder, table = tables(spark, workdir, data_dir, "made-up"), f"{workdir}/monthly"
    before = sorted(map(str, jobs.monthly_update_run(spark, folder, table).collect()))
    newer = dt.datetime(2025, 1, 1)
    with monkeypatch.context() as patched:
        patched.setattr(exports, "organisations_to_locate", lambda *_: spark.range(1).selectExpr("raise_error('stopped') as name"))
        with pytest.raises(Exception, match="stopped"):
            jobs.monthly_update_run(spark, folder, table, newer)
    assert store.committed_versions(spark, table) == [0]
    assert sorted(map(str, store.read_member(spark, table, "report").collect())) == before
    assert sorted(map(str, jobs.monthly_update_run(spark, folder, table, newer).collect())) == before
    assert store.committed_versions(spark, table) == [0, 1]


def test_reordering_columns_changes_nothing(spark):
    rows = [["Name", "Stage", "ProjectName"], ['"A, ""b"""', "1", "p"], ["B", '"two\nlines"', "q"]]
    files = [(f"f{i}", OLD, "\n".join(",".join(r[k] for k in order) for r in rows)) for i, order in enumerate([(0, 1, 2), (2, 0, 1)])]
    df = spark.createDataFrame(files, "source_file string, file_modified timestamp, content string")
    found = exports.report_export_import(exports.report_records(df)).select("source_file", "record_no", "name", "stage", "project_name")
    assert sorted(map(tuple, found.collect())) == [(f, no, *v) for f in ("f0", "f1") for no, v in
                                                   ((1, ('A, "b"', "1", "p")), (2, ("B", "two\nlines", "q")))]


def test_long_files_are_read_whole(spark):
    text = "Name\n" + '"a ""long"" value",\n' * 100_000 + '"' + "x\n" * 100_000 + '"'
    df = spark.createDataFrame([("f", OLD, text)], "source_file string, file_modified timestamp, content string")
    records = csv_text.read_records(df, {"Name": "name"})
    assert records.groupBy("reason").count().orderBy("reason").collect() == [(None, 2), (csv_text.TOO_LONG, 100_000)]
