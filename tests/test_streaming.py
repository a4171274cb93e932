import datetime as dt
import os
import random

from pyspark.sql import functions as F

from areascope.plans import register, report
from areascope.sources import odata, store
from areascope.sources.reports import REPORT_LINE_SCHEMA, report_folder_scan
from areascope.streaming import register as sreg
from areascope.streaming import reports as srep
from areascope.streaming import tables


def made_up_lines(n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        f = rnd.choice(["exports/a/Local.csv", "exports/a/Net Zero.csv", "exports/b/Local.csv"])
        rows.append((f, i + 1, dt.datetime(2024, 1, 1), rnd.choice(["Trust A", "STP: East", None, "N/A"]),
                     rnd.choice(["Alpha", "Beta"]), rnd.choice(["1 - Knowledge", "3 - Decision"]), None,
                     rnd.choice([None, "why"])))
    return rows


def split_files(spark, rows, folder, parts, seed=1):
    """Write the rows as several Parquet files in a shuffled order, some rows twice."""
    rnd = random.Random(seed)
    rows = rows + rnd.sample(rows, len(rows) // 10)
    rnd.shuffle(rows)
    os.makedirs(folder)
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, REPORT_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return f"{folder}/part-*"


def test_report_stream_equals_batch_after_restart(spark, workdir):
    rows = made_up_lines()
    source = split_files(spark, rows, f"{workdir}/in", 5)
    table, ck = f"{workdir}/combined", f"{workdir}/ck"
    srep.ingest_reports(spark, source, table, ck, files_per_batch=2)
    got = srep.ingest_reports(spark, source, table, ck, files_per_batch=2)
    want = report.combined_report(report_folder_scan(spark.createDataFrame(rows, REPORT_LINE_SCHEMA)))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_count_stream_equals_batch(spark, workdir):
    rows = made_up_lines(seed=9)
    source = split_files(spark, rows, f"{workdir}/in", 4)
    got = srep.count_organisations(spark, source, f"{workdir}/counts", f"{workdir}/ck", files_per_batch=1)
    combined = report.combined_report(report_folder_scan(spark.createDataFrame(rows, REPORT_LINE_SCHEMA)))
    want = report.organisation_project_counts(combined)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_register_stream_ignores_late_responses(spark, workdir, data_dir):
    responses = spark.read.parquet(f"{data_dir}/odd/odata_responses.parquet")
    folder = f"{workdir}/resp"
    pdf = odata.conform_responses(responses).toPandas().sample(frac=1.0, random_state=2)
    for i in range(3):
        spark.createDataFrame(pdf.iloc[i::3], odata.RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{folder}/p{i}")
    got = sreg.upsert_projects(spark, f"{folder}/p*", f"{workdir}/t", f"{workdir}/q", f"{workdir}/ck", 1)
    want = register.odata_project_upsert(responses)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = spark.read.parquet(f"{workdir}/q")
    assert bad.where(F.col("status_code") == 200).count() == 0
    assert bad.count() == responses.where(F.col("status_code") != 200).count()


def key(row):
    return tuple((x is None, str(x)) for x in row)


def test_stop_before_the_commit_record_loses_nothing(spark, workdir):
    rows = made_up_lines(seed=11)
    source = split_files(spark, rows, f"{workdir}/in", 3)
    table, ck = f"{workdir}/combined", f"{workdir}/ck"
    want = sorted(map(tuple, srep.ingest_reports(spark, source, table, ck, files_per_batch=1).collect()), key=key)
    commits = sorted(f for f in os.listdir(f"{ck}/commits") if f.isdigit())
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    got = srep.ingest_reports(spark, source, table, ck, files_per_batch=1)
    assert sorted(map(tuple, got.collect()), key=key) == want


def test_new_checkpoint_over_an_old_table_takes_in_new_rows(spark, workdir):
    rows = made_up_lines(seed=12)
    old = split_files(spark, rows[:200], f"{workdir}/old", 2)
    srep.ingest_reports(spark, old, f"{workdir}/t", f"{workdir}/ck1")
    new = split_files(spark, rows, f"{workdir}/new", 2)
    got = srep.ingest_reports(spark, new, f"{workdir}/t", f"{workdir}/ck2")
    want = report.combined_report(report_folder_scan(spark.createDataFrame(rows, REPORT_LINE_SCHEMA)))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_new_checkpoint_over_new_files_keeps_first_copies_and_counts(spark, workdir):
    line = lambda file, no, why: (file, no, dt.datetime(2024, 1, 1), "Trust A", "Alpha", "1", None, why)
    old, new = [line("exports/Local.csv", 1, "x"), line("exports/Local.csv", 2, "y")], [line("exports/b/Local.csv", 9, "x")]
    for i, rows in enumerate((old, new)):
        source = split_files(spark, rows, f"{workdir}/in{i}", 1)
        combined = srep.ingest_reports(spark, source, f"{workdir}/t", f"{workdir}/ck{i}")
        counts = srep.count_organisations(spark, source, f"{workdir}/c", f"{workdir}/count-ck{i}")
        assert sorted((r["source_file"], r["line_no"]) for r in combined.collect()) == [("exports/Local.csv", 1), ("exports/Local.csv", 2)]
        assert counts.collect() == [("Trust A", 2)]


def test_one_batch_is_shuffled_once_and_keeps_no_lines_as_state(spark, workdir):
    source = split_files(spark, made_up_lines(seed=13), f"{workdir}/in", 2)
    got = srep.ingest_reports(spark, source, f"{workdir}/t", f"{workdir}/ck")
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert not os.path.exists(f"{workdir}/ck/state")


def test_a_checkpoint_with_state_of_an_earlier_version_is_replaced(spark, workdir):
    source = split_files(spark, made_up_lines(seed=14), f"{workdir}/in", 2)
    lines = srep.read_report_stream(spark, source).groupBy("name").count()
    tables.run_to_end(lines.writeStream.outputMode("update").foreachBatch(lambda rows, n: rows.count()), f"{workdir}/ck")
    for _ in range(2):
        got = srep.ingest_reports(spark, source, f"{workdir}/t", f"{workdir}/ck")
    want = report.combined_report(report_folder_scan(spark.createDataFrame(made_up_lines(seed=14), REPORT_LINE_SCHEMA)))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_a_batch_writes_only_its_own_rows_until_the_table_is_folded(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AFTER", 4)
    schema, base = "k long, v int", f"{workdir}/t"
    merge = tables.merge_into(base, ["k"], ["v"])
    read = lambda: dict(map(tuple, tables.read_merged(spark, base, schema, ["k"], ["v"]).collect()))
    merge(spark.range(2000).selectExpr("id AS k", "5 AS v"), 0)
    want = dict.fromkeys(range(2000), 5)
    for i, batch in enumerate([[(7, 3), (5000, 9)], [(7, 4)], [], [(8, 1)], [(7, 2)]], 1):
        merge(spark.createDataFrame(batch, schema), i)
        want |= {k: min(v, want.get(k, v)) for k, v in batch}
        assert read() == want
        if i == 1:
            assert spark.read.parquet(store.version_path(tables._changes(spark, base)[1], 1)).count() == 2
    generation, changes = tables._changes(spark, base)
    assert generation == 1 and store.committed_versions(spark, changes) == [0, 1, 2]
