"""Rows that jobs cannot use are published beside their results."""

from areascope import jobs
from areascope.plans import organisations
from areascope.sources import store


def published(spark, table):
    return sorted(map(tuple, store.read_latest(spark, table).collect()))


def test_unusable_rows_are_published(spark, workdir, data_dir):
    tables = f"{data_dir}/odd"
    jobs.odata_project_fetch(spark, tables, quarantine=f"{workdir}/responses")
    responses = spark.read.parquet(f"{tables}/odata_responses.parquet").where("entity = 'Project' AND NOT status_code <=> 200")
    assert published(spark, f"{workdir}/responses") == sorted(
        map(tuple, responses.select("response_id", "entity", "status_code").collect()))
    jobs.geojson_feature_scan(spark, tables, quarantine=f"{workdir}/features")
    assert published(spark, f"{workdir}/features") == sorted(map(tuple, jobs.boundary_quarantine(spark, tables).collect()))
    jobs.org_name_captures(spark, tables, invalid=f"{workdir}/patterns")
    want = organisations.capture_report(jobs.Inputs(spark, tables).rows)
    assert published(spark, f"{workdir}/patterns") == sorted(map(tuple, want.collect()))
