import datetime as dt

from areascope.plans import register
from areascope.sources import odata

D = dt.datetime


def rec(pid, code, modified, name="P"):
    return (pid, code, name, "Local", "1 - Knowledge", None, modified)


def responses(spark):
    # Made-up register responses: a late page, a tie on ModifiedOn and a failed request.
    rows = [
        (1, "Project", D(2024, 1, 2), 200, "ctx", [rec(1, "PR1", D(2024, 1, 1)), rec(2, "PR2", None)]),
        (2, "Project", D(2024, 1, 1), 200, "ctx", [rec(1, "OLD", D(2023, 1, 1)), rec(2, "PR2b", None)]),
        (3, "Project", D(2024, 1, 3), 500, None, None),
        (4, "Project", D(2024, 1, 3), 200, "ctx", [rec(3, "A", D(2024, 2, 1)), rec(3, "B", D(2024, 2, 1))]),
        (5, "ProjectExtended", D(2024, 1, 3), 200, "ctx", [(1, None, None, None, None, "note", D(2024, 3, 1))]),
    ]
    return spark.createDataFrame(rows, odata.RESPONSE_SCHEMA)


def test_upsert_rules(spark):
    got = {r["project_id"]: (r["project_code"], r["response_id"])
           for r in register.odata_project_upsert(responses(spark)).collect()}
    assert got == {1: ("PR1", 1), 2: ("PR2", 1), 3: ("B", 4)}


def test_history_and_join(spark):
    hist = register.odata_project_history(responses(spark)).collect()
    one = sorted((r["valid_from"], r["valid_to"], r["is_current"]) for r in hist if r["project_id"] == 1)
    assert one == [(D(2023, 1, 1), D(2024, 1, 1), False), (D(2024, 1, 1), None, True)]
    joined = {r["project_id"]: r for r in register.odata_entity_join(responses(spark)).collect()}
    assert joined[1]["notes"] == "note" and joined[2]["notes"] is None
    quarantined = odata.quarantined_responses(responses(spark)).collect()
    assert [(r["response_id"], r["status_code"]) for r in quarantined] == [(3, 500)]


def test_fetch_entity_with_injected_transport():
    class Reply:
        status = 200

        def __init__(self, body):
            self.body = body

        def read(self):
            return self.body

        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    seen = {}

    def opener(request, timeout):
        seen["url"], seen["auth"] = request.full_url, request.get_header("Authorization")
        return Reply(b'{"@odata.context": "c", "value": [{"ProjectID": 1}]}')

    status, body = odata.fetch_entity("https://register.invalid/api", "Project", "u", "p", opener=opener)
    assert status == 200 and seen["url"].endswith("/api/Project") and seen["auth"].startswith("Basic ")
    assert odata.parse_body(body) == ("c", [{"ProjectID": 1}])


def test_register_source_reads_pages_with_injected_transport(spark):
    import sys

    from pyspark import cloudpickle

    from areascope.sources.register_source import RegisterSource, register_source

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    class Reply:
        def __init__(self, status, body):
            self.status, self.body = status, body

        def read(self):
            return self.body

        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    def fake(request, timeout):
        # A made-up register: one page of Project, and a server error for the other entity.
        if request.full_url.endswith("/Project"):
            return Reply(200, b'{"@odata.context": "ctx", "value": [{"ProjectID": 7, "ProjectCode": "PR7",'
                              b' "ModifiedOn": "2024-05-01T10:00:00Z"}]}')
        return Reply(503, b"")

    class FakeRegister(RegisterSource):
        opener = staticmethod(fake)

        @classmethod
        def name(cls):
            return "fake_register"

    register_source(spark, FakeRegister)
    df = (spark.read.format("fake_register").option("url", "https://register.invalid/api")
          .option("entities", "Project,ProjectExtended").load())
    fetched = odata.odata_project_fetch(df).collect()
    assert [(r["project_id"], r["project_code"], r["context"]) for r in fetched] == [(7, "PR7", "ctx")]
    assert [r["status_code"] for r in odata.quarantined_responses(df).collect()] == [503]


def test_maintained_tables_are_idempotent(spark, workdir):
    resp = responses(spark)
    first = sorted(map(tuple, register.upsert_register(spark, resp, f"{workdir}/p", f"{workdir}/q").collect()))
    again = sorted(map(tuple, register.upsert_register(spark, resp, f"{workdir}/p", f"{workdir}/q").collect()))
    assert first == again == sorted(map(tuple, register.odata_project_upsert(resp).collect()))
    older = resp.where("response_id = 2")
    assert sorted(map(tuple, register.upsert_register(spark, older, f"{workdir}/p", f"{workdir}/q").collect())) == first
    h1 = sorted(map(tuple, register.merge_history(spark, resp.where("response_id <> 1"), f"{workdir}/h").collect()))
    h2 = sorted(map(tuple, register.merge_history(spark, resp.where("response_id = 1"), f"{workdir}/h").collect()))
    assert len(h1) == 2 and h2 == sorted(map(tuple, register.odata_project_history(resp).collect()))
