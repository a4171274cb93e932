"""The remote project register (an OData service), from stored responses.

A response holds ``@odata.context`` and ``value``, an array of records. Only
responses with status 200 carry data; the others are quarantined with their
status. Records keep their position in ``value``, which breaks ties when
the register is merged.
"""

from __future__ import annotations

import base64
import json
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("ProjectID", T.LongType()),
    T.StructField("ProjectCode", T.StringType()),
    T.StructField("ProjectName", T.StringType()),
    T.StructField("PortfolioName", T.StringType()),
    T.StructField("StageName", T.StringType()),
    T.StructField("Notes", T.StringType()),
    T.StructField("ModifiedOn", T.TimestampType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("context", T.StringType()),
    T.StructField("value", T.ArrayType(RECORD_SCHEMA)),
])

BODY_SCHEMA = T.StructType([
    T.StructField("@odata.context", T.StringType()),
    T.StructField("value", T.ArrayType(RECORD_SCHEMA)),
])


def conform_responses(responses: DataFrame) -> DataFrame:
    """Cast stored responses to the declared schema (records included)."""
    return responses.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA.fields])


def responses_from_bodies(raw: DataFrame) -> DataFrame:
    """Stored raw responses (response_id, entity, requested_at, status_code, body) parsed.

    The JSON body is parsed with the declared record schema; no inference.
    """
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    ok = F.col("status_code") == 200
    return raw.select("response_id", "entity", "requested_at", F.col("status_code").cast("int"),
                      F.when(ok, body.getField("@odata.context")).alias("context"),
                      F.when(ok, body.getField("value")).alias("value"))


def quarantined_responses(responses: DataFrame, entity: str | None = None) -> DataFrame:
    """Responses that carry no data: (response_id, entity, status_code)."""
    df = conform_responses(responses)
    if entity is not None:
        df = df.where(F.col("entity") == entity)
    return df.where(~F.col("status_code").eqNullSafe(200)).select("response_id", "entity", "status_code")


def entity_records(responses: DataFrame, entity: str) -> DataFrame:
    """One row per record of each valid response of ``entity``, repeats kept."""
    df = conform_responses(responses)
    valid = df.where((F.col("entity") == entity) & (F.col("status_code") == 200))
    return valid.select("response_id", "requested_at", "context",
                        F.posexplode("value").alias("position", "r"))


def odata_project_fetch(responses: DataFrame) -> DataFrame:
    """Code and name of every Project record of every valid response."""
    return entity_records(responses, "Project").select(
        "response_id", "requested_at", "context",
        F.col("r.ProjectID").alias("project_id"), F.col("r.ProjectCode").alias("project_code"),
        F.col("r.ProjectName").alias("project_name"))


def fetch_entity(source: str, entity: str, user: str | None = None, password: str | None = None,
                 opener=urllib.request.urlopen, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``<source>/<entity>`` with basic auth; return (status, body text).

    ``opener`` is injectable so that callers can supply their own transport.
    """
    request = urllib.request.Request(f"{source.rstrip('/')}/{entity}")
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        request.add_header("Authorization", f"Basic {token}")
    try:
        with opener(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, ""


def parse_body(body: str) -> tuple[str | None, list[dict]]:
    """(@odata.context, records) of a response body."""
    doc = json.loads(body) if body else {}
    return doc.get("@odata.context"), list(doc.get("value") or [])
