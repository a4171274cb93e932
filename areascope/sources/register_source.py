"""A Spark data source that fetches register entities from the live service.

``spark.read.format("project_register").option("url", ...).option("entities",
"Project,ProjectExtended").load()`` issues one basic-auth GET per entity, one
partition each, and returns rows in the stored-responses shape, so every
register job runs the same on fetched and on stored responses.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from areascope.sources.odata import RECORD_SCHEMA, RESPONSE_SCHEMA, fetch_entity, parse_body


def _record(rec: dict) -> tuple:
    out = []
    for field in RECORD_SCHEMA.fields:
        v = rec.get(field.name)
        if field.name == "ModifiedOn" and isinstance(v, str):
            v = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
        out.append(v)
    return tuple(out)


class RegisterReader(DataSourceReader):
    def __init__(self, options: dict, opener):
        self.url = options["url"]
        self.entities = [e.strip() for e in options.get("entities", "Project").split(",") if e.strip()]
        self.user, self.password = options.get("user"), options.get("password")
        self.opener = opener

    def partitions(self):
        return [InputPartition(i) for i in range(len(self.entities))]

    def read(self, partition):
        import urllib.request
        entity = self.entities[partition.value]
        requested = dt.datetime.now(dt.timezone.utc)
        status, body = fetch_entity(self.url, entity, self.user, self.password,
                                    opener=self.opener or urllib.request.urlopen)
        context, records = parse_body(body) if status == 200 else (None, None)
        value = None if records is None else [_record(r) for r in records]
        yield (time.time_ns() + partition.value, entity, requested, status, context, value)


class RegisterSource(DataSource):
    """Register entities as responses: response_id, entity, requested_at, status_code, context, value."""

    opener = None

    @classmethod
    def name(cls):
        return "project_register"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return RegisterReader(self.options, type(self).opener)


def register_source(spark, source: type[RegisterSource] = RegisterSource) -> None:
    """Make the ``project_register`` format available to ``spark.read``."""
    spark.dataSource.register(source)
