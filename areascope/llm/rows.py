"""Telling rows apart where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.session import materialize


def numbered(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with a number ``_row`` and a unique ``_key``, which sorts by id and then by number; null ids last.

    Rows are written once with their numbers, so that every later read finds the same ones.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    return rows.withColumn("_key", F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                            F.col("_row").alias("row")))


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of the ``numbered`` rows whose key is a ``doc_id`` of ``keys``, without number and key."""
    return rows.join(keys.select(F.col("doc_id.row").alias("_row")), "_row", "left_semi").drop("_row", "_key")
