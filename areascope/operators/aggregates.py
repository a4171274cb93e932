"""Aggregation operators: counts, ordered lists, ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.operators.joins import join_small
from areascope.session import materialize

# Lines per block when an ordered list is built in two steps (see ordered_concat).
LIST_BLOCK = 4096


def count_by(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """Rows per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(alias))


def ordered_concat(df: DataFrame, key: str, value: str, order: list[str], sep: str,
                   block_of: Column | None = None) -> DataFrame:
    """Per ``key``, join non-null ``value`` in ``order`` with ``sep`` (repeats kept).

    Built in two steps so that no task sorts a whole group: lines are first
    joined within (key, block) pieces, where ``block_of`` splits the order
    into runs (by default the first order column and ``order[-1]`` div
    LIST_BLOCK), and the pieces are then joined in block order. Null values
    are skipped; a key whose values are all null gets ''.
    """
    head, last = order[:-1], order[-1]
    if block_of is None:
        block_of = F.floor(F.col(last) / LIST_BLOCK)
    pieces = (df.withColumn("_block", block_of)
              .groupBy(key, *head, "_block")
              .agg(F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {last})").alias("_piece"),
                   F.count(value).alias("_n")))
    pieces = pieces.where(F.col("_n") > 0)
    order_sql = ", ".join([*head, "_block"])
    return (pieces.groupBy(key)
            .agg(F.expr(f"listagg(_piece, '{sep}') WITHIN GROUP (ORDER BY {order_sql})").alias(value)))


def positions(df: DataFrame, group: str, value: str, alias: str = "position") -> DataFrame:
    """0-based rank of each distinct ``value`` within ``group``, in ascending order.

    A distributed rank: rows are range-partitioned and sorted, each partition
    counts its rows per group, and a running sum over those (partition-sized)
    counts gives each partition's offset; the offsets are measured before
    being broadcast, since they grow with the number of groups. No group is sorted in one task.
    The sorted rows are written once so the ids stay fixed between the count
    and the final pass.
    """
    rows = df.select(group, value).distinct()
    ordered = materialize(rows.repartitionByRange(group, value)
                          .sortWithinPartitions(group, value)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    stats = ordered.groupBy("_pid", group).agg(F.count("*").alias("_n"), F.min("_mid").alias("_m0"))
    running = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    stats = stats.withColumn("_offset", F.sum("_n").over(running) - F.col("_n"))
    return (join_small(ordered, stats, ["_pid", group])
            .select(group, value, (F.col("_offset") + F.col("_mid") - F.col("_m0")).cast("int").alias(alias)))


def integer_range(spark, lo: int | None, hi: int | None, alias: str = "value") -> DataFrame:
    """Every integer from ``lo`` to ``hi`` inclusive, spread over partitions."""
    if lo is None or hi is None or hi < lo:
        return spark.range(0).select(F.col("id").alias(alias))
    parts = max(1, min(1000, (hi - lo) // 1_000_000 + 1))
    return spark.range(lo, hi + 1, 1, parts).select(F.col("id").alias(alias))


def capped_max(col: Column, cap: int = 8) -> Column:
    """Largest value of ``col`` as an int, at least 0 and at most ``cap``."""
    return F.least(F.greatest(F.max(col), F.lit(0)), F.lit(cap)).cast("int")
