"""Connected components of an undirected graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.session import release, write_scratch


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every neighbour greater than a vertex to the vertex's least neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("_low"))
    return (both.join(least, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("high", "_low").alias("low")).distinct())


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a vertex and all its lesser neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("_low"))
    moved = (links.join(least, "high").where(F.col("low") > F.col("_low"))
             .select(F.col("low").alias("high"), F.col("_low").alias("low")))
    return moved.unionByName(least.withColumnRenamed("_low", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(name, component) for every vertex of ``edges`` (columns src, dst).

    The component is the least name in it. Each round replaces the links by
    shorter ones to lesser names, until every vertex links straight to the
    least one; a long chain halves each time, so few rounds are needed. There
    is no limit on the rounds. Links are written to the shared folder between
    rounds, which keeps the plan short and survives lost executors. Vertices
    that only link to themselves form components of their own; null ends are
    ignored.
    """
    spark = edges.sparkSession
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    alone = write_scratch(edges.select("src", "dst"), "edges")
    edges = spark.read.parquet(alone)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())
    state, path = None, None
    while True:
        written = write_scratch(_small_stars(_large_stars(links)), "components")
        links = spark.read.parquet(written)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if path:
            release(spark, path)
        if now == state:
            break
        state, path = now, written
    roots = edges.select(F.col("src").alias("name")).unionByName(edges.select(F.col("dst").alias("name"))).distinct()
    return (roots.join(links.withColumnRenamed("high", "name"), "name", "left")
            .select("name", F.coalesce("low", "name").alias("component")))
