"""Exact de-duplication by merging sorted runs of text digests along a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import rows
from areascope.session import write_scratch

# Runs merged into one at each level of the tree.
FAN_IN = 8
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def _merge(runs: DataFrame) -> DataFrame:
    """One row per node and text: the best copy and how many copies there are."""
    return (runs.groupBy("node", "digest", "check", "size")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when they are identical without white space (space and
    U+0009 to U+000D). Of equal texts, the one with the most code points stays,
    then the one with the smallest id, then the first row: exactly one.

    Every partition writes its digests as a sorted run. The runs are merged
    ``FAN_IN`` at a time, round after round, each merge keeping the best copy
    of a text and adding up its copies; the results then go back down the same
    tree. So a text that a third of all rows share is never gathered by its
    digest: a task sees at most ``FAN_IN`` rows of it per node. Equality of
    the SHA-256 digest is verified by a second, unrelated hash and the length.

    Null texts count as empty, and all empty texts are equal. Null ids sort
    last. Rows are told apart by a number written with their digests, so of rows
    that repeat an id and a text only one is ``kept``. An empty table gives no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    bare = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bare = bare.select("doc_id", F.char_length("text").alias("chars"),
                       F.regexp_replace("text", WHITE_SPACE, "").alias("text"))
    digests = (bare.select("doc_id", "chars", F.unhex(F.sha2("text", 256)).alias("digest"),
                           F.xxhash64("text").alias("check"), F.octet_length("text").alias("size"))
               .withColumn("node", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
               .sortWithinPartitions("digest"))
    digests = spark.read.parquet(write_scratch(digests, "digest-runs"))
    key = ["digest", "check", "size"]
    best = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    level = _merge(digests.select("node", *key, best.alias("best"), F.lit(1).cast("long").alias("copies")))
    levels = [spark.read.parquet(write_scratch(level, "digest-level"))]
    nodes = (digests.agg(F.max("node")).first()[0] or 0) + 1
    while nodes > 1:
        parents = levels[-1].withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int"))
        levels.append(spark.read.parquet(write_scratch(_merge(parents), "digest-level")))
        nodes = -(-nodes // FAN_IN)
    merged = levels.pop()
    while levels:
        above = merged.select(F.col("node").alias("parent"), *key, "best", "copies")
        below = levels.pop().select("node", F.floor(F.col("node") / FAN_IN).cast("int").alias("parent"), *key)
        merged = below.join(above, ["parent", *key]).drop("parent")
    return (digests.join(merged, ["node", *key])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, the one that ``exact_duplicates`` keeps, with all its columns."""
    own = rows.numbered(docs, id_col)
    return rows.only(own, exact_duplicates(own, "_key", text_col).where("kept"))
