"""Line de-duplication: lines that several documents hold stay in one of them only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.operators.joins import join_small
from areascope.session import write_scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARS = 20
LEAST_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """What equal lines have in common: the line without white space around it, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _repeated(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """(owner, dropped): for each document that loses lines, the runs (first, count) of lost ones, in order.

    Digests of lines are range-partitioned and sorted by digest, document and
    position, and written. Within a range, one pass over a digest's rows tells
    how many documents hold it and which is the last. Only the first and last
    digest of a range can go on in another one; those, two for each range at
    most, are added up over all ranges. So a very common line is spread over
    as many ranges as its rows fill.
    """
    spark = docs.sparkSession
    lines = docs.select("owner", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = lines.where(F.octet_length("line") >= least_chars).select("owner", "place", line_key(F.col("line")).alias("key"))
    digests = keys.where(F.char_length("key") >= least_chars).select(F.xxhash64("key").alias("digest"), F.xxhash64(F.lit(1), "key").alias("check"),
                          F.col("owner.doc_id").alias("doc_id"), "owner", "place")
    digests = spark.read.parquet(write_scratch(digests, "line-digests"))
    ranges = (digests.repartitionByRange("digest", "check", "doc_id")
              .sortWithinPartitions("digest", "check", "doc_id", "owner", "place")
              .withColumn("range", F.spark_partition_id()))
    ranges = spark.read.parquet(write_scratch(ranges, "line-ranges"))

    digest = ["digest", "check"]
    edges = ranges.groupBy("range").agg(F.min(F.struct(*digest)).alias("first"), F.max(F.struct(*digest)).alias("last"))
    edges = edges.select(F.explode(F.array("first", "last")).alias("edge")).select("edge.*").distinct()
    across = (join_small(ranges, edges, digest).groupBy(*digest)
              .agg(F.count_distinct(F.struct("doc_id")).alias("all_docs"), F.max("doc_id").alias("all_last")))

    within = Window.partitionBy("range", *digest)
    counted = (ranges.withColumn("nth", F.dense_rank().over(within.orderBy("doc_id")))
               .withColumn("docs", F.max("nth").over(within)).withColumn("last", F.max("doc_id").over(within)))
    counted = join_small(counted, across, digest, "left")
    spread = F.col("all_docs").isNotNull()
    last = F.when(spread, F.col("all_last")).otherwise(F.col("last"))
    lost = counted.where((F.coalesce("all_docs", "docs") >= least_docs) & ~F.col("doc_id").eqNullSafe(last))

    in_order = Window.partitionBy("owner").orderBy("place")
    runs = (lost.select("owner", "place").distinct()
            .withColumn("run", F.col("place") - F.row_number().over(in_order))
            .groupBy("owner", "run").agg(F.min("place").alias("first"), F.count("*").cast("int").alias("count")))
    return runs.groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("first", "count"))).alias("dropped"))


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS,
                 least_docs: int = LEAST_DOCUMENTS, with_text: bool = False) -> DataFrame:
    """(doc_id, n_lines, n_dropped, keep), one row per row of ``docs``: which of its lines stay.

    Lines end at U+000A. A line whose key (see ``line_key``) has at least
    ``least_chars`` code points and stands in at least ``least_docs`` documents
    stays only in the document with the greatest id, there every time.

    ``keep`` is a bitmap over the document's lines, compressed to the lengths of
    its runs: so many lines stay, so many go, so many stay and so on. It starts
    and ends with a run of lines that stay, which may be 0. ``kept_lines``
    applies it to a text; ``with_text`` returns the text (never null) beside it.

    A null or empty text is one empty line. Rows with the same id, or without
    one, count as one document; no id is less than any other. Repeated rows
    give repeated results. An empty table gives no rows; other columns are ignored.
    """
    bare = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bare = bare.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("owner"))
    marked = join_small(bare, _repeated(bare, least_chars, least_docs), "owner", "left")
    runs = F.coalesce("dropped", F.array().cast("array<struct<first:int,count:int>>"))
    marked = marked.select("doc_id", "text", runs.alias("dropped"),
                           (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("lines"))
    ends = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda run: run["first"] + run["count"]))
    starts = F.concat(F.transform("dropped", lambda run: run["first"]), F.array("lines"))
    counts = F.concat(F.transform("dropped", lambda run: run["count"]), F.array(F.lit(0)))
    pairs = F.arrays_zip(ends.alias("end"), starts.alias("start"), counts.alias("count"))
    keep = F.flatten(F.transform(pairs, lambda p: F.array(p["start"] - p["end"], p["count"])))
    return marked.select(
        "doc_id", F.col("lines").cast("long").alias("n_lines"),
        F.aggregate("dropped", F.lit(0).cast("long"), lambda n, run: n + run["count"]).alias("n_dropped"),
        F.slice(keep, 1, F.size("dropped") * 2 + 1).alias("keep"), *(["text"] if with_text else []))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` leaves, joined by line breaks."""
    bits = F.flatten(F.transform(keep, lambda count, i: F.array_repeat(i % 2 == 0, count)))
    lines = F.arrays_zip(F.split(text, "\n", -1).alias("line"), bits.alias("kept"))
    return F.array_join(F.transform(F.filter(lines, lambda x: x["kept"]), lambda x: x["line"]), "\n")
