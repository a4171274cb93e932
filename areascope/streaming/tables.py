"""Tables that micro-batches keep current.

Every batch adds its rows as one more version of a list of changes, so a small
batch writes little however large the table is. Readers take the best row of
each key, by the order that the table is read with. So it doesn't matter
in which order rows arrive, nor whether they arrive again: a batch that is
replayed after a stop, or by a stream with a new checkpoint, neither loses
nor repeats a row, and never replaces a better one. After ``FOLD_AFTER``
changes the table is written anew as the first change of its next generation,
which counts once it is complete; later reads start there.
Progress of the source and of the stateful operators is kept by Structured
Streaming in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.sources import store

FOLD_AFTER = 64


def _changes(spark: SparkSession, base: str) -> tuple[int, str]:
    """The newest complete generation of the table at ``base``, and the folder of its changes."""
    generation = store.latest_version(spark, base) or 0
    return generation, f"{store.version_path(base, generation)}/changes"


def read_merged(spark: SparkSession, base: str, schema, key: list[str], order: list[str], greatest: bool = False) -> DataFrame:
    """The best row of each ``key``: the least by ``order``, or the ``greatest``; none if there is no table."""
    _, changes = _changes(spark, base)
    paths = [store.version_path(changes, v) for v in store.committed_versions(spark, changes)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    if len(paths) == 1:
        return rows   # no change has a key twice
    best = (F.max_by if greatest else F.min_by)(F.struct(*rows.columns), F.struct(*order))
    return rows.groupBy(*key).agg(best.alias("_best")).select("_best.*")


def merge_into(base: str, key: list[str], order: list[str], greatest: bool = False):
    """A foreachBatch function that adds a batch, which has each ``key`` once, to the table at ``base``.

    The batch is always written, also when it is a replay, since the stream's
    state is committed by reading it; it is computed once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        generation, changes = _changes(spark, base)
        if store.publish(batch, changes) + 1 >= FOLD_AFTER:
            whole = read_merged(spark, base, batch.schema, key, order, greatest)
            store.publish_together({store.version_path("changes", 0): whole}, base, generation + 1)
    return run


def run_to_end(stream_writer, checkpoint: str):
    """Start the query, process everything available, and stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def content_key(cols: list[str]):
    """A 32-byte digest of the columns (nulls distinct from any text)."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256))
