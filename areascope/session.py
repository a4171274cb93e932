"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "areascope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write durable intermediate tables and stream progress below it.
    The setting must point at storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/areascope/{label}-{uuid.uuid4().hex}"


def load_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Scratch folders written by this process and not yet removed.
_written: set[str] = set()


def write_scratch(df, label: str = "stage") -> str:
    """Write ``df`` to a new folder below the shared folder; return the folder."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    _written.add(path)
    return path


def release(spark: SparkSession, *paths: str) -> None:
    """Remove scratch folders that ``write_scratch`` made in this process.

    Without paths, all of them: call it once every result built on them has
    been written. Any other path is left alone.
    """
    for path in [p for p in (paths or tuple(_written)) if p in _written]:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        _written.discard(path)


def materialize(df, label: str = "stage"):
    """Write ``df`` once to a new folder below the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and lets later steps read the result several times.
    """
    return df.sparkSession.read.parquet(write_scratch(df, label))


def spread(df):
    """Deal the rows of ``df`` evenly over as many tasks as a shuffle has.

    For steps that make many rows of each: adaptive execution goes by the size
    of what they read and would give a small table to a single task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
