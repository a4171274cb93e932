"""Published tables: each write goes to a new version folder.

A table at ``base`` is a set of folders ``base/v=<n>``; a version counts once
Spark's commit has written its ``_SUCCESS`` marker, and readers take the
highest such version. A failed or interrupted write therefore never hides
the previous version, and a replaced table is replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Versions of the table at ``base`` whose write completed, ascending."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> int | None:
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:012d}"


def publish(df: DataFrame, base: str, version: int | None = None,
            partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version of the table at ``base``; return its number."""
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, base)
        version = 0 if last is None else last + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(base, version))
    return version


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at ``base``, or None."""
    version = latest_version(spark, base)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(base, version))


def modified_time(spark: SparkSession, base: str):
    """Commit time (datetime with its zone, UTC) of the newest version at ``base``, or None."""
    import datetime as dt
    version = latest_version(spark, base)
    if version is None:
        return None
    fs, hpath = _fs(spark, version_path(base, version) + "/_SUCCESS")
    ms = fs.getFileStatus(hpath).getModificationTime()
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def publish_together(tables: dict[str, DataFrame], base: str, version: int | None = None) -> int:
    """Write several tables as one new version at ``base``; return its number.

    The version counts once all of them are written, so readers find either
    all the old tables or all the new ones.
    """
    if version is None:
        last = latest_version(next(iter(tables.values())).sparkSession, base)
        version = 0 if last is None else last + 1
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{version_path(base, version)}/{name}")
    fs, marker = _fs(df.sparkSession, version_path(base, version) + "/_SUCCESS")
    fs.create(marker, True).close()
    return version


def read_member(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The table ``name`` of the newest version that ``publish_together`` completed at ``base``, or None."""
    version = latest_version(spark, base)
    return None if version is None else spark.read.parquet(f"{version_path(base, version)}/{name}")
