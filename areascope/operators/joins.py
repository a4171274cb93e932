"""Join helpers: broadcast only a side whose size has been measured."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.session import stored_bytes, write_scratch

# A side is broadcast only when both bounds hold: at most this many rows and
# at most this many bytes as written (compressed Parquet, so the in-memory
# copy on each executor is a few times larger).
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass
class Measured:
    """A materialised DataFrame with its exact row count and written size."""
    df: DataFrame
    rows: int
    size: int = 0

    def fits(self, rows: int = BROADCAST_ROWS, size: int = BROADCAST_BYTES) -> bool:
        """Whether the side is within both broadcast bounds."""
        return self.rows <= rows and self.size <= size


def measure(df: DataFrame, label: str = "small-side") -> Measured:
    """Write ``df`` to the shared folder, read it back, count its rows and bytes."""
    spark = df.sparkSession
    path = write_scratch(df, label)
    fixed = spark.read.parquet(path)
    return Measured(fixed, fixed.count(), stored_bytes(spark, path))


def join_small(big: DataFrame, small: DataFrame | Measured, on, how: str = "inner",
               limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is materialised and counted first (unless already
    measured); it is broadcast when it has at most ``limit`` rows and at most
    ``BROADCAST_BYTES`` written bytes, so a hot key on the big side never lands
    in one reduce task. Beyond either bound the join is an ordinary shuffle
    join, where adaptive execution splits skewed partitions.
    """
    m = small if isinstance(small, Measured) else measure(small)
    side = F.broadcast(m.df) if m.fits(limit) else m.df
    return big.join(side, on, how)


def join_entities(left: DataFrame, right: DataFrame, key: str,
                  suffixes: tuple[str, str] = ("_left", "_right"), how: str = "full") -> DataFrame:
    """Join two entity sets on ``key``, suffixing the columns both sides carry."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), key, how)
