"""Census metrics, colour bands and legend labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_total(*cols: Column) -> Column:
    """Sum of the columns; null if any is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def percent_of_total(part: Column, total: Column, decimals: int = 1) -> Column:
    """100 * part / total rounded half-to-even; null for a null or zero total."""
    scale = float(10 ** decimals)
    ratio = F.lit(100.0) * (part.cast("double") / F.nullif(total, F.lit(0)).cast("double"))
    return F.rint(ratio * scale) / scale


def equal_band(value: Column, lo: Column, hi: Column, n: int | Column) -> Column:
    """Band 1..n of ``value`` in n equal bands over [lo, hi]; 1 when lo = hi."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    raw = F.floor((value - lo) * n_col / (hi - lo)).cast("int") + 1
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(hi == lo, F.lit(1))
            .otherwise(F.least(F.greatest(raw, F.lit(1)), n_col.cast("int"))))


def deprivation_label(value: Column, n: int | Column) -> Column:
    """'Most Deprived' for 1, 'Least Deprived' for n, else the integer as text."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value == 1, F.lit("Most Deprived"))
            .when(value == n_col, F.lit("Least Deprived"))
            .otherwise(value.cast("bigint").cast("string")))
