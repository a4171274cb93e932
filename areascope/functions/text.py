"""Text cleaning: missing-value tokens, file stems, names and wrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values a CSV reader treats as missing (pandas' default NA tokens).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null"]

OLD_REGION_PREFIX = "STP: "
NEW_REGION_PREFIX = "ICS: "
BREAK = "<br>"


def null_na_tokens(col: Column, tokens: list[str] = NA_TOKENS) -> Column:
    """Null a value equal (whole, case-sensitive) to a missing-value token."""
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def file_stem(path: Column) -> Column:
    """Base name of a path with every '.csv' removed: 'a/Net Zero.csv.csv' -> 'Net Zero'."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(".csv"), F.lit(""))


def qualify_name(portfolio: Column, project: Column) -> Column:
    """'<portfolio> - <project>'; null when either part is null."""
    return F.concat(portfolio, F.lit(" - "), project)


def rename_region(col: Column) -> Column:
    """Every 'STP: ' becomes 'ICS: ' (case-sensitive, anywhere in the value)."""
    return F.replace(col, F.lit(OLD_REGION_PREFIX), F.lit(NEW_REGION_PREFIX))


def newline_to_break(col: Column) -> Column:
    """Line breaks become HTML '<br>'."""
    return F.replace(col, F.lit("\n"), F.lit(BREAK))


def wrap_fixed(text: Column, width: int = 50, keep_tail: bool = False) -> Column:
    """Cut each line into runs of exactly ``width`` characters joined by '<br>'.

    A shorter remainder of a line is dropped unless ``keep_tail`` is set, so by
    default text under ``width`` characters gives ''. Null counts as ''.
    """
    quantifier = f"{{1,{width}}}" if keep_tail else f"{{{width}}}"
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^\n]" + quantifier), 0)
    return F.array_join(runs, BREAK)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, also such as no-break spaces."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")
