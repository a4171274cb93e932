"""Join of texts that differ by a few characters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.session import spread


def _shortened(texts: DataFrame, column: str, times: int) -> DataFrame:
    """(column, key): a hash of each text and of what is left of it without up to ``times`` characters."""
    def without_one(text):
        places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.overlay(text, F.lit(""), i, F.lit(1)))

    forms = texts.select(column, F.array(column).alias("forms"))
    for _ in range(times):
        forms = forms.withColumn("forms", F.array_distinct(F.concat("forms", F.flatten(F.transform("forms", without_one)))))
    # There is always a form, the text itself. A plain explode would first make all forms once more to see whether there are any.
    return forms.select(column, F.explode_outer("forms").alias("form")).select(column, F.xxhash64("form").alias("key"))


def near_pairs(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """(left, right, distance) of all texts at most ``most`` single-character edits apart.

    ``left`` and ``right`` have one column each, of the same name as the side;
    give distinct texts. Texts so near become equal when up to ``most``
    characters are left out of each, so they meet in an index of shortened
    texts. What they share with many others, such as an ending, doesn't bring
    them together, so pairs to check grow with the texts and not with their square.
    The index has hundreds of entries a text, so its entries carry a hash of the
    text and are always shuffled: as they come from a small table, Spark would
    take them for few and broadcast them.
    """
    def entries(texts, side):
        return _shortened(spread(texts), side, most).select("key", F.xxhash64(side).alias(f"{side}_hash"))

    met = entries(left, "left").hint("merge").join(entries(right, "right"), "key").select("left_hash", "right_hash").distinct()
    texts = [side.withColumn(f"{name}_hash", F.xxhash64(name)) for side, name in ((left, "left"), (right, "right"))]
    return (met.join(texts[0], "left_hash").join(texts[1], "right_hash")
            .select("left", "right", F.levenshtein("left", "right", most).alias("distance")).where(F.col("distance") >= 0))
