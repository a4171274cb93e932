"""Theta-joins of names: pattern, substring and prefix membership.

The pages decide membership by text: an organisation name read as a regular
expression takes in every report name it matches, a project name takes in
every project name containing it, and a portfolio takes in every project
whose qualified name starts with it. All three run over *distinct* keys and
distinct texts, so the cost follows the number of names, not report lines.

Substring and pattern matches are found with an n-gram index instead of a
nested loop: each key picks the rarest n-gram of a literal that every match
must contain, each text emits its n-grams, and the equi-join on the n-gram
yields candidate pairs that the exact predicate then checks. Keys from which
no literal can be derived (for example a pattern made only of a group or an
alternation) are checked against every text; Spark's planner broadcasts that
set only when its size estimate is below the broadcast threshold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areascope.session import spread

# Lengths of the pieces that texts are indexed under; a key uses the longest that fits its literal.
GRAM_SIZES = (1, 2, 3, 6, 12)

_CLASS_ESCAPES = set("dDsSwWbBAGzZhHvVRXtnrfae")
_UNSAFE_ESCAPES = set("pPxucQEkN0123456789")


def required_literals(pattern: str | None) -> list[str] | None:
    """Literal runs that every match of a Java regular expression must contain.

    Only top-level text outside groups, classes and quantified characters is
    collected. ``None`` means no safe literal could be derived (top-level
    alternation, inline flags, quoting or unusual escapes); an empty list
    means the pattern is valid but has no literal characters.
    """
    if pattern is None:
        return None
    if "(?" in pattern:
        return None
    runs: list[str] = []
    run: list[str] = []
    depth = 0
    i, n = 0, len(pattern)

    def end_run():
        if run:
            runs.append("".join(run))
            run.clear()

    while i < n:
        c = pattern[i]
        if c == "\\":
            if i + 1 >= n:
                return None
            e = pattern[i + 1]
            i += 2
            if e.isalnum():
                if e in _UNSAFE_ESCAPES or e not in _CLASS_ESCAPES:
                    return None
                if depth == 0:
                    end_run()
                continue
            if depth == 0:
                run.append(e)
            continue
        if c == "[":
            j = i + 1
            if j < n and pattern[j] == "^":
                j += 1
            if j < n and pattern[j] == "]":
                return None
            while j < n and pattern[j] != "]":
                if pattern[j] == "[":
                    return None
                j += 2 if pattern[j] == "\\" else 1
            if j >= n:
                return None
            i = j + 1
            if depth == 0:
                end_run()
            continue
        if c == "(":
            depth += 1
            if depth == 1:
                end_run()
            i += 1
            continue
        if c == ")":
            depth -= 1
            if depth < 0:
                return None
            i += 1
            continue
        if c == "|":
            if depth == 0:
                return None
            i += 1
            continue
        if c in "*?+{":
            lower = 1 if c == "+" else 0
            if c == "{":
                j = pattern.find("}", i)
                body = pattern[i + 1:j] if j > 0 else ""
                lo = body.split(",")[0]
                if j < 0 or not lo.isdigit():
                    return None
                lower = int(lo)
                i = j + 1
            else:
                i += 1
            if i < n and pattern[i] in "?+":
                i += 1
            if depth == 0:
                if lower == 0 and run:
                    run.pop()
                end_run()
            continue
        if c in ".^$":
            if depth == 0:
                end_run()
            i += 1
            continue
        if depth == 0:
            run.append(c)
        i += 1
    if depth != 0:
        return None
    end_run()
    return runs


@F.pandas_udf(T.ArrayType(T.StringType()))
def _pattern_literals(patterns: pd.Series) -> pd.Series:
    return patterns.map(required_literals)


def _grams(text: Column) -> Column:
    """All substrings of ``text`` that have one of the indexed lengths (distinct)."""
    length = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(length, F.lit(1)))
    def cut(k):
        return F.transform(starts, lambda s: F.substring(text, s, k))
    per_size = [cut(k) for k in GRAM_SIZES]
    flat = F.flatten(F.array(*per_size))
    return F.array_distinct(F.filter(flat, lambda g: F.length(g) > 0))


def _key_grams(literals: Column) -> Column:
    """Index grams of a key: of each literal, every gram of the longest length that fits it."""
    def grams_of(lit):
        size = F.greatest(*[F.when(F.length(lit) >= k, k).otherwise(1) for k in GRAM_SIZES])
        return F.transform(F.sequence(F.lit(1), F.length(lit) - size + 1), lambda s: lit.substr(s, size))
    nonempty = F.filter(literals, lambda x: F.length(x) > 0)
    return F.array_distinct(F.flatten(F.transform(nonempty, grams_of)))


def candidate_pairs(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, text) for every text that has the rarest of the key's grams.

    ``keyed`` has ``key`` and its grams in ``_grams``. Grams that no key has are
    left out before the texts' grams are counted, and the chosen ones are
    broadcast if they are few, so the texts' grams need not be shuffled.
    """
    from areascope.operators.joins import join_small
    text_grams = spread(texts).select("text", F.explode(_grams(F.col("text"))).alias("gram"))
    key_gram = keyed.select("key", F.explode("_grams").alias("gram"))
    gram_freq = (text_grams.join(key_gram.select("gram"), "gram", "left_semi")
                 .groupBy("gram").agg(F.count("*").alias("freq")))
    rarest = (key_gram.join(gram_freq, "gram", "left")
              .groupBy("key")
              .agg(F.min_by("gram", F.coalesce(F.col("freq"), F.lit(0))).alias("gram")))
    return join_small(text_grams, rarest, "gram").select("key", "text")


def _blocked_pairs(keys: DataFrame, texts: DataFrame, key_literals: Column,
                   predicate) -> DataFrame:
    """Pairs (key, text) with ``predicate(key, text)`` over distinct keys and texts.

    ``keys`` has column ``key``; ``texts`` has column ``text``. ``key_literals``
    (an expression over ``key``) lists literals every matching text contains,
    or is null when none can be derived.
    """
    from areascope.session import materialize
    keys = keys.select("key").where(F.col("key").isNotNull()).distinct()
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    keyed = materialize(spread(keys).withColumn("_grams", _key_grams(key_literals)), "match-keys")
    indexed = keyed.where(F.size("_grams") > 0)
    unindexed = keyed.where(F.col("_grams").isNull() | (F.size("_grams") == 0)).select("key")

    found = candidate_pairs(indexed, texts).where(predicate(F.col("key"), F.col("text")))

    # Keys without a literal are checked against every text. Their number is
    # not known in advance, so the planner picks broadcast or not from its own
    # size estimate.
    rest = unindexed.join(texts, predicate(F.col("key"), F.col("text")))
    found = found.unionByName(rest.select("key", "text"))
    return found


def valid_pattern(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                           F.lit("compile"), pattern).isNotNull()


def invalid_patterns(patterns: DataFrame, col: str = "pattern") -> DataFrame:
    """Distinct non-null values of ``col`` that do not compile as patterns."""
    return (patterns.select(F.col(col).alias("pattern")).where(F.col("pattern").isNotNull())
            .distinct().where(~valid_pattern(F.col("pattern"))))


def regex_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """(pattern, text) where ``text`` contains a match of ``pattern`` (Java regex, unanchored).

    Invalid patterns match nothing; list them with ``invalid_patterns``.
    """
    keys = (patterns.select(F.col("pattern").alias("key")).where(F.col("key").isNotNull())
            .distinct().where(valid_pattern(F.col("key"))))
    out = _blocked_pairs(keys, texts.select(F.col("text")), _pattern_literals(F.col("key")),
                         lambda k, t: F.regexp_like(t, k))
    return out.select(F.col("key").alias("pattern"), "text")


def contains_pairs(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, text) where ``text`` contains ``key`` as a literal, case-sensitive substring."""
    k = keys.select(F.col("key"))
    return _blocked_pairs(k, texts.select("text"), F.array(F.col("key")),
                          lambda a, b: F.instr(b, a) > 0)


def prefix_pairs(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """(key, text) where ``text`` starts with ``key`` (case-sensitive, no separator).

    Each distinct text emits its prefixes up to the longest key's length and
    the prefixes are equi-joined with the keys, so no nested loop is needed.
    """
    keys = keys.select("key").where(F.col("key").isNotNull()).distinct()
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    longest = keys.agg(F.max(F.length("key"))).first()[0]
    if longest is None:
        return keys.select("key", F.lit(None).cast("string").alias("text")).where(F.lit(False))
    upto = F.least(F.length("text"), F.lit(int(longest)))
    prefixes = spread(texts).select(
        "text",
        F.explode(F.transform(F.sequence(F.lit(0), upto),
                              lambda i: F.substring(F.col("text"), 1, i))).alias("key"))
    return keys.join(prefixes.distinct(), "key").select("key", "text")
