import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areascope.operators import matching as M


def test_required_literals():
    assert M.required_literals("Trust A") == ["Trust A"]
    assert M.required_literals("Trust (North) A+E [Hub] St.") == ["Trust ", " A", "E ", " St"]
    assert M.required_literals("ab*c") == ["a", "c"]
    assert M.required_literals("ab{0,2}c") == ["a", "c"]
    assert M.required_literals("ab{2}c") == ["ab", "c"]
    assert M.required_literals("a|b") is None
    assert M.required_literals("(?i)abc") is None
    assert M.required_literals(r"a\.b") == ["a.b"]
    assert M.required_literals(r"\d+x") == ["x"]
    assert M.required_literals("(North)") == []


def _frames(spark, keys, texts):
    return (spark.createDataFrame([(k,) for k in keys], "key string"),
            spark.createDataFrame([(t,) for t in texts], "text string"))


ALPHABET = "ab .()+[]A1"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, min_size=0, max_size=6), min_size=1, max_size=12),
       st.lists(st.text(ALPHABET, min_size=0, max_size=10), min_size=1, max_size=15))
def test_regex_pairs_equal_brute_force(spark, keys, texts):
    k, t = _frames(spark, keys, texts)
    got = {tuple(r) for r in M.regex_pairs(k.withColumnRenamed("key", "pattern"), t).collect()}
    valid = k.where(M.valid_pattern(F.col("key")))
    brute = valid.join(t, F.regexp_like(F.col("text"), F.col("key")))
    want = {tuple(r) for r in brute.select("key", "text").distinct().collect()}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text("abc -", min_size=0, max_size=5), min_size=1, max_size=10),
       st.lists(st.text("abc -", min_size=0, max_size=9), min_size=1, max_size=15))
def test_contains_and_prefix_pairs_equal_brute_force(spark, keys, texts):
    k, t = _frames(spark, keys, texts)
    got = {tuple(r) for r in M.contains_pairs(k, t).collect()}
    assert got == {(a, b) for a in set(keys) for b in set(texts) if a in b}
    got = {tuple(r) for r in M.prefix_pairs(k, t).collect()}
    assert got == {(a, b) for a in set(keys) for b in set(texts) if b.startswith(a)}


def test_invalid_patterns_reported_and_skipped(spark):
    k, t = _frames(spark, ["Trust (North", "Trust"], ["Trust (North) Hospital"])
    pats = k.withColumnRenamed("key", "pattern")
    assert [r[0] for r in M.invalid_patterns(pats).collect()] == ["Trust (North"]
    assert {tuple(r) for r in M.regex_pairs(pats, t).collect()} == {("Trust", "Trust (North) Hospital")}


def test_common_gram_keys_still_match_everything(spark):
    rnd = random.Random(7)
    texts = [f"Trust {rnd.randint(0, 999)} Health" for _ in range(200)]
    k, t = _frames(spark, ["Trust", "Health", " 1"], texts)
    got = {tuple(r) for r in M.contains_pairs(k, t).collect()}
    assert got == {(a, b) for a in ["Trust", "Health", " 1"] for b in set(texts) if a in b}
    assert {tuple(r) for r in M.regex_pairs(k.withColumnRenamed("key", "pattern"), t).collect()} == \
        {(a, b) for a in ["Trust", "Health", " 1"] for b in set(texts) if re.search(a, b)}


def test_components_take_in_listed_names_without_lines(spark):
    from areascope.plans.organisations import name_capture_components
    # Made-up organisation names: 'Trust AB' is listed but has no report lines.
    summary = spark.createDataFrame([("Trust A",), ("Trust AB",), ("Other",)], "name string")
    cleaned = spark.createDataFrame([("Trust A",), ("Other",)], "name string")
    rows = sorted(tuple(r) for r in name_capture_components(summary, cleaned).collect())
    assert rows == [("Trust A", "Trust A", 2), ("Trust AB", "Trust A", 2)]


def test_candidates_grow_with_the_numbered_names(spark):
    def candidates(n):
        names = spark.range(n).selectExpr("concat('Hospital Trust ', lpad(id, 6, '0'), ' North') AS key")
        keyed = names.withColumn("_grams", M._key_grams(F.array("key")))
        return M.candidate_pairs(keyed, names.withColumnRenamed("key", "text")).count()
    assert candidates(300) == 300 and candidates(3000) == 3000


def test_a_small_table_of_names_is_indexed_by_many_tasks(spark, workdir):
    spark.createDataFrame([("North Trust",), ("North",)], "text string").write.parquet(f"{workdir}/names")
    texts = spark.read.parquet(f"{workdir}/names")
    keys = texts.withColumnRenamed("text", "key")
    for pairs in (M.contains_pairs(keys, texts), M.prefix_pairs(keys, texts)):
        assert "RoundRobinPartitioning" in pairs._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, pairs.collect())) == [("North", "North"), ("North", "North Trust"), ("North Trust", "North Trust")]
