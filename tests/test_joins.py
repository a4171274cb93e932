from pyspark.sql import functions as F

from areascope.operators.joins import join_small, measure


def test_measure_counts_rows_and_bytes(spark):
    m = measure(spark.range(10).withColumn("s", F.lit("x")))
    assert m.rows == 10
    assert m.size > 0
    assert m.fits()
    assert not m.fits(rows=9)
    assert not m.fits(size=m.size - 1)


def test_join_small_same_rows_either_way(spark):
    big = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    small = measure(spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v")))
    broadcast = sorted(join_small(big, small, "k").collect())
    shuffled = sorted(join_small(big, small, "k", limit=0).collect())
    assert broadcast == shuffled
    assert len(broadcast) == sum(1 for i in range(100) if i % 7 < 5)


def test_positions_rank_within_each_group(spark):
    from areascope.operators.aggregates import positions
    rows = [(g, v) for g in ("a", "b", "c") for v in range(0, 300, 7 if g == "a" else 3)]
    df = spark.createDataFrame(rows + rows[:10], "g string, v int").repartition(5)
    got = sorted(tuple(r) for r in positions(df, "g", "v").collect())
    want = sorted((g, v, i) for g in ("a", "b", "c")
                  for i, v in enumerate(sorted({v for gg, v in rows if gg == g})))
    assert got == want


def test_components_of_a_long_chain_and_large_counts(spark):
    from pyspark.sql import functions as F

    from areascope.operators.aggregates import capped_max
    from areascope.operators.components import connected_components
    chain = [(f"{i:03d}", f"{i + 1:03d}") for i in range(40)] + [("x", "x"), ("y", None)]
    got = {r["name"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "src string, dst string")).collect()}
    assert got == {**{f"{i:03d}": "000" for i in range(41)}, "x": "x"}
    assert spark.createDataFrame([(3_000_000_000,)], "n bigint").select(capped_max(F.col("n"))).first()[0] == 8
