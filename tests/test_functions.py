from pyspark.sql import functions as F

from areascope.functions import metrics, stages, text


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


def test_stage_number_takes_first_ascii_digits(spark):
    got = one(spark, stages.stage_number(F.col("s")), "s string",
              ("3 - Decision",), ("3.1 - x",), ("Stage 4",), ("Knowledge",), (None,), ("３ - Decision",),
              ("४ - Knowledge",), ("  7 - Sustained  ",), ("12 - odd",))
    assert got == [3, 3, 4, 0, 0, 0, 0, 7, 12]


def test_view_stage_and_ended_rules(spark):
    df = spark.createDataFrame([(3, "Decision Yes - agreed"), (3, "Decision No - cost"), (4, "x"),
                                (7, "x"), (0, "Not Available"), (3, "decision yes - informal")], "n int, i string")
    got = df.select(stages.view_stage_number(F.col("n"), F.col("i")),
                    stages.project_ended(F.col("n"), F.col("i"))).collect()
    assert [tuple(r) for r in got] == [(4, "No"), (3, "Yes"), (5, "No"), (8, "No"), (0, "No"), (3, "No")]


def test_labels_outside_scale_are_null(spark):
    got = one(spark, stages.label_of(F.col("n"), stages.VIEW_STAGE_LABELS), "n int", (0,), (4,), (8,))
    assert got == ["No Information", "Decision: Yes", None]


def test_wrap_drops_each_line_tail(spark):
    x = "x"
    got = one(spark, text.wrap_fixed(F.col("t")), "t string", (x * 120,), (x * 49,), (x * 50,), (None,),
              ("a\r" + x * 49,), (x * 60 + "\n" + x * 50,), ("é" * 50,))
    assert got == [x * 50 + "<br>" + x * 50, "", x * 50, "", "a\r" + x * 48, x * 50 + "<br>" + x * 50, "é" * 50]


def test_na_tokens_and_file_stem(spark):
    df = spark.createDataFrame([("exports/a/Net Zero.csv.csv", "N/A"), ("Digital + Data.csv", " NA"),
                                ("Local.csv", "")], "p string, v string")
    got = df.select(text.file_stem(F.col("p")), text.null_na_tokens(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("Net Zero", None), ("Digital + Data", " NA"), ("Local", None)]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(17, 2000), (33, 2000), (0, 0), (1, 3), (None, 5)], "a long, b long")
    got = [r[0] for r in df.select(metrics.percent_of_total(F.col("a"), F.col("b"))).collect()]
    assert got == [0.8, 1.6, None, 33.3, None]


def test_equal_band_and_labels(spark):
    df = spark.createDataFrame([(1.0,), (5.5,), (10.0,), (None,)], "v double")
    got = df.select(metrics.equal_band(F.col("v"), F.lit(1.0), F.lit(10.0), 10),
                    metrics.deprivation_label(F.col("v"), 10)).collect()
    assert [tuple(r) for r in got] == [(1, "Most Deprived"), (6, "5"), (10, "Least Deprived"), (None, None)]
    same = spark.createDataFrame([(3.0,)], "v double").select(
        metrics.equal_band(F.col("v"), F.lit(3.0), F.lit(3.0), 5)).first()[0]
    assert same == 1
