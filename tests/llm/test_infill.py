import hashlib

import numpy as np
from pyspark.sql import functions as F

from areascope.llm import infill


def expected(name, text):
    """(n, form, prefix length, middle length, output), with the text cut as a Python string."""
    digest = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    first, second = sorted(d % (n + 1) for d in draws[:2])
    if not text or draws[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:first], "<M>" + text[first:second], "<S>" + text[second:]
    form, parts = ("spm", (suffix, prefix, middle)) if draws[3] % 100 < 20 else ("psm", (prefix, suffix, middle))
    return n, form, first, second - first, "".join(parts)


def test_texts_are_cut_at_code_points_and_come_back(spark, docs, corpus):
    odd = ["<S", ">", "<" * 30, "a<M>b", "é" * 3000 + "abc" * 2000 + "漢" * 500, "\U0001F600a" * 50000, "<P", "x\x00y"]
    rows = corpus + [(100 + i, t) for i, t in enumerate(odd * 5)] + [(None, "no id"), (100, odd[0])]
    table = spark.createDataFrame([(i, t, "n", 1) for i, t in rows], "doc_id long, text string, name string, n int")
    found = infill.fill_in_middle(table.repartition(3)).withColumn("text", infill.restored(F.col("form"), F.col("output")))
    want = [(i, *expected("" if i is None else i, t or ""), t or "") for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(table.where("false")).count() == 0


def test_the_index_finds_every_code_point():
    rng = np.random.default_rng(4)
    for text in ["", "a", "é" * 999 + "a" * 999, "".join(rng.choice(list("aé漢\U0001F600"), 5000)), "a" * 5000 + "漢" * 5000]:
        data = np.frombuffer(text.encode(), np.uint8)
        index = infill.RankIndex(data, error=8)
        assert index.offset(np.arange(len(text) + 1)).tolist() == np.cumsum([0] + [len(c.encode()) for c in text]).tolist()
        assert np.abs(index.residuals).max() <= 8
    assert len(infill.RankIndex(np.frombuffer(b"plain" * 9999, np.uint8)).firsts) == 1
