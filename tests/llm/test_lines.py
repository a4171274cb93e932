from collections import defaultdict

from pyspark.sql import functions as F

from areascope.llm import lines


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows, least_chars=20, least_docs=3):
    """(lines, lines that stay) of each row, by looking up every line; None is less than any id."""
    order = lambda i: (i is not None, i or 0)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        stays = [x for x in own if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == order(i)]
        out.append((i, len(own), len(own) - len(stays), "\n".join(stays)))
    return out


def found(docs):
    kept = lines.kept_lines(F.col("text"), F.col("keep")).alias("kept")
    return lines.keep_bitmaps(docs, with_text=True).select("doc_id", "n_lines", "n_dropped", kept).collect()


def test_lines_of_several_documents_stay_in_the_last_only(spark):
    common, other = "All rights reserved by Nobody", "ÉÀ — another common line"
    texts = [common, f"\n{common.upper()} \t\n{common}\nown", f"x\n{other}\n{common}\n\n", f"{other}\n{other}\nshort", None, "",
             f"{other.lower()}\n{common}\n{other}", f"\r{other}\x0b\n" + "own line that is long enough\n" * 3, "a\n" * 50 + common]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)] + [(None, common), (None, common), (3, common), (3, common)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, line string, digest int")
    assert sorted(map(tuple, found(docs.repartition(4))), key=str) == sorted(expected(rows), key=str)
    assert lines.keep_bitmaps(docs.where("false")).count() == 0


def test_a_line_of_most_documents_is_spread_over_ranges(spark):
    rows = [(i, "\n".join([f"line {j} of document {i * j}" for j in range(i % 7)] + ["a line that everybody has"] * (i % 3 + 1)))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert sorted(map(tuple, found(docs))) == sorted(expected(rows))


def test_bitmaps_hold_the_lengths_of_runs(spark):
    line = "a line that everybody has"
    rows = [(0, f"{line}\n{line}\nx\n{line}\n"), (1, line), (2, line), (3, "x")]
    got = {r["doc_id"]: r["keep"] for r in lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: [0, 2, 1, 1, 1], 1: [0, 1, 0], 2: [1], 3: [1]}
