import hashlib
import re

import numpy as np
import xxhash

from areascope.llm import exact_dedup, phrases, simhash, suffixes

SPACE = "[\x20\x09-\x0D]+"


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs, corpus):
    groups = {}
    for i, text in corpus:
        groups.setdefault(re.sub(SPACE, "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(own)[1], len(own), min(own)[1] == i, hashlib.sha256(key.encode()).hexdigest())
                for key, own in groups.items() for _, i in own}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_exact_duplicates_go_with_all_columns_kept(docs):
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {
        r["doc_id"] for r in exact_dedup.exact_duplicates(docs).where("kept").collect()}


def test_one_row_of_each_text_stays_where_ids_repeat_or_are_missing(spark):
    text = {k: " ".join(f"{k}{i * i}" for i in range(40)) for k in "abcde"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (None, "a"), (3, "e"), (3, "e")]
    docs = spark.createDataFrame([(i, text[k], k) for i, k in rows], "doc_id int, text string, k string").repartition(3)
    expected = [("a", 1), ("b", 2), ("c", None), ("d", None), ("e", 3)]
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted((r["k"], r["doc_id"]) for r in drop(docs).collect()) == expected
    marked = exact_dedup.exact_duplicates(docs)
    assert marked.count() == len(rows) and marked.where("kept").count() == len(expected)


def fingerprint(text):
    words = split("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_near_duplicates_match_comparing_all_pairs(docs, corpus):
    prints = {i: fingerprint(t) for i, t in corpus}
    component = {}
    for first in sorted(prints):
        reached = [first]
        while reached:
            at = reached.pop()
            if at not in component:
                component[at] = first if first not in component else component[first]
                reached += [i for i in prints if i not in component and (prints[i] ^ prints[at]).bit_count() <= 4]
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {
        i: (prints[i], component[i]) for i in prints}
    assert all(len(r["fingerprint"]) == 16 for r in found)


def test_links_connect_what_lies_near_in_short_and_long_runs():
    rng = np.random.default_rng(3)
    for count in (20, 300):
        centres = rng.integers(0, 1 << 63, 5).astype(np.uint64)
        prints = np.unique(rng.choice(centres, count) ^ (np.uint64(1) << rng.integers(0, 60, count).astype(np.uint64)))
        left, right = simhash.near_links(np.zeros(len(prints), np.uint64), prints)
        assert (np.bitwise_count(left ^ right) <= 4).all()
        group = {int(p): int(p) for p in prints}
        for _ in range(len(prints)):
            for a, b in zip(left.tolist(), right.tolist()):
                group[a] = group[b] = min(group[a], group[b])
        for p in prints.tolist():
            assert all(group[p] == group[q] for q in prints.tolist() if (p ^ q).bit_count() <= 4)


def test_phrases_of_earlier_documents_go(docs, corpus):
    first, expected = {}, {}
    texts = {i: split(t) for i, t in corpus}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k:k + 13]), i)
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r[0]: tuple(r[1:]) for r in phrases.drop_repeated_phrases(docs).collect()} == expected


def test_strings_of_earlier_documents_go(docs, corpus):
    first, expected = {}, {}
    texts = {i: (t or "").encode() for i, t in corpus}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k:k + 50], i)
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(b for b, lost in zip(text, gone) if not lost)
        expected[i] = (len(text), len(text) - len(kept), len(re.findall(b"\1+", gone)), kept)
    found = suffixes.drop_repeated_strings(docs).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == expected


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for n in range(60):
        text = rng.integers(1, rng.integers(2, 6), n)
        assert suffixes.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_empty_tables_give_no_rows(no_docs):
    for operator in (exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, simhash.near_duplicates,
                     simhash.drop_near_duplicates, phrases.drop_repeated_phrases, suffixes.drop_repeated_strings):
        assert operator(no_docs).count() == 0


def test_phrases_shared_by_many_documents_go_from_all_but_the_first(spark):
    shared = " ".join(f"w{i}" for i in range(200))  # longer than one stretch of windows
    rows = [(i, f"own{i} " + (shared if i % 3 else "the " * 40) + f" end{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in phrases.drop_repeated_phrases(docs).collect()}
    assert got == {i: (202, 200 * (i > 1)) if i % 3 else (42, 40 * (i > 0)) for i in range(300)}


def test_strings_shared_by_many_documents_go_from_all_but_the_first(spark):
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(400))  # longer than one stretch of strings
    rows = [(i, f"{i:04d}" + (shared if i % 3 else "ab" * 60) + f"{i:04d}") for i in range(300)]
    rows += rows[:5]  # rows that repeat an id
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {(r["doc_id"], r["n_bytes"], r["n_removed"]) for r in suffixes.drop_repeated_strings(docs).collect()}
    assert {(i, n) for i, n, _ in got} == {(i, len(t)) for i, t in rows}
    for i, n, removed in got:
        assert removed == 0 if i < 2 else n - 8 <= removed < n  # all but the numbers
