import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areascope.llm import language, lexicon, packing, repetition, secrets, warc


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    random = "q7Zk2Lw9Xe4Rt1Vb8Nm3"
    texts = [None, "", "no secret", "password = 'hunter2hunter2' ok", "secret=token:abcdefgh12",
             "é API_KEY:  abcd1234 and AKIA" + "Q" * 12, "AKIASHORT", "f" * 31 + " " + "0f" * 20,
             f"see {random}, not 123e4567-e89b-12d3-a456-426614174000", "token=" + random]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]]
             for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [("assign", 0, 26)], 4: [], 5: [("assign", 2, 20), ("access", 25, 41)],
                     6: [], 7: [("hex", 32, 72)], 8: [("entropy", 4, 24)], 9: [("assign", 0, 26)]}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked == {i: t if not found[i] else masked[i] for i, t in enumerate(texts)}
    assert masked[5] == "é [secret] and [secret]" and masked[3] == "[secret]' ok"
    assert secrets.find_secrets(docs.where("false")).count() == 0


def test_secrets_beside_other_matches_and_in_paths_are_masked(spark):
    # All credentials here are made up for the test.
    key, slashed = "q7Zk2Lw9Xe4Rt1Vb8Nm3", "wJ4lrXUtnF3MI/K7MD2NG/bPxRf1CYq8Zt5v"
    secret = [f"/hooks/{'0f' * 16}/{key}", f"AKIA{'Q7' * 8}/{key}", f"{key}/{'0f' * 16}", f"/example/{key}",
              f"/0123456789/{key}/abcdefghij", f"example-{key}", slashed, f"/example/{slashed}", f"/v1/Examples/{slashed}",
              f"é token={key} {key}"]
    clean = ["/data/2024/data/2025/data/notes", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
             "/example/123e4567-e89b-12d3-a456-426614174000", "/example/abcdefghij0123456789XYZ"]
    docs = spark.createDataFrame(list(enumerate(secret + clean)), "doc_id int, text string")
    masked = [r["text"] for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()]
    for before, after in zip(secret, masked):
        assert "[secret]" in after
        assert not any(part in after for part in [key, *slashed.split("/")]), (before, after)
    assert masked[len(secret):] == clean
    assert masked[3] == "/example/[secret]" and masked[9] == "é [secret] [secret]"


def test_window_entropy_is_that_of_the_most_random_window(spark):
    values = ["aaaabbbbccccddddeeee1234", "abcdefghijklmnopqrst", "a" * 30 + "b1C2d3E4", "short"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(
        secrets.window_entropy(F.col("v"))).collect()]

    def entropy(text):
        return -sum(c / len(text) * math.log2(c / len(text)) for c in Counter(text).values())

    expected = [max((entropy(v[i:i + 20]) for i in range(len(v) - 19)), default=0) for v in values]
    assert np.allclose(got, expected)


def test_packed_pieces_hold_every_token_once(docs, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in corpus}
    rows = packing.pack_documents(docs, digests=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        own = ids[r["doc_id"]]
        assert zlib.crc32(own[r["start"]:r["start"] + r["length"]]) == r["ids_crc32"] and len(own) == r["doc_tokens"]
        by_doc.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert set(by_doc) == set(ids)
    for pieces in [*by_doc.values(), *by_sequence.values()]:
        assert [a for a, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
    assert all(sum(n for _, n in p) == len(ids[i]) for i, p in by_doc.items())


def test_packed_pieces_give_back_the_ids_of_every_document(docs, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in packing.pack_documents(docs).orderBy("doc_id", "start").collect():
        assert len(r["ids"]) == r["length"]
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in corpus}


def test_packing_leaves_one_sequence_open_at_most():
    rng = np.random.default_rng(5)
    for _ in range(50):
        lengths = rng.integers(1, 3000, rng.integers(0, 40)).tolist()
        sizes = [sum(p[2] for p in pieces) for _, pieces in packing.pack(lengths)]
        assert sum(sizes) == sum(lengths) and sum(s not in packing.TIERS for s in sizes) <= 1


def test_lexicon_encoding_equals_the_tokenizer(docs, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for size in (0, 50):
        found = {r["doc_id"]: (r["ids"], r["decoded"]) for r in lexicon.encode_documents(docs, size=size).collect()}
        for i, text in corpus:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert found[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_frequent_words_count_every_row_however_rows_are_batched(spark):
    texts = [f"start rare{'' if i % 3 else ' rare'} often".replace("rare", "once" if i < 4 else "seldom") for i in range(9)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = Counter(w for t in texts for w in t.split(" ")[1:])
    ranked = sorted(expected, key=lambda w: (-expected[w], w))
    for parts in (1, 9):
        assert lexicon.frequent_words(docs.repartition(parts), size=10) == ranked


def test_transducer_holds_its_words_only(tmp_path):
    words = [b"in", b"ing", b"sing", b"singing", b"ring", b"ringing", b""]
    lexicon.compile_transducer({w: [len(w), i] for i, w in enumerate(words)}, str(tmp_path / "t"))
    held = lexicon.Transducer(str(tmp_path / "t"))
    assert [held.outputs(n).tolist() for n in held.find(words)] == [[len(w), i] for i, w in enumerate(words)]
    assert held.find([b"i", b"rin", b"singings", b"x"]).tolist() == [-1] * 4


def test_repetition_matches_counting_windows(docs, corpus):
    found = {r["doc_id"]: r for r in repetition.repetition_rules(docs).collect()}
    for i, text in corpus:
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_languages_of_mixed_text_are_told_apart(spark):
    german, english = "der Hund und die Katze schlafen heute", "the dog and the cat are sleeping today"
    rows = [(i, (german if i % 2 else english) * 3, "de" if i % 2 else "en") for i in range(40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    mixed = f"{english} {english}. {german}"
    docs = spark.createDataFrame([(1, german), (2, mixed), (3, None), (4, "12 !"), (5, "")], "doc_id int, text string")
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["de", "en", "und", "und", "und"]
    assert found[1]["score"] == 1 and 0.5 < found[2]["score"] < 1 and found[3]["score"] == 0
    assert [mixed[s["start"]:s["stop"]] for s in found[2]["spans"]] == [f"{english} {english}", german]
    assert language.identify(docs, language.fit(docs.selectExpr("*", "cast(null as string) lang"))).where(
        "lang_pred != 'und'").count() == 0


def test_best_path_is_the_best_of_all():
    from itertools import product
    rng = np.random.default_rng(2)
    for size in (1, 2, 6):
        scores = rng.normal(size=(size, 3)) * 3
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
        best = language.best_path(scores, np.array([0, 0, size, size]), 2.0)
        assert np.isclose(value(best), max(map(value, product(range(3), repeat=size))))


def test_archives_return_every_page(spark, workdir):
    html = ["<p>é" + "x" * 200, None, "short", "short", "<p>é" + "x" * 200, "", "<p>é" + "x" * 200 + "y"]
    pages = spark.createDataFrame([(9 - i, None if i == 2 else f"http://a/ {i}\r\n", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string")
    archives = warc.write_archives(pages, f"file://{workdir}/archives")
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(html) == archives.agg(F.sum("records")).first()[0]
    for i, text in enumerate(html):
        r = found[9 - i]
        revisit = i == 0
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
        assert r["payload_bytes"] == len((text or "").encode()) and (revisit or bytes(r["payload"]) == (text or "").encode())
    assert warc.write_archives(pages.where("false"), f"file://{workdir}/none").count() == 0


def expected_spans(text):
    """Secrets of a text by plain Python, each window's entropy counted anew."""
    def entropy(part):
        return -sum(c / len(part) * math.log2(c / len(part)) for c in Counter(part).values())

    def secret(value):
        if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)) or any(re.search(p.replace("++", "+"), value) for p in secrets.ALLOWED):
            return False
        least = next(bits for _, pattern, bits in secrets.CLASSES if re.match(pattern, value))
        return any(entropy(value[i:i + 20]) >= least for i in range(len(value) - 19))

    base = []
    for kind, pattern, group, least in (secrets.ASSIGNED, secrets.ACCESS_KEY, secrets.HEX_RUN):
        base += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    blank = list(text)
    for start, stop, _ in base:
        blank[start:stop] = " " * (stop - start)
    blank, found = "".join(blank), set()
    for c in re.finditer(secrets.CANDIDATE, text):
        for pattern in secrets.PARTS:
            found |= {(c.start() + m.start(), c.start() + m.end()) for m in
                      re.finditer(pattern.replace("++", "+"), blank[c.start():c.end()]) if secret(m.group())}
    widest = [(a, b, "entropy") for a, b in found if not any((c, d) != (a, b) and c <= a and b <= d for c, d in found)]
    return sorted((a, b, kind) for a, b, kind in base + widest)


def test_secrets_match_looking_at_every_window(spark):
    # All credentials here are made up for the test.
    rng = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
    key = lambda n: "".join(rng.choices(letters[:rng.choice([62, 64, 66])], k=n))
    parts = [lambda: key(rng.randint(5, 90)), lambda: "/data/notes2024/", lambda: "token=" + key(12), lambda: "é ", lambda: "\n",
             lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(10, 50))), lambda: "a1" * rng.randint(5, 40),
             lambda: "AKIA" + "Q7" * rng.randint(3, 12), lambda: " some words ", lambda: "/"]
    texts = ["".join(rng.choice(parts)() for _ in range(rng.randint(1, 30))) for _ in range(150)] + [" ".join(key(30) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id int, text string, base string, candidates int")
    for r in secrets.find_secrets(docs).collect():
        assert sorted((s["start"], s["stop"], s["kind"]) for s in r["spans"]) == expected_spans(texts[r["doc_id"]]), texts[r["doc_id"]]
    spans = {i: expected_spans(t) for i, t in enumerate(texts)}
    for r in secrets.mask_secrets(docs).collect():
        at, pieces, text = 0, [], texts[r["doc_id"]]
        for start, stop, _ in spans[r["doc_id"]]:
            if start >= at:
                pieces += [text[at:start], "[secret]"]
            at = max(at, stop)
        assert r["text"] == "".join(pieces) + text[at:]


def test_very_long_random_strings_are_masked(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=1_000_000))
    docs = spark.createDataFrame([(1, f"image {long} end"), (2, "/data/notes" * 100_000)], "doc_id int, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked == {1: "image [secret] end", 2: "/data/notes" * 100_000}


def test_very_long_white_space_has_the_ids_of_the_tokenizer(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x" + " " * 20_000 + "<|endoftext|>" + "\t" * 20_000 + " y",
             " " * 1_500_000 + "end", "　" * 15_000 + "!", " \n" * 9_000 + "12 " + " " * 10_000 + "é"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4") for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in lexicon.encode_documents(docs, digests=True).collect():
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids[r["doc_id"]]), hashlib.sha256(ids[r["doc_id"]].tobytes()).hexdigest())
    for r in packing.pack_documents(docs, digests=True).collect():
        own = np.append(ids[r["doc_id"]], 0).astype("<u4")
        assert r["doc_tokens"] == len(own) and r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]])


def test_the_lexicon_takes_whole_steps_of_equal_counts(spark):
    docs = spark.createDataFrame([(" often often often twice twice also also once",)], "text string")
    assert lexicon.frequent_words(docs, size=2) == ["often"]
    assert lexicon.frequent_words(docs, size=3) == ["often", "also", "twice"]
    assert lexicon.frequent_words(docs, size=0) == lexicon.frequent_words(docs.where("false")) == []
