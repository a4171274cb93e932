import random
import re
from collections import Counter, defaultdict

from areascope.llm import collocations


def expected(rows, least, top):
    """All phrases counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        within = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= frequent[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in within:
                score, cut = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["New", "york", "CITY", "é", "the", "of", "a\x00b", "漢字", "x.y"] + [f"w{i}" for i in range(40)]
    rows = [(rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", "  ", "\t", ", ", "\n"])
                                                     for w in rng.choices(vocabulary, k=rng.randint(0, 60)))) for _ in range(300)]
    # One text holds most of the occurrences of its phrases, so a sample without it proposes none of them.
    return rows + [("en", "only here do these seven words stand " * 50), ("en", "a a a a a a " * 20), ("de", None), ("fr", "")] + rows[:30]


def test_phrases_match_counting_them_one_by_one(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for least, top in ((3, 40), (25, 2000)):
        found = collocations.collocations(docs, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == expected(rows, least, top)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_any_proposal_gives_the_same_counts():
    lang, texts = "en", [(t or "").encode() for _, t in made_up_rows()]

    def spelt(known, frequent):
        return {p: n for _, found, counts in collocations.count_phrases(lang, texts, known, frequent)
                for p, n in zip(found.to_pylist(), counts.tolist())}

    def holding(hashes):
        made = collocations.Filter()
        for h in hashes:
            at = h % collocations.SLOTS
            made.slots[at // 64] |= collocations._U(1 << at % 64)
        return made

    def phrase_hash(phrase):
        (*_, (_, hashes, _)) = collocations.count_phrases(lang, [phrase])
        return int(hashes[0])

    anything = collocations.Filter(~collocations.Filter().slots)
    every = {p: n for p, n in spelt(anything, anything).items() if n >= 20}
    for left_out in ((b"only", b"a a"), (b"e",), (b" ",), ()):
        known = holding(phrase_hash(p) for p in every if p and not any(part in p for part in left_out))
        first = collocations.count_phrases(lang, texts, known)
        frequent = holding(int(h) for _, hashes, counts in first for h in hashes[counts >= 20])
        assert {p: n for p, n in spelt(known, frequent).items() if n >= 20} == every
