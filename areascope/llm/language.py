"""Language identification of mixed-language text: per-word scores and a Viterbi path over them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Letter ranges of scripts, by first and last code point.
SCRIPTS = [
    ("latin", 0x41, 0x24F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x370, 0x3FF), ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F),
    ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF), ("tamil", 0xB80, 0xBFF), ("thai", 0xE00, 0xE7F),
    ("georgian", 0x10A0, 0x10FF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]
OTHER_SCRIPT = 1
BUCKET_BITS = 16
# Code points scored at once; the path is then found for many texts side by side.
GROUP = 1 << 22
BLOCK = 1 << 16


def script_table() -> np.ndarray:
    """Script number of every code point: 0 for what is no letter, 1 for letters outside ``SCRIPTS``."""
    table = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.uint8, 0x110000)
    names = list(dict.fromkeys(name for name, _, _ in SCRIPTS))
    for name, first, last in SCRIPTS:
        table[first:last + 1] *= 2 + names.index(name)
    return table


@dataclass
class Model:
    """What ``fit`` learns; its size depends on the number of languages only."""
    languages: list[str]
    scores: np.ndarray       # log-probability of each hashed letter triple in each language
    uses: np.ndarray         # whether a language is written in a script
    scripts: np.ndarray      # script_table()
    switch: float            # penalty for a change of language between two words


def folded(text: str) -> str:
    """The text in lower case, each character staying one character."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[:1] for c in text)


def _letters(texts: list[str], scripts: np.ndarray):
    """Code points of the texts (each ends in a line break) with non-letters as 0, and their scripts."""
    codes = np.frombuffer(("\n".join(map(folded, texts)) + "\n").encode("utf-32-le", "replace"), np.uint32)
    script = scripts[codes]
    return np.where(script > 0, codes, 0).astype(np.uint32), script


def _triples(codes: np.ndarray) -> np.ndarray:
    """A bucket for each letter with the letters beside it."""
    before, after = np.zeros_like(codes), np.zeros_like(codes)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    mixed = before * np.uint32(0x9E3779B1) ^ codes * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)


def _blocks(texts: list[str], size: int):
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield texts[first:]


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample: int = 2000, switch: float = 12.0) -> Model:
    """Learn letter triples and scripts of every value of ``lang_col``.

    Reads about ``sample`` rows for each language, chosen by a hash of the id,
    so the work on the driver is bounded by the number of languages. Rows
    without a text or language are passed over. Without any row the model
    knows no language.
    """
    scripts = script_table()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in docs.where(F.col(lang_col).isNotNull())
             .groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((256, 0), bool), scripts, switch)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))])
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000

    def count(batches):
        triples, scripted = {}, {}
        for batch in batches:
            texts = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for block in _blocks(own, BLOCK):
                    codes, script = _letters(block, scripts)
                    found = np.bincount(_triples(codes)[codes > 0], minlength=1 << BUCKET_BITS)
                    triples[lang] = triples.get(lang, 0) + found
                    scripted[lang] = scripted.get(lang, 0) + np.bincount(script, minlength=256)
        if triples:
            yield pa.RecordBatch.from_pydict({
                "lang": list(triples), "triples": [x.astype("<i8").tobytes() for x in triples.values()],
                "scripts": [x.astype("<i8").tobytes() for x in scripted.values()]})

    counted = (rows.where(chosen).select("lang", "text").repartition(4)
               .mapInArrow(count, "lang string, triples binary, scripts binary").collect())
    triples = np.zeros((1 << BUCKET_BITS, len(languages)))
    letters = np.zeros((256, len(languages)))
    for row in counted:
        triples[:, languages.index(row["lang"])] += np.frombuffer(row["triples"], "<i8")
        letters[:, languages.index(row["lang"])] += np.frombuffer(row["scripts"], "<i8")
    letters[0] = 0
    scores = np.log((triples + 0.1) / (triples.sum(axis=0) + 0.1 * len(triples))).astype(np.float32)
    uses = letters >= 0.01 * np.maximum(1, letters.sum(axis=0))
    uses[~uses.any(axis=1)] = True  # a script that no language uses rules none out
    return Model(languages, scores, uses, scripts, switch)


def word_scores(texts: list[str], model: Model):
    """Words of the texts: start, stop (code points in the joined texts), text index, score per language."""
    parts, at, index = [], 0, 0
    for block in _blocks(texts, BLOCK):
        codes, script = _letters(block, model.scripts)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes > 0, [False])).view(np.int8)))
        starts, stops = edges[0::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in block])
        owner = np.searchsorted(ends, starts, side="right")
        if len(starts):
            inside = codes > 0
            letter = np.concatenate(([0], np.cumsum(inside)))[starts]
            scores = np.add.reduceat(model.scores[_triples(codes)[inside]], letter, axis=0)
            scores = np.where(model.uses[script[starts]], scores, scores.min() - 1000)
            parts.append((starts + at, stops + at, owner + index, scores))
        at, index = at + int(ends[-1]), index + len(block)
    if not parts:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, np.zeros((0, len(model.languages)), np.float32)
    return tuple(np.concatenate(p) for p in zip(*parts))


def best_path(scores: np.ndarray, cuts: np.ndarray, switch: float) -> np.ndarray:
    """The language of every word: of all labellings, the one with the best sum of scores less the switches.

    Texts (words ``cuts[i]`` to ``cuts[i + 1]``) are handled side by side, the
    longest first, one word of each at a step.
    """
    sizes = np.diff(cuts)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    first, sizes = cuts[order], sizes[order]
    labels = np.zeros(len(scores), np.int64)
    if not len(order):
        return labels
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()  # texts longer than each step
    state, steps, final = scores[first].copy(), [], np.zeros(len(order), np.int64)
    for t in range(1, int(sizes[0]) + 1):
        n = active[t] if t < len(active) else 0
        if n < len(state):
            final[n:len(state)] = state[n:].argmax(axis=1)
            state = state[:n]
        if not n:
            break
        best = state.argmax(axis=1)
        moved = state[np.arange(n), best] - switch
        change = moved[:, None] > state
        steps.append((best, change))
        state = np.where(change, moved[:, None], state) + scores[first[:n] + t]
    for t in range(int(sizes[0]) - 1, -1, -1):
        n = active[t]
        labels[first[:n] + t] = final[:n]
        if t:
            best, change = steps[t - 1]
            final[:n] = np.where(change[np.arange(n), final[:n]], best, final[:n])
    return labels


def label(texts: list[str | None], model: Model) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
    """(language, score, spans) of each text; see ``identify``."""
    held = [t or "" for t in texts]
    if not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    starts, stops, owner, scores = word_scores(held, model)
    if not len(starts):
        return [(UNKNOWN, 0.0, [])] * len(texts)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    path = best_path(scores, cuts, model.switch)
    kinds = len(model.languages)
    weight = np.bincount(owner * kinds + path, weights=stops - starts, minlength=kinds * len(texts)).reshape(-1, kinds)
    total = weight.sum(axis=1)
    new = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]) | (owner[1:] != owner[:-1]))))
    last = np.concatenate((new[1:], [len(path)])) - 1
    base = np.cumsum([0] + [len(t) + 1 for t in held])[owner[new]]
    spans = [[] for _ in texts]
    for text, start, stop, lang in zip(owner[new].tolist(), (starts[new] - base).tolist(),
                                       (stops[last] - base).tolist(), path[new].tolist()):
        spans[text].append((start, stop, model.languages[lang]))
    best, share = weight.argmax(axis=1).tolist(), (weight.max(axis=1) / np.maximum(total, 1)).tolist()
    return [(model.languages[b], s, own) if own else (UNKNOWN, 0.0, []) for b, s, own in zip(best, share, spans)]


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, spans), one row per row of ``docs``.

    The script of a word narrows its candidate languages, letter triples score
    them, and the best path over all words of the whole text labels them, a
    change of language costing ``model.switch``. ``spans`` are the stretches
    of one language, in code points. ``lang_pred`` is the language of most
    letters and ``score`` its share of them.

    Texts that are null or have no letter are ``und`` with score 0 and no
    spans, as is everything under a model that knows no language. Rows are
    independent of each other; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))

    def run(batches):
        for batch in batches:
            found = [x for group in _blocks([t or "" for t in batch.column(1).to_pylist()], GROUP)
                     for x in label(group, model)]
            if found:
                lang, score, spans = zip(*found)
                spans = [[{"start": a, "stop": b, "lang": k} for a, b, k in own] for own in spans]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang), pa.array(score), pa.array(spans, kind)],
                                                 ["doc_id", "lang_pred", "score", "spans"])

    bare = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                "score double, spans array<struct<start:int,stop:int,lang:string>>")
