"""Removing phrases that an earlier document has too, with Aho-Corasick automata."""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import words
from areascope.operators.joins import join_small, measure

PHRASE = 13
# Words of a run; the run in a phrase with the least hash decides where the phrase is compared.
RUN = 4
# Windows sent at a time, and characters of phrases in one automaton.
SENT = 1 << 20
AUTOMATON = 1 << 20
WEIGHTS = words.mix(np.arange(1, PHRASE + 1, dtype=np.uint64)) | np.uint64(1)


def windows(texts: list[bytes], length: int = PHRASE):
    """Hashes of all runs of ``length`` words, with their text, place and route.

    The route is the smallest hash of ``RUN`` words in the window, so neighbouring
    windows often share it, equal windows always do, and no frequent word
    draws most windows to one place.
    """
    data, offsets = words.join(texts)
    starts, ends = words.bounds(data)
    cuts = np.searchsorted(starts, offsets)
    hashed = words.hashes(data, starts, ends)
    count = max(0, len(hashed) - length + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    whole = np.flatnonzero(owner[:count] == owner[length - 1:])
    run = min(RUN, length)
    runs = np.zeros(max(0, len(hashed) - run + 1), np.uint64)
    for k in range(run):
        runs += hashed[k:k + len(runs)] * WEIGHTS[k]
    runs = words.mix(runs)
    total, route = np.zeros(count, np.uint64), runs[:count].copy()
    for k in range(length):
        total += hashed[k:k + count] * WEIGHTS[k]
    for k in range(1, length - run + 1):
        np.minimum(route, runs[k:k + count], out=route)
    return words.mix(total)[whole], owner[whole], (whole - cuts[owner[whole]]).astype(np.uint32), words.mix(route[whole])


def _again(docs: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same window, for each window."""
    order = np.argsort(hashed)
    first = np.flatnonzero(np.concatenate(([True], hashed[order][1:] != hashed[order][:-1])))
    least = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.concatenate((first, [len(order)]))))
    again = np.empty(len(order), bool)
    again[order] = docs[order] > least
    return again


def _stretches(owner, place, route) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first window, windows) of each stretch of neighbouring windows with one route."""
    new = np.concatenate(([True], (route[1:] != route[:-1]) | (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)))
    first = np.flatnonzero(new)
    sizes = np.diff(np.concatenate((first, [len(new)])))
    cut = np.flatnonzero(sizes > 63)  # a stretch answers with one 64-bit mask
    if len(cut):
        extra = np.concatenate([np.arange(first[i] + 63, first[i] + sizes[i], 63) for i in cut])
        first = np.sort(np.concatenate((first, extra)))
        sizes = np.diff(np.concatenate((first, [len(new)])))
    return first, sizes.astype(np.uint8)


def _pack(ids, found, buckets: int):
    """One row per bucket: its stretches of windows (document, first word, windows) and the windows' hashes.

    Windows that a smaller document among these has too are settled already.
    They go in a row without hashes, so of a passage that many documents share
    only the first copy here is compared with those elsewhere.
    """
    hashed, owner, place, route = (np.concatenate(part) for part in zip(*found))
    again = _again(ids[owner], hashed)
    settled = []
    if again.any():
        own, at = owner[again], place[again]
        first, sizes = _stretches(own, at, np.zeros(len(own), np.uint64))
        settled = [ids[own[first]].tobytes(), at[first].tobytes(), sizes.tobytes(), b""]
        hashed, owner, place, route = (x[~again] for x in (hashed, owner, place, route))
    bucket = (route % np.uint64(buckets)).astype(np.int32)
    first, sizes = _stretches(owner, place, route)
    order = np.argsort(bucket[first], kind="stable")
    edges = np.searchsorted(bucket[first][order], np.arange(buckets + 1))
    by_window = np.argsort(bucket, kind="stable")
    window_edges = np.searchsorted(bucket[by_window], np.arange(buckets + 1))
    docs, place = ids[owner[first]][order], place[first][order]
    sizes, hashed = sizes[order], hashed[by_window]
    full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    parts = [[column[e[b]:e[b + 1]].tobytes() for b in full]
             for column, e in ((docs, edges), (place, edges), (sizes, edges), (hashed, window_edges))]
    if settled:
        full.append(int(docs[0]) % buckets)
        parts = [[*part, own] for part, own in zip(parts, settled)]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *[pa.array(p, pa.binary()) for p in parts]],
                                      ["bucket", "docs", "places", "sizes", "hashes"])


def _answer(docs, places, sizes, hashed):
    """Stretches with windows that a smaller document has too: (document, first word, mask of windows)."""
    again = _again(np.repeat(docs, sizes), hashed)
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    bit = np.arange(len(again)) - np.repeat(starts, sizes)
    masks = np.add.reduceat(again.astype(np.int64) << bit, starts)
    hit = masks != 0
    return docs[hit], places[hit].astype(np.int32), masks[hit]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, start, mask): which phrases of the documents (doc_id, text) an earlier document has too.

    Bit i of ``mask`` stands for the phrase that starts at word ``start`` + i. The
    hashes of all phrases travel in packed arrays, each to the task that its
    text determines, which finds the smallest document of each. Copies that lie
    in the same part of the input are settled before they travel.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        for batch in batches:
            ids, texts = np.array(batch.column(0).to_pylist(), np.int64), words.text_bytes(batch.column(1))
            held, count = [], 0
            for a, b in words.batches_of(texts):
                hashed, owner, *rest = windows(texts[a:b])
                held.append((hashed, owner + a, *rest))
                count += len(hashed)
                if count >= SENT:
                    yield _pack(ids, held, buckets)
                    held, count = [], 0
            if count:
                yield _pack(ids, held, buckets)

    def answer(batches):
        def stretches(*columns):
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "mask"])

        rows = {}
        for batch in batches:
            for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                if parts[3]:
                    rows.setdefault(bucket, []).append(parts)
                else:
                    ids, place, sizes = map(np.frombuffer, parts[:3], (np.int64, np.uint32, np.uint8))
                    masks = (np.uint64(1) << sizes.astype(np.uint64)) - np.uint64(1)
                    yield stretches(ids, place.astype(np.int32), masks.view(np.int64))
        for bucket in list(rows):
            columns = [b"".join(part) for part in zip(*rows.pop(bucket))]
            yield stretches(*_answer(*map(np.frombuffer, columns, (np.int64, np.uint32, np.uint8, np.uint64))))

    sent = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).mapInArrow(
        send, "bucket int, docs binary, places binary, sizes binary, hashes binary")
    return (sent.repartitionById(buckets, F.col("bucket"))
            .mapInArrow(answer, "doc_id bigint, start int, mask bigint"))


def _cover(starts: list[int], length: int) -> list[int]:
    """Of the windows at ``starts``, enough to cover all words that they cover."""
    chosen, last = [], None
    for i, start in enumerate(starts):
        end = i + 1 == len(starts) or starts[i + 1] != start + 1
        if end or last is None or start >= last + length or starts[i - 1] != start - 1:
            chosen.append(start)
            last = start
    return chosen


def remove_phrases(ids: list[int], texts: list[bytes], repeated: list[list[int]], length: int = PHRASE):
    """(words, words removed, kept words) of each text.

    ``repeated`` has the first words of each text's confirmed phrases. They are
    compiled into automata, copies once, with the smallest document in which
    each was confirmed; all texts are streamed through them, and every
    occurrence in that document or a later one goes.
    """
    split = [t.split() for t in texts]
    ends = [np.cumsum([len(w) + 1 for w in own]) for own in split]  # where the space after each word stands
    plain = [(b" " + b" ".join(own) + b" ").decode("latin-1") for own in split]
    confirmed: dict[str, int] = {}
    for doc, text, at, starts in zip(ids, plain, ends, repeated):
        for start in _cover(starts, length):
            if start + length <= len(at):
                phrase = text[at[start - 1] if start else 0:at[start + length - 1] + 1]
                confirmed[phrase] = min(doc, confirmed.get(phrase, doc))
    gone = [np.zeros(len(own), bool) for own in split]
    held, size = ahocorasick.Automaton(), 0

    def stream():
        held.make_automaton()
        for doc, text, at, lost in zip(ids, plain, ends, gone):
            for end, first in held.iter(text):
                if doc >= first:
                    word = int(np.searchsorted(at, end))
                    lost[word - length + 1:word + 1] = True

    for phrase, first in confirmed.items():
        held.add_word(phrase, first)
        size += len(phrase)
        if size >= AUTOMATON:
            stream()
            held, size = ahocorasick.Automaton(), 0
    if size:
        stream()
    return [(len(own), int(lost.sum()), [w for w, x in zip(own, lost.tolist()) if not x] if lost.any() else own)
            for own, lost in zip(split, gone)]


def drop_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digests: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, text), one row per row of ``docs``.

    Every word is removed that lies in a phrase of ``PHRASE`` words which also
    starts in a document with a smaller id, judged on the texts as given.
    ``text`` has the words left, joined by spaces; with ``digests``, its SHA-256
    digest takes its place (``kept_sha256``).

    Null and empty texts have no words. Texts without an id stay whole and
    take nothing from others. Rows that repeat an id count as one document and
    must have the same text. An empty table gives no rows; other columns are
    ignored.
    """
    bare = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    stretches = measure(repeated_windows(bare), "repeated-phrases").df
    repeated = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "mask")).alias("stretches"))
    ids = measure(stretches.select("doc_id").distinct(), "documents-with-repeats")
    whole = join_small(bare, ids, "doc_id", "left_anti").withColumn(
        "stretches", F.array().cast("array<struct<start:int,mask:bigint>>"))
    cut = join_small(bare, ids, "doc_id", "left_semi").join(repeated, "doc_id")

    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), words.text_bytes(batch.column(1))
            starts = [own.tolist() for own in words.masked_places(batch.column(2))]
            done = []
            for a, b in words.batches_of(texts, 1 << 20):
                done += remove_phrases(ids[a:b], texts[a:b], starts[a:b])
            if done:
                n_words, n_removed, kept = zip(*done)
                kept = [b" ".join(own) for own in kept]
                kept = [hashlib.sha256(t).hexdigest() if digests else t.decode() for t in kept]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words), pa.array(n_removed), pa.array(kept)],
                    ["doc_id", "n_words", "n_removed", name])

    name = "kept_sha256" if digests else "text"
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, {name} string"
    return whole.mapInArrow(run, schema).unionByName(cut.select(whole.columns).mapInArrow(run, schema))
