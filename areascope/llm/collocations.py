"""Phrases whose words occur together more often than apart, found by sampling and closing the border."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascope.llm.words import BASE, batches_of, mix, text_bytes
from areascope.operators.joins import Measured, join_small, measure
from areascope.session import materialize

UNKNOWN = "und"
LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
SHARES = 64
# One in so many rows is in the sample; phrases count as frequent there from this share of the expected count.
SAMPLE = 16
SAMPLE_SHARE = 0.5
# Slots of the filter that every task gets: 4 MB, however many phrases there are.
SLOTS = 1 << 25
# Bytes of text counted at a time.
GROUP = 1 << 19
# Upper case becomes lower case, tabs spaces, and whatever ends a piece a line break.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_U = np.uint64
COUNTS = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def _extend(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word at their end."""
    return mix(hashes * _U(BASE) + word)


class Filter:
    """A set of phrases by their hashes; it also holds a few that were not put in."""

    def __init__(self, slots: np.ndarray | None = None):
        self.slots = np.zeros(SLOTS // 64, np.uint64) if slots is None else slots

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % _U(SLOTS)
        return self.slots[(at >> _U(6)).astype(np.int64)] >> (at & _U(63)) & _U(1) == 1

    @classmethod
    def of(cls, phrases: DataFrame) -> Filter:
        """The filter that holds all ``phrases`` (hash)."""
        bits = phrases.groupBy(F.expr(f"cast(shiftright(hash & {SLOTS - 1}, 6) as int)").alias("slot")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
        made = cls()
        made.slots[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
        return made


def count_phrases(lang: str, texts: list[bytes], known: Filter | None = None, frequent: Filter | None = None):
    """(size, phrases, counts) for each size of the phrases of ``texts`` that are to be counted.

    Those are the words, and the longer phrases whose two parts of one word
    less are both in ``known``: its phrases and their negative border. Without
    ``known``, all are. Phrases are given as hashes.

    With ``frequent``, which holds what turned out frequent of these, phrases
    are given in words: those in ``frequent``, and those that were not counted
    before though no part of them is known to be rare. Size 0 then stands for
    all words together.
    """
    data = np.frombuffer(b"\n".join(texts).translate(FOLD), np.uint8)
    apart = (data == 0x20) | (data == 0x0A)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], apart, [True])).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return
    piece = np.cumsum(data == 0x0A)[starts]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[~apart])]).dictionary_encode()
    words, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    word_hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()], np.uint64)
    hashes = _extend(np.full(len(words), xxhash.xxh3_64_intdigest(lang.encode()), np.uint64), word_hashes)
    if frequent is None:
        yield 1, hashes, np.bincount(word)
    else:
        yield 0, pa.array([b""], pa.large_binary()), np.array([len(word)])
        kept = frequent.holds(hashes)
        yield 1, words.filter(pa.array(kept)), np.bincount(word)[kept]

    at, code = np.arange(len(word)), word   # where phrases of the present size start, and a number for each phrase
    done = np.ones(len(word), bool)         # whether they were counted before
    for size in range(2, LONGEST + 1):
        part, done_part = np.zeros((2, len(word) + 1), bool)
        held = True if known is None else known.holds(hashes)[code]
        part[at] = held if frequent is None else frequent.holds(hashes)[code] | ~done
        done_part[at] = done & held
        last = np.minimum(at + size - 1, len(word) - 1)
        going = part[at] & part[at + 1] & (at + size <= len(word)) & (piece[at] == piece[last])
        at, last, code = at[going], last[going], code[going]
        if not len(at):
            return
        done = done_part[at] & done_part[at + 1]
        pairs, first, code = np.unique(code * len(words) + word[last], return_index=True, return_inverse=True)
        hashes = _extend(hashes[pairs // len(words)], word_hashes[pairs % len(words)])
        if frequent is None:
            yield size, hashes, np.bincount(code)
            continue
        kept = frequent.holds(hashes) | ~done[first]
        spelt = [words.take(pa.array(word[at[first[kept]] + i])) for i in range(size)]
        yield size, pc.binary_join_element_wise(*spelt, pa.scalar(b" ", pa.large_binary())), np.bincount(code)[kept]


def _counted(docs: DataFrame, *filters: Filter | None):
    """A function for tasks: (lang, size, phrases, counts) of batches of (lang, text), see ``count_phrases``."""
    sent = docs.sparkSession.sparkContext.broadcast([f and f.slots for f in filters])

    def run(batches):
        own = [None if slots is None else Filter(slots) for slots in sent.value]
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                for a, b in batches_of(texts, GROUP):
                    for found in count_phrases(lang, texts[a:b], *own):
                        yield lang, *found
    return run


def _hash_counts(docs: DataFrame, known: Filter | None = None) -> DataFrame:
    """(hash, n) of the phrases of all ``docs`` (lang, text); phrases of equal hash are counted as one."""
    counted = _counted(docs, known)

    def run(batches):
        for _, _, hashes, counts in counted(batches):
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": counts.astype(np.int64)})

    return docs.mapInArrow(run, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _phrase_counts(docs: DataFrame, known: Filter, frequent: Filter) -> DataFrame:
    """(lang, size, phrase, n) over all ``docs`` (lang, text)."""
    counted = _counted(docs, known, frequent)

    def run(batches):
        for lang, size, phrases, counts in counted(batches):
            columns = [[lang] * len(phrases), np.full(len(phrases), size), phrases.cast(pa.binary()), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)

    found = docs.mapInArrow(run, "lang string, size int, phrase string, n bigint")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                     least: int = LEAST_COUNT) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of 1 to 5 words that occur at least ``least`` times in a language.

    Rows of size 0 hold the number of all words. A sample of the rows proposes
    phrases. One pass over all rows then counts these, and with them their
    negative border: the phrases that were not proposed though all their parts
    were. It counts by hash, which is short to send and never gives too few.
    If some of the border turn out frequent, longer phrases around them may be
    frequent too. A last pass counts all of these, however long, as long as
    none of their parts is known to be rare, and in words whatever seemed
    frequent before. What it finds is exact and closed, because every frequent
    phrase that the pass before did not count holds one of that border. So the
    sample only decides how much the last pass has to count, never what is found.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = Filter.of(_hash_counts(docs.sample(1 / SAMPLE, seed=1)).where(F.col("n") >= max(2, least * SAMPLE_SHARE / SAMPLE)))
    frequent = Filter.of(_hash_counts(docs, known).where(F.col("n") >= least))
    counts = _phrase_counts(docs, known, frequent).where((F.col("n") >= least) | (F.col("size") == 0))
    return materialize(counts, "frequent-phrases")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT,
                 top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together.

    Texts are split at ``.,;:!?`` and line breaks into pieces, and these at
    spaces and tabs into words, A to Z in lower case. A phrase is 2 to 5 words
    within a piece that occur ``a`` times in all, at least ``least``. Cut in
    two, its parts occur ``l`` and ``r`` times; the score, 1000 * a * n / (l * r)
    rounded down, compares it with chance, where ``n`` counts all words. The
    cut with the lowest score counts, of equal ones the first. Phrases that
    only occur within a longer one are left out. Equal scores are ranked by
    ``a``, then by phrase.

    Null languages count as ``und``, null texts as empty. Repeated rows count
    each time. An empty table gives no rows; other columns are ignored.
    """
    counts = frequent_phrases(docs, lang_col, text_col, least)
    phrases = counts.where(F.col("size") > 1)
    parts = counts.where(F.col("size").between(1, LONGEST - 1))

    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)")))
    measured = measure(parts.select("lang", "phrase", "n"), "phrase-parts")
    for part, count in (("first", "l"), ("rest", "r")):
        side = measured.df.select("lang", F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = join_small(cuts, Measured(side, measured.rows, measured.size), ["lang", part])
    totals = counts.where(F.col("size") == 0).select("lang", F.col("n").alias("words"))
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({wide('words')} * 1000 * n) div ({wide('l')} * r)").alias("score")
    lowest = (join_small(cuts, totals, "lang").groupBy("lang", "phrase", F.col("n").alias("a"), F.col("words").alias("n"))
              .agg(F.min(F.struct(score, "cut", "l", "r")).alias("low")))

    # A phrase that occurs only within a longer one does so within one of a word more.
    longer = phrases.where(F.col("size") > 2).select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    own = (lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce("within", F.lit(0)) < F.col("a"))
           .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))  # ranked in shares first, as one language may hold most phrases
    best = own.withColumn("share", share)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    best = best.where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
