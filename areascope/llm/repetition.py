"""Quality rules on repeated text, found with a suffix array over each document's words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import words

SYMBOLS = b"#*$%&|<>"
SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "covered_words bigint, longest_repeat bigint, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class Limits:
    """What a document may hold and still be kept."""
    least_words: int = 10          # fewer words fail
    window: int = 5                # words of a repeated window
    window_percent: int = 20       # most words in repeated windows, percent of all
    repeat: int = 10               # least words of a repeated substring that counts as covered
    covered_percent: int = 20      # most words covered by such substrings, percent of all
    longest: int = 50              # most words of a single repeated substring


def longest_repeats(values: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string starting there that also starts elsewhere.

    A suffix array is built by prefix doubling until all suffixes differ. The
    longest common prefix of neighbours in it is read off the ranks of each
    doubling, from the largest step down; a suffix's longest repeat is the
    larger of its two.
    """
    n = len(values)
    if n < 2:
        return np.zeros(n, np.int64)
    levels, keys, step = [], values, 1
    while True:
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([False], keys[order][1:] != keys[order][:-1]))
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new) + 1
        levels.append(ranks)
        if new.sum() == n - 1:
            break
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = ranks[step:]
        keys, step = ranks * (n + 1) + after, step * 2
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 2, -1, -1):
        padded = np.concatenate((levels[k], np.arange(-1, -(1 << k) - 1, -1), [0]))
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += (1 << k) * ((padded[a] == padded[b]) & (a < n) & (b < n))
    best = np.zeros(n, np.int64)
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeated string of ``least`` or more: the union of all their spans."""
    at = np.flatnonzero(repeats >= least)
    change = np.bincount(at, minlength=len(repeats) + 1) - np.bincount(at + repeats[at], minlength=len(repeats) + 1)
    return np.cumsum(change[:len(repeats)]) > 0


def _per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``cuts``."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(sums[cuts])


def measure(texts: list[bytes], limits: Limits = Limits()) -> list[np.ndarray]:
    """The columns of ``SCHEMA`` for each text."""
    data, offsets = words.join(texts)
    starts, ends = words.bounds(data)
    cuts = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    # A word counts as equal only within its own text, so no repeat crosses texts.
    repeats = longest_repeats(words.mix(words.hashes(data, starts, ends) + owner.astype(np.uint64)))
    n_words = np.diff(cuts)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = _per_text(letters[ends] - letters[starts], cuts)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    n_symbols = _per_text(symbol[data], offsets)
    lines = [[line for line in t.split(b"\n") if line.strip(b" \t\r\x0b\x0c")] for t in texts]
    dup_lines = np.array([len(x) - len(set(x)) for x in lines], np.int64)
    windows = _per_text(covered(np.minimum(repeats, limits.window), limits.window), cuts)
    cover = _per_text(covered(repeats, limits.repeat), cuts)
    longest = np.array([repeats[a:b].max(initial=0) for a, b in zip(cuts, cuts[1:])], np.int64)
    failed = (n_words < limits.least_words) | (100 * windows > limits.window_percent * n_words)
    kept = ~failed & (100 * cover <= limits.covered_percent * n_words) & (longest <= limits.longest)
    return [n_words, word_chars, n_symbols, dup_lines, windows, cover, longest, failed, kept]


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     limits: Limits = Limits()) -> DataFrame:
    """Word and repetition figures of every text, and whether it is kept; one row per row of ``docs``.

    ``base_failed``: too few words, or too many words in windows that occur
    twice or more in the text. ``kept``: not failed, and the repeated
    substrings neither cover too much of the text nor run too long.

    Null and empty texts have no words and fail. Rows are independent of each
    other; an empty table gives no rows; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = words.text_bytes(batch.column(1))
            parts = [measure(texts[a:b], limits) for a, b in words.batches_of(texts)]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                                 ["doc_id", *[c.split()[0] for c in SCHEMA.split(", ")]])

    bare = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
