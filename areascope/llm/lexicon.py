"""BPE encoding through a lexicon of frequent words, kept as a minimal acyclic transducer."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import byte_bpe
from areascope.llm.words import batches_of
from areascope.session import materialize

LEXICON_WORDS = 1 << 16
# Words whose ids a task keeps at hand before it starts afresh.
KEPT_WORDS = 250_000
# Characters of text encoded at a time.
GROUP = 1 << 20


def compile_transducer(entries: dict[bytes, list[int]], path: str) -> None:
    """Write the minimal acyclic automaton of the words, with their ids as outputs, to ``path``.

    Words are added in byte order and states with equal futures are shared, so
    common endings are stored once. Each transition carries how many words lie
    before it; summed along a word's path this gives the word's number, under
    which its ids are stored.
    """
    register: dict[tuple, int] = {}
    states: list[tuple] = []           # (final, ((byte, target), ...)) of every shared state

    def share(final: bool, arcs: dict[int, int]) -> int:
        state = (final, tuple(arcs.items()))
        if state not in register:
            register[state] = len(states)
            states.append(state)
        return register[state]

    open_path: list[list] = [[False, {}, None]]  # [final, arcs, byte that leads here]

    def close(depth: int) -> None:
        while len(open_path) > depth:
            final, arcs, byte = open_path.pop()
            open_path[-1][1][byte] = share(final, arcs)

    words, last = sorted(entries), b""
    for word in words:
        same = len(os.path.commonprefix([word, last]))
        close(same + 1)
        open_path.extend([False, {}, byte] for byte in word[same:])
        open_path[-1][0] = True
        last = word
    close(1)
    root = share(open_path[0][0], open_path[0][1])

    sizes = np.zeros(len(states), np.int64)  # words that start in a state; targets come before their sources
    keys, targets, before = [], [], []
    for number, (final, arcs) in enumerate(states):
        count = int(final)
        for byte, target in arcs:
            keys.append(number << 8 | byte)
            targets.append(target)
            before.append(count)
            count += int(sizes[target])
        sizes[number] = count
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    ids = [entries[w] for w in words]
    parts = [np.array(keys, np.int64)[order], np.array(targets, np.int64)[order], np.array(before, np.int64)[order],
             np.array([final for final, _ in states], np.int64), np.cumsum([0, *map(len, ids)]),
             np.array([i for own in ids for i in own], np.int64)]
    np.concatenate([np.array([root, *map(len, parts)], np.int64), *parts]).astype("<i4").tofile(path)


class Transducer:
    """A compiled transducer, mapped into memory and shared by all tasks of a machine."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i4", "r")
        self.root, cuts = int(data[0]), np.cumsum([7, *data[1:7]])
        self.keys, self.targets, self.before, self.final, self.cuts, self.ids = (
            data[a:b] for a, b in zip(cuts, cuts[1:]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take their steps together."""
        number = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return number
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        going = np.arange(len(words))
        state, total = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        step = 0
        while len(going):
            ended = sizes[going] == step
            done = ended & (self.final[state] == 1)
            number[going[done]] = total[done]
            going, state, total = going[~ended], state[~ended], total[~ended]
            key = state << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            going, state, total = going[known], self.targets[at[known]], total[known] + self.before[at[known]]
            step += 1
        return number

    def outputs(self, number: int) -> np.ndarray:
        """The ids of a word by its number."""
        return self.ids[self.cuts[number]:self.cuts[number + 1]]


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of letters that follow a space, from all rows, at most ``size``.

    A histogram with a few thousand steps tells which count leaves so many
    words; only these are sent to the driver. Words of the step that would
    exceed ``size`` are left out together.
    """
    def run(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update((text or "").split(" ")[1:])
            found = [(w, n) for w, n in counts.items() if w.isalpha()]
            yield pa.RecordBatch.from_pydict({"word": [w for w, _ in found], "n": [n for _, n in found]},
                                             pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counted = docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted.withColumn("step", F.floor(F.log2("n") * 64)), "word-counts")
    least, left = None, size
    for step, words in sorted(counted.groupBy("step").count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        least = step
    found = [] if least is None else counted.where(F.col("step") >= least).select("word", "n").collect()
    return [word for word, _ in sorted(found, key=lambda r: (-r["n"], r["word"]))]


class Encoder:
    """Encodes texts word by word: from the transducer, or by merging what it does not hold."""

    def __init__(self, merger, whole, special: dict[str, int], path: str):
        self.merger, self.whole, self.lexicon, self.special = merger, whole, Transducer(path), special
        self.split = regex.compile(byte_bpe.SPLIT)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.kept: dict[str, bytes] = {}
        self._keep_special()

    def _keep_special(self) -> None:
        self.kept.update((mark, np.array([i], "<u4").tobytes()) for mark, i in self.special.items())

    def _learn(self, missing: list[str]) -> None:
        numbers = self.lexicon.find([w.encode() for w in missing]).tolist()
        unseen = []
        for word, number in zip(missing, numbers):
            if number >= 0:
                self.kept[word] = self.lexicon.outputs(number).tobytes()
            elif word.removeprefix(" ").isalpha():
                unseen.append(word)
            else:
                self.kept[word] = np.array(self.whole.encode_ordinary(word), "<u4").tobytes()
        if unseen:  # merged in one call; line breaks keep words of letters apart
            ids = self.merger.encode_to_numpy("\n" + "\n".join(unseen) + "\n").astype("<u4")
            breaks, held = np.flatnonzero(ids == ids[0]).tolist(), ids.tobytes()
            self.kept.update((w, held[4 * a + 4:4 * b]) for w, a, b in zip(unseen, breaks, breaks[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; special tokens count as such."""
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
            self._keep_special()
        words = [self._words(text) for text in texts]
        self._learn([w for w in set(chain.from_iterable(words)) if w not in self.kept])
        return [b"".join(map(self.kept.__getitem__, own)) for own in words]

    def _words(self, text: str) -> list[str]:
        if not any(mark in text for mark in self.special):
            return self.split.findall(text)
        return [word for part in self.marks.split(text)
                for word in ([part] if part in self.special else self.split.findall(part))]


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                     size: int = LEXICON_WORDS, digests: bool = False) -> DataFrame:
    """(doc_id, ids, decoded), one row per row of ``docs``: the token ids of the whole text, and their text again.

    With ``digests``, the ids and the decoded text are replaced by the number of
    tokens and SHA-256 digests (``n_tokens``, ``ids_sha256``, ``decoded_sha256``).
    ``vocabulary`` is a tokenizer file (see ``byte_bpe``), ``size`` the number of
    frequent words in the lexicon. The lexicon only saves time: words outside
    it are merged exactly.

    Null and empty texts have no tokens. Rows are independent of each other; an
    empty table gives no rows; other columns are ignored.
    """
    merger, whole = byte_bpe.encoder(vocabulary), byte_bpe.encoder(vocabulary, byte_bpe.WHOLE)
    ranks, special = byte_bpe.load(vocabulary)
    frequent = [" " + word for word in frequent_words(docs, text_col, size)]
    # Spark serves this file to the executors and removes it with its own folder.
    name = f"lexicon-{uuid.uuid4().hex}"
    folder = os.path.join(SparkFiles.getRootDirectory(), f"{name}-source")
    os.makedirs(folder)
    compile_transducer({w.encode(): merger.encode_ordinary(w) for w in frequent}, os.path.join(folder, name))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    pieces = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
    table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]

    def run(batches):
        encoder = Encoder(merger, whole, special, SparkFiles.get(name))
        for batch in batches:
            columns = [[], [], []]
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for held in (held for a, b in batches_of(texts, GROUP) for held in encoder.encode(texts[a:b])):
                ids = np.frombuffer(held, "<u4")
                decoded = b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")
                if digests:
                    row = (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                else:
                    row = (ids.tolist(), decoded)
                for column, value in zip(columns, row):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             ["doc_id", *names])

    if digests:
        names, types = ["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()]
        schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    else:
        names, types, schema = ["ids", "decoded"], [pa.list_(pa.int32()), pa.string()], "ids array<int>, decoded string"
    bare = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, {schema}")
