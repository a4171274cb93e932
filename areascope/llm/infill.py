"""Fill-in-middle transformation: cut texts in three and reorder the parts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.llm.words import batches_of, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Greatest distance in bytes between a predicted and a true offset, so that a residual fits one byte.
ERROR = 100
# Bytes of text indexed at a time; a longer text is indexed alone.
GROUP = 1 << 20


class RankIndex:
    """Where each code point of UTF-8 bytes starts: straight lines, and by how much each start misses its line.

    A line runs from the first to the last start of its segment. Where it
    misses a start by more than ``error`` bytes, the segment is halved; texts
    in one alphabet need very few.
    """

    def __init__(self, data: np.ndarray, error: int = ERROR):
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.residuals = np.zeros(len(starts), np.int8)
        segments, todo = [], [(0, len(starts))]
        while todo:
            first, stop = todo.pop()
            own = starts[first:stop]
            slope = (own[-1] - own[0]) / max(1, len(own) - 1)
            missed = own - self._line(own[0], slope, np.arange(len(own)))
            if np.abs(missed).max() <= error:
                self.residuals[first:stop] = missed
                segments.append((first, own[0], slope))
            else:
                half = (first + stop) // 2
                todo += [(first, half), (half, stop)]
        firsts, bases, slopes = zip(*sorted(segments))
        self.firsts, self.bases, self.slopes = np.array(firsts), np.array(bases), np.array(slopes)

    @staticmethod
    def _line(base, slope, steps) -> np.ndarray:
        return np.rint(base + slope * steps).astype(np.int64)

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """The byte at which the code point number ``rank`` starts: predicted by its line, then corrected."""
        segment = np.searchsorted(self.firsts, rank, side="right") - 1
        return self._line(self.bases[segment], self.slopes[segment], rank - self.firsts[segment]) + self.residuals[rank]


def _draws(seed: int, name: str) -> tuple[int, ...]:
    """Four unsigned 32-bit numbers that depend only on the seed and the document."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output), one row per row of ``docs``.

    A text of ``n`` code points is cut at two places drawn from the seed and
    its id, each from 0 to ``n``. ``form`` says how the parts are put together:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), each part
    after its mark, or ``plain``, the unchanged text. Plain are texts that are empty or
    hold a mark, and ``plain_percent`` of the others; of the rest,
    ``suffix_first_percent`` are spm. ``restored`` gives the text back.

    Null texts count as empty, a null id as an empty one. Rows that repeat an
    id and a text give the same result. An empty table gives no rows; other
    columns are ignored.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def transformed(names, sizes, texts):
        """(n, form, prefix_chars, middle_chars, output) of each text, cut by one index over all of them."""
        index = RankIndex(np.frombuffer(b"".join(texts), np.uint8))
        first_byte, first_rank = (np.cumsum(counts) - counts for counts in (np.array(list(map(len, texts))), sizes))
        draws = np.array([_draws(seed, name) for name in names], np.int64).reshape(-1, 4)
        cuts = np.sort(draws[:, :2] % (sizes + 1)[:, None], axis=1)
        at = index.offset(first_rank[:, None] + cuts) - first_byte[:, None]
        for text, n, (first, second), (a, b), draw in zip(texts, sizes.tolist(), cuts.tolist(), at.tolist(), draws.tolist()):
            if not text or draw[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                yield n, "plain", None, None, text
                continue
            prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
            if draw[3] % 100 < suffix_first_percent:
                yield n, "spm", first, second - first, suffix + prefix + middle
            else:
                yield n, "psm", first, second - first, prefix + suffix + middle

    def run(batches):
        for batch in batches:
            names, sizes, texts = batch.column(1).to_pylist(), batch.column(2).to_numpy(), text_bytes(batch.column(3))
            for a, b in batches_of(texts, GROUP):
                columns = zip(*transformed(names[a:b], sizes[a:b], texts[a:b]))
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                arrays[-1] = arrays[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *arrays], fields)

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    fields = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = docs.select(F.col(id_col).alias("doc_id"), name.alias("name"), F.char_length(text).alias("n"), text.alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, n bigint, form string, "
                                "prefix_chars bigint, middle_chars bigint, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join([PREFIX, SUFFIX, MIDDLE]), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
