"""Hierarchical packing of tokenised documents into training sequences."""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import byte_bpe, words

TIERS = (1024, 512, 256, 128)
END_OF_DOCUMENT = 0
# Tokens per training step within a task.
STEP_TOKENS = 1 << 16
PLACES = ["start", "length", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]


def _fill(gap: int, shorter: list[deque], sequence: list) -> int:
    """Fill ``gap`` with whole pieces of the shorter tiers, the longest that fit first; return what is left."""
    for pieces in shorter:
        while pieces and pieces[0][2] <= gap:
            piece = pieces.popleft()
            sequence.append(piece)
            gap -= piece[2]
    return gap


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Pack documents of the given ``lengths`` into sequences of (tier, [(document, start, length)]).

    Documents are routed to the smallest tier that holds them; what is longer
    than the longest tier is first cut into full windows of it. Each tier is
    then packed from the longest down: a window takes a piece of its tier,
    whole pieces of shorter tiers fill the gap, and one more piece is cut to
    close it. So every sequence is full but for the last one.
    """
    longest = tiers[0]
    queues, sequences = [deque() for _ in tiers], []

    def route(piece):
        fitting = [i for i, size in enumerate(tiers) if piece[2] <= size]
        queues[fitting[-1]].append(piece)

    for doc, length in enumerate(lengths):
        whole = length - length % longest
        sequences.extend((longest, [(doc, start, longest)]) for start in range(0, whole, longest))
        if length > whole:
            route((doc, whole, length - whole))
    left = sum(piece[2] for queue in queues for piece in queue)
    for i, size in enumerate(tiers):
        while queues[i] and left >= size:
            sequence = [queues[i].popleft()]
            gap = _fill(size - sequence[0][2], queues[i + 1:], sequence)
            while gap:
                doc, start, length = next(q for q in queues[i:] if q).popleft()
                taken = min(gap, length)
                sequence.append((doc, start, taken))
                gap -= taken
                if length > taken:
                    route((doc, start + taken, length - taken))
            sequences.append((size, sequence))
            left -= size
        while queues[i] and i + 1 < len(tiers):  # less than a window is left: use the next size for it
            doc, start, length = queues[i].popleft()
            sequences.append((tiers[i + 1], [(doc, start, tiers[i + 1])]))
            left -= tiers[i + 1]
            route((doc, start + tiers[i + 1], length - tiers[i + 1]))
    if queues[-1]:
        sequences.append((longest, list(queues[-1])))
    return sequences


def step_groups(sequences: list, step_tokens: int = STEP_TOKENS) -> list[int]:
    """The training step of each sequence, so that steps hold equal tokens and the same mix of tiers."""
    sizes = np.array([sum(p[2] for p in pieces) for _, pieces in sequences])
    steps = max(1, int(round(sizes.sum() / step_tokens)))
    order = np.argsort(-np.array([tier for tier, _ in sequences]), kind="stable")
    turn = np.arange(len(sequences)) % (2 * steps)
    groups = np.empty(len(sequences), np.int64)
    groups[order] = np.minimum(turn, 2 * steps - 1 - turn)  # there and back, so no step always gets the larger
    return groups.tolist()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                   tiers: tuple[int, ...] = TIERS, digests: bool = False) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    ``ids`` are the piece's tokens: the pieces of a ``sequence_id``, ordered by
    ``offset``, give the sequence to train on. With ``digests``, their CRC-32
    (``ids_crc32``, over little-endian 32-bit integers) takes their place.
    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. A document's tokens are those of its whole text and then an
    end-of-document id, so null and empty texts have one token. ``tier`` is the
    sequence's context size and ``step_group`` the training step it belongs to.
    ``vocabulary`` is a tokenizer file; see ``byte_bpe``.

    Documents are packed within the Arrow batch that brings them, so memory is
    bounded, a task that runs again gives the same sequences, and each batch
    leaves one sequence that is not full. Rows that repeat an id are packed
    each on their own; an empty table gives no rows; other columns are ignored.
    """
    encoder = byte_bpe.TextEncoder(vocabulary)

    def run(batches):
        number = group = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = []
            for text in words.text_bytes(batch.column(1)):
                ids.append(np.append(encoder.encode(text.decode()), END_OF_DOCUMENT).astype("<u4"))
            sequences = pack([len(x) for x in ids], tiers)
            if not sequences:
                continue
            rows, tokens, groups = [], [], step_groups(sequences)
            for (tier, pieces), step in zip(sequences, groups):
                offset = 0
                for doc, start, length in pieces:
                    tokens.append(ids[doc][start:start + length])
                    rows.append((doc, start, length, len(ids[doc]), number, offset, tier, group + step))
                    offset += length
                number += 1
            group += max(groups) + 1
            doc, *columns = (np.array(c, np.int64) for c in zip(*rows))
            places = dict(zip(PLACES, columns))
            places["tier"] = places["tier"].astype(np.int32)
            if digests:
                places["ids_crc32"] = np.array([zlib.crc32(x) for x in tokens], np.int64)
            else:
                cuts = np.concatenate(([0], np.cumsum(places["length"]))).astype(np.int32)
                places["ids"] = pa.ListArray.from_arrays(cuts, np.concatenate(tokens).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *[pa.array(places[n]) for n in names]],
                                             ["doc_id", *names])

    content = "ids_crc32 bigint" if digests else "ids array<int>"
    schema = (f"start bigint, length bigint, {content}, doc_tokens bigint, sequence_id bigint, offset bigint, "
              "tier int, step_group bigint")
    names = [c.split()[0] for c in schema.split(", ")]
    bare = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, {schema}")
