"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import rows, words
from areascope.operators.components import connected_components
from areascope.session import materialize

SHINGLE = 4
DISTANCE = 4
HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Runs of fingerprints longer than this are walked instead of compared pair by pair.
WALK_FROM = 64


def shingle_hashes(text: bytes, length: int = SHINGLE) -> list[int]:
    """XXH64 of every run of ``length`` words; of all words if there are fewer; none without words."""
    found = text.translate(LOWER).split()
    joined = b" ".join(found)
    if len(found) <= length:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)] if found else []
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(sizes)
    starts, stops = (ends - sizes).tolist(), (ends[length - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)]


def fingerprint(hashed: list[int]) -> int:
    """The bits that are set in over half of the hashes."""
    values = np.array(hashed, np.uint64)
    counts = np.zeros(64, np.int64)
    ones = np.uint64(0x0101010101010101)
    for i in range(0, len(values), 255 * 64):
        block = values[i:i + 255 * 64]
        rows = np.zeros(-(-len(block) // 255) * 255, np.uint64)
        rows[:len(block)] = block
        rows = rows.reshape(255, -1)
        for bit in range(8):  # eight counters of one byte each in every sum
            sums = ((rows >> np.uint64(bit)) & ones).sum(axis=0, dtype=np.uint64)
            counts[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(values)).tolist()))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) with the 64-bit fingerprint as a signed bigint; 0 for texts without words."""
    def run(batches):
        for batch in batches:
            made = [fingerprint(shingle_hashes(t, shingle)) for t in words.text_bytes(batch.column(1))]
            column = pa.array(np.array(made, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "fingerprint"])

    bare = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"doc_id {bare.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def segments(distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(shift, width) of the fewest equal parts of which one always differs by at most one bit.

    ``distance`` differing bits over n parts leave a part with at most
    distance // n of them, so n = distance // 2 + 1 parts are enough.
    """
    cuts = np.linspace(0, 64, distance // 2 + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def variants(distance: int = DISTANCE) -> list[tuple[int, int, int]]:
    """(number, shift, mask) of every segment with one bit left out."""
    kinds = [(shift, ((1 << width) - 1) & ~(1 << bit)) for shift, width in segments(distance) for bit in range(width)]
    return [(n, shift, mask) for n, (shift, mask) in enumerate(kinds)]


def _link_run(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance`` in one long run, at most one for each fingerprint.

    Walks from fingerprint to fingerprint: each is compared with those not yet
    reached, and those near it are linked and need no comparing among each other.
    """
    left, right, rest = [], [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            reached = rest[near]
            left.append(np.full(len(reached), at))
            right.append(reached)
            queue.extend(reached)
            rest = rest[~near]
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_links(keys: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between fingerprints that share a key, enough to connect all that lie near each other."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    found = []
    for i in np.flatnonzero(sizes > WALK_FROM):
        found.append(_link_run(prints[edges[i]:edges[i + 1]], distance))
    room = np.repeat(edges[1:], sizes)  # where each fingerprint's run ends
    short = np.repeat(sizes <= WALK_FROM, sizes)
    at = np.flatnonzero(short)
    for step in range(1, WALK_FROM):
        at = at[at + step < room[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        found.append((prints[near], prints[near + step]))
    empty = np.empty(0, np.uint64)
    return tuple(np.concatenate([empty, *[f[side] for f in found]]) for side in (0, 1))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(src, dst) links between distinct ``fingerprint`` values that connect all within ``distance`` bits.

    Every fingerprint is indexed under each segment with one bit left out:
    two fingerprints whose segment differs by at most one bit share such a
    key. Equal keys meet in a task, which compares whole fingerprints and
    returns only verified links.
    """
    kinds = variants(distance)

    def keyed(fingerprint):
        return F.array(*[F.struct(F.lit(n).alias("kind"), F.shiftrightunsigned(fingerprint, s).bitwiseAND(F.lit(m)).alias("rest"))
                         for n, s, m in kinds])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indexed = prints.select("fingerprint", F.explode(keyed(F.col("fingerprint"))).alias("key"))
    indexed = indexed.select("fingerprint", F.xxhash64("key.kind", "key.rest").alias("key")).repartition(parts, "key")

    def run(batches):
        held = [(b.column(1).to_numpy(), b.column(0).to_numpy()) for b in batches]
        if not held:
            return
        keys, values = (np.concatenate(side) for side in zip(*held))
        left, right = near_links(keys, values.view(np.uint64), distance)
        both = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)], axis=1), axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["src", "dst"])

    return indexed.mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    Fingerprints link at ``distance`` or fewer differing bits; a component is
    everything reachable over links, named by its smallest doc_id. Equal
    fingerprints are one vertex, however many documents share them.

    Texts that are null or hold no word have fingerprint 0, linked like any
    other. Null ids never name a component unless all its ids are null. Rows
    that repeat an id are kept. An empty table gives no rows; other columns
    are ignored.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    vertices = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(link_fingerprints(vertices, distance))
    grouped = (vertices.join(found.withColumnRenamed("name", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                         distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: that of the smallest id, then the first.

    Rows without an id are compared like any other and come last.
    """
    own = rows.numbered(docs, id_col)
    return rows.only(own, near_duplicates(own, "_key", text_col, shingle, distance).where("doc_id = component_id"))
