"""Removing strings that an earlier document has too, with difference-cover suffix arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm import words
from areascope.operators.joins import join_small, measure

STRING = 50
# Bytes of an anchor, the part of a string that decides where it is compared.
ANCHOR = 16
PIECE = 60_000
SENT = 1 << 16          # stretches sent at a time
SENT_BYTES = 4 << 20
SHARD_BYTES = 1 << 20   # of text in one suffix array


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, keys in order) of non-negative keys; ties keep their order.

    Sorting key and position as one number is far faster than an argsort.
    """
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) >> (63 - bits):
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << bits) - 1), packed >> bits


def _names(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys, from 1."""
    order, ordered = _sorted(keys)
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
    return names


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``s`` (positive integers), in order.

    The difference-cover algorithm: suffixes at positions 1 and 2 modulo 3 are
    named by the rank of their first three symbols, and sorted by recursing on
    the names where these are not yet distinct. The suffixes at multiples of 3
    follow from one symbol and the rank after it. Merging counts, for every
    suffix, how many of the other two classes come before it.
    """
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    padded = np.concatenate((s, [0, 0, 0, 0])).astype(np.int64)
    one = np.arange(1, n + (n % 3 == 1), 3)    # one more suffix, an empty one, where the classes would touch
    two = np.arange(2, n, 3)
    sample = np.concatenate((one, two))
    base = int(padded.max()) + 1
    pairs = padded[:-1] * base + padded[1:]
    if base > 1 << 12:
        pairs = _names(pairs)
    names = _names(pairs[sample] * base + padded[sample + 2])
    if names.max() < len(sample):
        names[suffix_array(names)] = np.arange(1, len(sample) + 1)
    size = len(sample) + 1
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    zero = np.arange(0, n, 3)
    order, zero_one = _sorted(padded[zero] * size + rank[zero + 1])
    zero = zero[order]
    by_rank = np.zeros(size, np.int64)
    by_rank[names] = sample
    by_rank = by_rank[1:][by_rank[1:] < n]
    kind = by_rank % 3
    one, two = by_rank[kind == 1], by_rank[kind == 2]
    one_zero = padded[one] * size + rank[one + 1]
    two_zero, zero_two = (pairs[x] * size + rank[x + 2] for x in (two, zero))
    at_one, at_two = np.flatnonzero(kind == 1), np.flatnonzero(kind == 2)
    out = np.empty(n, np.int64)
    less_one, less_two = np.searchsorted(one_zero, zero_one), np.searchsorted(two_zero, zero_two)
    out[np.arange(len(zero)) + less_one + less_two] = zero
    # A zero suffix comes before those of a class that it does not come after.
    out[at_one + np.cumsum(np.bincount(less_one, minlength=len(one) + 1))[:len(one)]] = one
    out[at_two + np.cumsum(np.bincount(less_two, minlength=len(two) + 1))[:len(two)]] = two
    return out


def first_owners(text: np.ndarray, owner: np.ndarray, counts: np.ndarray, length: int = STRING) -> np.ndarray:
    """For each position, the smallest ``owner`` of a position with the same next ``length`` bytes.

    Only positions where ``counts`` is true count; others keep their own owner.
    Equal strings are neighbours in the suffix array, so comparing the
    prefixes of adjacent suffixes finds them.
    """
    order = suffix_array(text.astype(np.int64) + 1)
    order = order[counts[order]]
    found = owner.copy()
    if not len(order):
        return found
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    eight = np.zeros(len(text), np.uint64)
    for k in range(8):
        eight |= padded[k:k + len(text)].astype(np.uint64) << np.uint64(8 * k)
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        values = eight[order + k]
        same &= values[1:] == values[:-1]
    first = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.minimum.reduceat(owner[order], first)
    found[order] = np.repeat(least, np.diff(np.concatenate((first, [len(order)]))))
    return found


def stretches(text_pieces: list[bytes], length: int = STRING):
    """(piece, place, windows, anchor) of each stretch of neighbouring strings that share an anchor.

    The anchor of a string is the one of its parts of ``ANCHOR`` bytes that has the
    least hash, so equal strings have equal anchors wherever they stand.
    """
    data, offsets = words.join(text_pieces)
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(words.BYTE_VALUES[data] * words.POWERS[:len(data)], out=sums[1:])
    least = (sums[ANCHOR:] - sums[:-ANCHOR]) * words.INVERSES[:len(data) - ANCHOR + 1]
    least = (least ^ (least >> np.uint64(32))) * np.uint64(words.BASE)
    parts, done = length - ANCHOR + 1, 1
    while done < parts:  # the least of twice as many, again and again
        step = min(done, parts - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    whole = np.zeros(len(least) + 1, bool)
    for start, text in zip(offsets.tolist(), text_pieces):
        if len(text) >= length:
            whole[start:start + len(text) - length + 1] = True
    new = whole.copy()
    new[1:-1] &= ~whole[:-2] | (least[1:] != least[:-1])
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(whole[:-1] & (new[1:] | ~whole[1:])) + 1
    piece = np.searchsorted(offsets, starts, side="right") - 1
    return piece, starts - offsets[piece], ends - starts, least[starts]


def _cut(texts: list[bytes]):
    """Pieces of the texts that overlap so that no string is lost: (text, start, bytes)."""
    step = PIECE - STRING + 1
    return [(i, a, text[a:a + PIECE]) for i, text in enumerate(texts)
            for a in range(0, max(1, len(text) - STRING + 1), step)]


def document_stretches(texts: list[bytes]):
    """``stretches`` of whole texts of any length, as (text, place, windows, anchor)."""
    pieces = _cut(texts)
    found = []
    for a, b in words.batches_of([p[2] for p in pieces], PIECE):
        piece, place, size, anchor = stretches([p[2] for p in pieces[a:b]])
        owner, start = (np.array([p[k] for p in pieces[a:b]], np.int64) for k in (0, 1))
        found.append((owner[piece], start[piece] + place, size, anchor))
    return tuple(np.concatenate(part) for part in zip(*found))


def _split_long(owner, place, size, anchor, most: int = 63):
    """Cut stretches of repetitive text so that a 64-bit mask has a bit for each string."""
    times = -(-size // most)
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, place, size, anchor = (np.repeat(x, times) for x in (owner, place, size, anchor))
    return owner, place + most * step, np.minimum(most, size - most * step), anchor


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on up to each size in turn."""
    return np.arange(sizes.sum(dtype=np.int64)) - np.repeat(np.cumsum(sizes, dtype=np.int64) - sizes, sizes)


def _by_bucket(anchor: np.ndarray, buckets: int):
    bucket = (words.mix(anchor) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return order, [(b, edges[b], edges[b + 1]) for b in range(buckets) if edges[b] < edges[b + 1]]


def _shared(anchor: np.ndarray, docs: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(whether two documents have the anchor, whether it stands for all equal ones), for each stretch.

    Anchors with an entry in ``known`` count as shared in any case.
    """
    shared, one = np.zeros(len(anchor), bool), np.zeros(len(anchor), bool)
    if len(anchor):
        order = np.argsort(anchor)
        first = np.flatnonzero(np.concatenate(([True], anchor[order][1:] != anchor[order][:-1])))
        two = np.minimum.reduceat(docs[order], first) != np.maximum.reduceat(docs[order], first)
        if known is not None:
            two |= np.logical_or.reduceat(known[order], first)
        shared[order] = np.repeat(two, np.diff(np.concatenate((first, [len(order)]))))
        one[order[first]] = True
    return shared, one


def _kinds(texts: list[bytes], docs: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct texts, which of them each text is, the smallest document of each distinct text)."""
    known: dict[bytes, int] = {}
    kind = np.fromiter((known.setdefault(t, len(known)) for t in texts), np.int64, len(docs))
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, docs)
    return list(known), kind, least


def _exchange(docs: DataFrame, send, answer, settle, schema: str) -> DataFrame:
    """Send packed columns (bucket, settled, parts) from ``docs`` to the task of each bucket, which answers.

    Rows that the sender has settled already are only unpacked there.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        rows = {}
        for batch in batches:
            for bucket, settled, parts in zip(*(c.to_pylist() for c in batch.columns)):
                if settled:
                    yield settle(parts)
                else:
                    rows.setdefault(bucket, []).append(parts)
        for bucket in list(rows):
            yield from answer([b"".join(part) for part in zip(*rows.pop(bucket))])

    sent = docs.mapInArrow(lambda batches: (
        pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in
                                    enumerate((pa.int32(), pa.bool_(), pa.list_(pa.binary())))],
                                   ["bucket", "settled", "parts"])
        for rows in send(batches, buckets)), "bucket int, settled boolean, parts array<binary>")
    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(run, schema)


def shared_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, size, anchor) of the stretches whose anchor another document has too.

    Only these can hold a string that occurs in two documents. A few strings
    more come through, since anchors are compared by 32 bits of their hash. Of
    an anchor that several documents of one block of text share, a single
    stretch, marked as shared, is compared with those elsewhere.
    """
    marked = np.uint8(64)  # above the size of any stretch

    def send(batches, buckets):
        for batch in batches:
            ids, texts = np.array(batch.column(0).to_pylist(), np.int64), words.text_bytes(batch.column(1))
            for a, b in words.batches_of(texts, SENT_BYTES):
                owner, place, size, anchor = _split_long(*document_stretches(texts[a:b]))
                own = ids[a:b][owner]
                shared, one = _shared(anchor, own)
                columns = (own, place.astype(np.uint32), size.astype(np.uint8) | marked * (shared & one),
                           (anchor >> np.uint64(32)).astype(np.uint32))
                settled, open_ = np.flatnonzero(shared & ~one), np.flatnonzero(~shared | one)
                order, parts = _by_bucket(anchor[open_], buckets)
                order = open_[order]
                rows = [(k, False, [c[order[i:j]].tobytes() for c in columns]) for k, i, j in parts]
                if len(settled):
                    rows.append((int(own[0]) % buckets, True, [c[settled].tobytes() for c in columns]))
                yield rows

    def stretches_of(ids, place, size, anchor):
        columns = ids, place.astype(np.int32), size.astype(np.int32), anchor.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "size", "anchor"])

    def unpack(parts):
        return tuple(map(np.frombuffer, parts, (np.int64, np.uint32, np.uint8, np.uint32)))

    def answer(parts):
        ids, place, size, anchor = unpack(parts)
        shared, _ = _shared(anchor, ids, size >= marked)
        yield stretches_of(*(c[shared] for c in (ids, place, size % marked, anchor)))

    return _exchange(docs, send, answer, lambda parts: stretches_of(*unpack(parts)),
                     "doc_id bigint, start int, size int, anchor bigint")


def repeated_strings(shared: DataFrame) -> DataFrame:
    """(doc_id, start, mask) of the strings in ``shared`` (doc_id, text, stretches) that an earlier document has too.

    Bit i of ``mask`` stands for the string that starts at byte ``start`` + i. The
    stretches travel as text, to where their anchor sends them. Equal ones become one,
    before they travel and again after it, and a suffix array over the rest finds the
    first document of every string.
    """
    def send(batches, buckets):
        for batch in batches:
            texts = words.text_bytes(batch.column(1))
            cuts, (start, size, anchor) = words.lists(batch.column(2), "start", "size", "anchor")
            owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
            ids = batch.column(0).to_numpy()[owner]
            for a in range(0, len(owner), SENT):
                docs, first, count, keys = (x[a:a + SENT] for x in (ids, start, size, anchor))
                cut = [texts[t][i:j] for t, i, j in zip(owner[a:a + SENT].tolist(), first.tolist(),
                                                        (first + count + STRING - 1).tolist())]
                _, kind, least = _kinds(cut, docs)
                again = docs > least[kind]  # all of the stretch is in a smaller document here
                settled, open_ = np.flatnonzero(again), np.flatnonzero(~again)
                columns = docs, first.astype(np.uint32), count.astype(np.uint8), keys.astype(np.uint32)
                order, parts = _by_bucket(keys[open_].astype(np.uint64), buckets)
                order = open_[order]
                rows = [(k, False, [c[order[i:j]].tobytes() for c in columns]
                         + [zstandard.compress(b"".join([cut[x] for x in order[i:j].tolist()]))]) for k, i, j in parts]
                if len(settled):
                    rows.append((int(docs[0]) % buckets, True, [c[settled].tobytes() for c in columns[:3]]))
                yield rows

    def strings_of(ids, starts, masks):
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(masks)],
                                          ["doc_id", "start", "mask"])

    def settle(parts):
        ids, starts, sizes = map(np.frombuffer, parts, (np.int64, np.uint32, np.uint8))
        return strings_of(ids, starts, (np.int64(1) << sizes.astype(np.int64)) - 1)

    def answer(parts):
        ids, starts, sizes, anchors = map(np.frombuffer, parts[:4], (np.int64, np.uint32, np.uint8, np.uint32))
        sent = zstandard.ZstdDecompressor().stream_reader(parts[4], read_across_frames=True).read()
        ends = np.cumsum(sizes.astype(np.int64) + STRING - 1).tolist()
        texts, kind, least = _kinds([sent[a:b] for a, b in zip([0, *ends], ends)], ids)
        anchor = np.empty(len(texts), np.uint32)
        anchor[kind] = anchors
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = lengths - STRING + 1
        begin = np.cumsum(counts) - counts
        windows = np.repeat(least, counts)
        # Strings meet only under their anchor: what is alone there needs no suffix array, and one may end between two anchors.
        order = np.argsort(anchor, kind="stable")
        change = np.concatenate(([True], anchor[order][1:] != anchor[order][:-1], [True]))
        order = order[~(change[1:] & change[:-1])]
        filled = np.cumsum(lengths[order]) // SHARD_BYTES
        cuts = [0]
        for c in (np.flatnonzero(anchor[order][1:] != anchor[order][:-1]) + 1).tolist():
            if filled[c] > filled[cuts[-1]]:
                cuts.append(c)
        for a, b in zip(cuts, [*cuts[1:], len(order)]) if len(order) else ():
            own = order[a:b].tolist()
            text = np.frombuffer(b"".join([texts[i] for i in own]), np.uint8)
            ends = np.repeat(np.cumsum(lengths[order[a:b]]), lengths[order[a:b]])
            inside = np.arange(len(text)) + STRING <= ends  # not across two stretches
            found = first_owners(text, np.repeat(least[order[a:b]], lengths[order[a:b]]), inside)
            windows[np.repeat(begin[order[a:b]], counts[order[a:b]]) + _steps(counts[order[a:b]])] = found[inside]
        bit = _steps(sizes)
        again = windows[np.repeat(begin[kind], sizes) + bit] < np.repeat(ids, sizes)
        masks = np.add.reduceat(again.astype(np.int64) << bit, np.cumsum(sizes, dtype=np.int64) - sizes)
        hit = masks != 0
        yield strings_of(ids[hit], starts[hit], masks[hit])

    return _exchange(shared, send, answer, settle, "doc_id bigint, start int, mask bigint")


def spans_of(starts: np.ndarray, length: int = STRING) -> list[tuple[int, int]]:
    """The stretches covered by strings at the sorted ``starts``."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return list(zip(starts[np.concatenate(([0], new))].tolist(),
                    (starts[np.concatenate((new - 1, [len(starts) - 1]))] + length).tolist()))


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          digests: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, text), one row per row of ``docs``.

    Every byte is removed that lies in a string of ``STRING`` bytes which also
    starts in a document with a smaller id, judged on the texts as given, in
    UTF-8. ``text`` (binary, since a character may be cut) has the bytes left; with
    ``digests``, their SHA-256 digest takes its place (``kept_sha256``).

    Null texts count as empty. Texts without an id stay whole and take nothing
    from others. Rows that repeat an id count as one document and must have
    the same text. An empty table gives no rows; other columns are ignored.
    """
    def gather(found, *fields):
        return found.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("stretches"))

    def with_stretches(found, *fields):
        ids = measure(found.select("doc_id").distinct(), "documents-with-repeats")
        return ids, join_small(bare, ids, "doc_id", "left_semi").join(gather(found, *fields), "doc_id")

    bare = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    named = bare.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    shared = measure(shared_stretches(named), "shared-stretches").df
    _, candidates = with_stretches(shared, "start", "size", "anchor")
    ids, cut = with_stretches(measure(repeated_strings(candidates), "repeated-strings").df, "start", "mask")
    whole = join_small(bare, ids, "doc_id", "left_anti").withColumn(
        "stretches", F.array().cast("array<struct<start:int,mask:bigint>>"))

    def run(batches):
        for batch in batches:
            rows = []
            for text, starts in zip(words.text_bytes(batch.column(1)), words.masked_places(batch.column(2))):
                spans = spans_of(starts)
                kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest() if digests else kept))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", name])

    name, kind = ("kept_sha256", "string") if digests else ("text", "binary")
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, {name} {kind}"
    return whole.mapInArrow(run, schema).unionByName(cut.select(whole.columns).mapInArrow(run, schema))
