"""Web archives (WARC) with records compressed one by one against a dictionary of their own."""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.joins import join_small
from areascope.session import materialize

# A skippable frame that holds the archive's dictionary, as the WARC format for Zstandard has it.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Records held back at the start of an archive, to build the dictionary from.
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"


def record(page_id, url: str | None, payload: bytes, refers_to=None, date: str = NO_DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to one and has none."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        plain = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {plain}")
    lines.append(f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on the records, or their last bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archive(file, records) -> int:
    """Write records to an open file until they are used up or the archive is full; return how many."""
    first, size, count = [], 0, 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for item in first:
        file.write(compressor.compress(item))
    count = len(first)
    while size < ARCHIVE_BYTES and (item := next(records, None)) is not None:
        file.write(compressor.compress(item))
        size, count = size + len(item), count + 1
    return count


def read_archive(file):
    """(headers, payload) of every record of an open archive; a revisit's payload is None.

    Payloads are checked against their digest.
    """
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary)
                              .stream_reader(file, read_across_frames=True), 1 << 18)

    def fields() -> dict[str, str]:
        found = {}
        while (line := plain.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    while plain.readline():  # the version line
        headers = fields()
        plain.readline()  # the HTTP status line
        http = fields()
        headers["Payload-Length"] = http["Content-Length"]
        payload = None
        if headers["WARC-Type"] == "response":
            payload = plain.read(int(http["Content-Length"]))
            if headers["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        plain.read(4)
        yield headers, payload


def revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, refers_to) of pages whose payload an earlier id has too; short payloads are left out."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    marked = materialize(pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES)
                         .select(F.col(id_col).alias("page_id"), F.unhex(F.sha2(html, 256)).alias("digest")), "payloads")
    first = (marked.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    return marked.join(first, "digest").where(F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page to archives below ``folder``, which all executors can reach; return (path, records).

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the
    smallest id becomes a response and the others revisits of it.

    A null payload is an empty one and a null URL is left out. Rows that
    repeat an id are written each. Rows without an id become responses with the
    id ``None``. A task that runs again writes new files; only those
    returned count. An empty table makes no archive.
    """
    again = revisits(pages.where(F.col(id_col).isNotNull()), id_col, html_col).distinct()
    bare = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches):
        def records():
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    yield record(page_id, url, (html or "").encode(), refers_to)

        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        source = records()
        while (first := next(source, None)) is not None:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{base}/{name}") as file:
                count = write_archive(file, _with_first(first, source))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    joined = join_small(bare, again, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return materialize(joined.mapInArrow(run, "path string, records bigint"), "archives")


def _with_first(first, rest):
    yield first
    yield from rest


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in column ``path``, one row each; ``payload`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits.
    """
    columns = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
               ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    columns += [("payload", pa.binary())] if payloads else []
    number = lambda said: int(said[len("<urn:page:"):-1]) if said and said[10:-1] != "None" else None

    def run(batches):
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, inside = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(inside) as file:
                for headers, payload in read_archive(file):
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"),
                                 int(headers["Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 headers["WARC-Type"], number(headers.get("WARC-Refers-To")), payload)[:len(columns)])
                    size += 200 + len(payload or b"") * payloads
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), columns)],
                                                         schema=pa.schema(columns))
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), columns)],
                                                 schema=pa.schema(columns))

    parts = max(1, min(archives.count(), 1 << 16))
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint" + ", payload binary" * payloads)
    return archives.select("path").repartition(parts).mapInArrow(run, schema)
