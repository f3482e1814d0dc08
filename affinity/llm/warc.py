"""Web archives (WARC 1.1), compressed with Zstandard: one frame per record.

An archive starts with a skippable frame that holds the dictionary for all
following frames, so short records compress well and each still decodes alone.

Archives are written by Spark's own file writer, which commits a task's files
only when the task succeeds, on any storage Spark can reach. That writer ends
each row with a line feed; the archive ends in a one-byte skippable frame
whose byte is that line feed, so the file is a valid archive to its last byte.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DICTIONARY_MAGIC = 0x184D2A5D
_LAST_FRAME = struct.pack("<II", 0x184D2A50, 1)
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16

#: A row of ``read_archives``.
RECORD = pa.schema(
    [
        ("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
        ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string()),
    ]
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, with the payload's full length, and leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if refers_to is not None:
        head |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>", "WARC-Truncated": "length"}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _archive(records: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    """An archive of these records; the dictionary is trained on the first of them."""
    out, shared = [], None
    sample, taken = [], 0
    for r in records:
        if taken > 100 * dictionary_bytes:
            break
        sample.append(r[: 1 << 15])
        taken += len(sample[-1])
    if len(sample) >= 16:
        try:
            shared = zstandard.train_dictionary(dictionary_bytes, sample, k=256, d=8)
        except zstandard.ZstdError:
            shared = None  # too little or too uniform to learn from: the archive has no dictionary
    if shared:
        raw = shared.as_bytes()
        out.append(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
    frames = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True, write_content_size=True)
    out += [frames.compress(r) for r in records]
    out.append(_LAST_FRAME)
    return b"".join(out)


def write_archives(
    records: DataFrame, path: str, archive_bytes: int = 64 << 20, dictionary_bytes: int = 16 << 10, level: int = 3
) -> None:
    """Write rows (record_id, target_uri, payload, refers_to) as archives into the new folder ``path``.

    record_id and refers_to are URIs; a row with refers_to becomes a revisit
    of that record. A NULL payload is an empty one. Each archive holds up to
    about ``archive_bytes`` of uncompressed records; a longer record fills one
    alone. A table without rows gives no archives.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append(_record(row.record_id, row.target_uri, row.payload or b"", row.refers_to, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [_archive(held, dictionary_bytes, level)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"archive": [_archive(held, dictionary_bytes, level)]})

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    archives = rows.mapInPandas(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(path)


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Position and content of each Zstandard frame after the leading dictionary frame, if there is one."""
    at, shared, view = 0, None, memoryview(data)
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"{len(data) - at} stray bytes at {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(data):
                raise ValueError(f"skippable frame at {at} is cut off")
            if at == 0 and magic == DICTIONARY_MAGIC:
                raw = data[8 : 8 + size]
                shared = zstandard.ZstdCompressionDict(zstandard.decompress(raw) if raw[:4] == _ZSTD_MAGIC else raw)
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        start, parts = at, []
        while not reader.eof:
            if at >= len(data):
                raise ValueError(f"frame at {start} is cut off")
            piece = view[at : at + _CHUNK]
            try:
                parts.append(reader.decompress(piece))
            except zstandard.ZstdError as e:
                raise ValueError(f"frame at {start}: {e}") from e
            at += len(piece)
        at -= len(reader.unused_data)
        yield start, b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Fields of one record, with ``problem`` set if its headers, lengths or digest are wrong."""
    found = dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"))
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    found |= {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if not blank or not version.startswith("WARC/1."):
        return found | {"problem": "no WARC header"}
    if missing:
        return found | {"problem": f"missing {', '.join(missing)}"}
    if not fields["content-length"].isdecimal() or rest[int(fields["content-length"]) :] != b"\r\n\r\n":
        return found | {"problem": "Content-Length does not match the block"}
    if found["record_type"] not in ("response", "revisit"):
        return found  # other record types carry no HTTP payload
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?mi)^content-length:\s*([0-9]+)\s*$", http)
    size = int(length[1]) if length else len(payload)
    found["payload_bytes"] = size
    if found["record_type"] == "revisit":
        return found | {"problem": None if found["refers_to"] and not payload else "revisit without a reference, or with a payload"}
    found["payload"] = payload
    if size != len(payload):
        return found | {"problem": "HTTP Content-Length does not match the payload"}
    if found["payload_digest"] and found["payload_digest"] != sha1_base32(payload):
        return found | {"problem": "payload digest does not match"}
    return found


def read_archives(spark: SparkSession, path: str, payloads: bool = True, strict: bool = True) -> DataFrame:
    """A row per record of all archives in ``path``, as ``RECORD``.

    Archives are read side by side, records one frame at a time. A damaged
    record or archive fails the job; with ``strict`` off it gives a row whose
    ``problem`` says what is wrong, and the other records still come out.
    ``payloads`` off leaves payloads out of the result after checking them.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = lambda rows: pa.RecordBatch.from_pylist(rows, schema=RECORD)
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                rows, size, at = [], 0, 0
                try:
                    for at, record in frames(data):
                        found = parse_record(record) | {"archive": name, "position": at}
                        if strict and found["problem"]:
                            raise ValueError(found["problem"])
                        if not payloads:
                            found["payload"] = None
                        rows.append(found)
                        size += len(found["payload"] or b"") + 500
                        if size > 8 << 20:
                            yield ready(rows)
                            rows, size = [], 0
                except ValueError as e:
                    if strict:
                        raise ValueError(f"{name}, record at {at}: {e}") from e
                    rows.append({"archive": name, "position": at, "problem": str(e)})
                yield ready(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, from_arrow_schema(RECORD))


def mark_revisits(records: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``first_key`` to records that repeat the payload of another: the smallest key among equal payloads.

    It is NULL for that record itself, for payloads shorter than
    ``least_bytes``, and for rows that share its key. NULL keys count as larger
    than all others; NULL payloads equal empty ones.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    long_enough = F.length(data) >= least_bytes
    firsts = records.where(long_enough).groupBy(F.sha1(data).alias("_sha1")).agg(F.min(key).alias("_first"))
    marked = records.withColumn("_digest", F.when(long_enough, F.sha1(data)))
    repeated = F.when(~F.col("_first").eqNullSafe(F.col(key)), F.col("_first"))
    return marked.join(firsts, F.col("_digest") == F.col("_sha1"), "left").withColumn("first_key", repeated).drop("_digest", "_sha1", "_first")
