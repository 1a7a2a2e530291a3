"""WARC archives compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; then each
record is a frame of its own, so a reader can start at any record and keeps
one record in memory. Tasks write their own archives in a shared folder and
return a manifest; files of failed attempts are never listed in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiload.session import file_system, write_and_read

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
READ_BYTES = 1 << 16
#: An archive is closed once it has so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
DICTIONARY_BYTES = 1 << 16
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, records long, bytes long"
RECORD = "path string, record_id string, type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, fault string"


def with_revisits(pages: DataFrame, payload: Column, key: str, least_bytes: int, name: str) -> DataFrame:
    """``pages`` with a struct ``name``: ``digest``, ``bytes`` and ``original``.

    ``original`` is the largest ``key`` among rows with the same payload, and
    null for that row itself, for unique payloads and those under
    ``least_bytes``. Rows that share the largest key are all originals.
    """
    digest, size = F.sha1(payload), F.octet_length(payload)
    groups = pages.where(size >= least_bytes).groupBy(digest.alias("digest")).agg(F.count("*").alias("copies"), F.max(key).alias("original"))
    repeated = groups.where("copies > 1").select(F.struct("digest", "original").alias(name))
    of = repeated[name]
    original = F.when((size >= least_bytes) & ~F.col(key).eqNullSafe(of["original"]), of["original"])
    found = F.struct(digest.alias("digest"), size.cast("long").alias("bytes"), original.alias("original"))
    return pages.join(repeated, digest == of["digest"], "left").select(*(pages[c] for c in pages.columns), found.alias(name))


def train_dictionary(payloads: DataFrame, column: str, samples: int = 500, sample_bytes: int = 8192) -> bytes:
    """A dictionary from the starts of up to ``samples`` payloads; empty if they are too few."""
    rows = payloads.select(F.substring(column, 1, sample_bytes)).where(F.octet_length(column) > 0).limit(samples).collect()
    texts = [bytes(r[0]) if isinstance(r[0], (bytes, bytearray)) else r[0].encode() for r in rows]
    if len(texts) < 50:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # the samples have too little in common
        return b""


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """A response, or a revisit of ``refers_to`` that leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": IDENTICAL if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) + (0 if refers_to else len(payload))),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + (b"" if refers_to else payload) + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str, dictionary: bytes = b"", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` as archives in ``folder`` and return their manifest.

    ``records`` has ``record_id``, ``target_uri``, ``refers_to`` (null for a
    response) and ``payload`` (binary, null as empty). Each task writes files
    of its own. An empty table gives an empty manifest.
    """
    spark = records.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/archives")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(f"{folder}/archives")
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "refers_to", "payload")), strict=True))
        row = next(rows, None)
        while row is not None:
            name, count, size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
            with files.open_output_stream(f"{base}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                while row is not None and size < archive_bytes:
                    record_id, uri, refers_to, payload = (x.as_py() for x in row)
                    frame = packer.compress(encode_record(record_id, uri, refers_to, payload or b"", date))
                    out.write(frame)
                    count, size, row = count + 1, size + len(frame), next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/archives/{name}"], "records": [count], "bytes": [size]})

    columns = records.select("record_id", "target_uri", "refers_to", F.col("payload").cast("binary").alias("payload"))
    return write_and_read(columns.mapInArrow(write, MANIFEST), f"{folder}/manifest")


class _Input:
    """A stream that can give back what was read too far."""

    def __init__(self, stream) -> None:
        self.stream, self.held = stream, b""

    def read(self, size: int) -> bytes:
        while len(self.held) < size and (more := self.stream.read(READ_BYTES)):
            self.held += more
        out, self.held = self.held[:size], self.held[size:]
        return out


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive.

    Takes the dictionary from a leading skippable frame, where it may itself
    be compressed, and passes over other skippable frames. Raises ValueError
    for anything that is not a whole frame.
    """
    source, unpacker, first = _Input(stream), zstandard.ZstdDecompressor(), True
    while head := source.read(4):
        magic = int.from_bytes(head, "little")
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            size = int.from_bytes(source.read(4), "little")
            content = source.read(size)
            if len(content) < size:
                raise ValueError("cut off in a skippable frame")
            if first and magic == DICTIONARY_MAGIC and content:
                if content[:4] == FRAME_MAGIC.to_bytes(4, "little"):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME_MAGIC:
            frame, parts, data = unpacker.decompressobj(), [], head
            try:
                while data and not frame.eof:
                    parts.append(frame.decompress(data))
                    data = b"" if frame.eof else source.read(READ_BYTES)
            except zstandard.ZstdError as error:
                raise ValueError(f"broken frame: {error}") from error
            if not frame.eof:
                raise ValueError("cut off in a frame")
            source.held = frame.unused_data + source.held
            yield b"".join(parts)
        else:
            raise ValueError("no frame where one should begin")
        first = False


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def decode_record(data: bytes) -> dict:
    """Fields of one record; ``fault`` says what is wrong with it, else null."""
    head, end, block = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    fields = _headers(lines)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    out = {"record_id": bare("warc-record-id"), "type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to")}
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if not end or not re.fullmatch(rb"WARC/1\.[01]", version) or missing:
        return out | {"fault": "not a WARC header" + ", without " * bool(missing) + ", ".join(missing)}
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) + 4 != len(block) or not block.endswith(b"\r\n\r\n"):
        return out | {"fault": "the length is not that of the block"}
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    size = _headers(http).get("content-length", str(len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    try:
        out["payload_digest"] = base64.b32decode(digest).hex() or None
    except ValueError:
        return out | {"fault": "the digest is not base 32"}
    if out["type"] != "revisit":
        if not size.isdecimal() or int(size) != len(payload):
            return out | {"fault": "the length is not that of the payload"}
        if digest and digest != _sha1(payload):
            return out | {"fault": "the digest is not that of the payload"}
        out["payload"] = payload
    return out | {"payload_bytes": int(size) if size.isdecimal() else None}


def read_archives(manifest: DataFrame) -> DataFrame:
    """Records of the archives whose ``path`` is listed, one row each.

    A faulty record has its ``fault`` and what fields could be read; where an
    archive's frames are broken, one row with the fault stands for the rest of
    the file. ``payload`` is null for a revisit; its length and digest are
    those of the page it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "record_id", "type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "fault"]
        kinds = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.string()]
        schema = pa.schema(list(zip(names, kinds, strict=True)))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for row in _records(path):
                    rows.append({"path": path} | row)
                    size += len(row.get("payload") or b"") + 500
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = manifest.select("path")
    return paths.repartition(max(1, manifest.count()), "path").mapInArrow(read, RECORD)


def _records(path: str) -> Iterator[dict]:
    files, name = file_system(path)
    with files.open_input_stream(name) as stream:
        try:
            yield from map(decode_record, frames(stream))
        except ValueError as error:
            yield {"fault": str(error)}
