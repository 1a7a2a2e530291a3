"""Byte codec of one ``.zwi`` block file.

File: ``94 23``, a uint32 compressed length, then one zlib stream. The
inflated block is ``FE``, records, ``D0``. A record is ``DD``, int64
page_id, string title, int64 revision_id, int64 parent_id (-1 for null),
int64 epoch seconds, string sha1, string text, and one byte is_redirect (1
is true). A string is a uint32 byte length and UTF-8 bytes, ``FF FF FF FF``
for null. Integers are little-endian.

These helpers handle one file at a time; Spark runs them on executors over
Arrow batches of files (see :mod:`wikiload.sources.zwi`).
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass, field

MAGIC = b"\x94\x23"
BLOCK_START = 0xFE
RECORD = 0xDD
BLOCK_END = 0xD0
NULL_STRING = 0xFFFFFFFF
HEADER = 6

# zlib settings of .zwi blocks: level 5, largest window, memLevel 9.
ZLIB_LEVEL = 5
ZLIB_WBITS = 15
ZLIB_MEMLEVEL = 9

_I64 = "<q"
_U32 = "<I"


@dataclass
class Decoded:
    """Outcome of decoding one file."""

    status: str
    records: list[tuple] = field(default_factory=list)
    big_endian_header: bool = False
    trailing_bytes: int = 0
    no_end_tag: bool = False


class _Short(Exception):
    pass


def _string(buf: bytes, pos: int) -> tuple[str | None, int]:
    if pos + 4 > len(buf):
        raise _Short
    (n,) = struct.unpack_from(_U32, buf, pos)
    pos += 4
    if n == NULL_STRING:
        return None, pos
    if pos + n > len(buf):
        raise _Short
    return buf[pos : pos + n].decode("utf-8", errors="replace"), pos + n


def _int(buf: bytes, pos: int) -> tuple[int, int]:
    if pos + 8 > len(buf):
        raise _Short
    return struct.unpack_from(_I64, buf, pos)[0], pos + 8


def decode(content: bytes) -> Decoded:
    """Check the framing of one file and decode its records.

    Records are tuples ``(page_id, title, revision_id, parent_id,
    epoch_seconds, sha1, revision_text, is_redirect)`` with null parent and
    strings already mapped to ``None``. Statuses, first that applies:
    ``bad_magic``, ``truncated``, ``no_block_start``, ``unknown_tag``,
    ``ok``. The length header is read in the byte order that matches the
    file size, else little-endian; bytes after the declared stream are
    ignored.
    """
    size = len(content)
    big_endian, trailing = False, 0
    if size >= HEADER:
        little = struct.unpack_from("<I", content, 2)[0]
        big = struct.unpack_from(">I", content, 2)[0]
        big_endian = little != size - HEADER and big == size - HEADER
        declared = big if big_endian else little
        trailing = max(size - HEADER - declared, 0)
    if size < 2 or content[:2] != MAGIC:
        return Decoded("bad_magic", big_endian_header=big_endian, trailing_bytes=trailing)
    if size < HEADER:
        return Decoded("truncated")
    stream = content[HEADER : HEADER + declared]
    inflater = zlib.decompressobj(ZLIB_WBITS)
    try:
        block = inflater.decompress(stream)
    except zlib.error:
        return Decoded("truncated", big_endian_header=big_endian, trailing_bytes=trailing)
    if not inflater.eof:
        return Decoded("truncated", big_endian_header=big_endian, trailing_bytes=trailing)
    if not block or block[0] != BLOCK_START:
        return Decoded("no_block_start", big_endian_header=big_endian, trailing_bytes=trailing)
    records = []
    pos = 1
    ended = False
    try:
        while pos < len(block):
            tag = block[pos]
            pos += 1
            if tag == BLOCK_END:
                if pos < len(block):
                    raise _Short  # data after the end would be lost
                ended = True
                break
            if tag != RECORD:
                raise _Short
            page_id, pos = _int(block, pos)
            title, pos = _string(block, pos)
            revision_id, pos = _int(block, pos)
            parent_id, pos = _int(block, pos)
            seconds, pos = _int(block, pos)
            sha1, pos = _string(block, pos)
            text, pos = _string(block, pos)
            if pos >= len(block):
                raise _Short
            flag = block[pos] == 1
            pos += 1
            records.append((page_id, title, revision_id, None if parent_id == -1 else parent_id, seconds, sha1, text, flag))
    except _Short:
        return Decoded("unknown_tag", big_endian_header=big_endian, trailing_bytes=trailing)
    return Decoded("ok", records, big_endian, trailing, not ended)


def _put_string(out: bytearray, value: str | None) -> None:
    if value is None:
        out += struct.pack(_U32, NULL_STRING)
    else:
        data = value.encode("utf-8")
        out += struct.pack(_U32, len(data))
        out += data


def encode_block(records) -> bytes:
    """Inflated block bytes for records in the tuple order of :func:`decode`."""
    out = bytearray([BLOCK_START])
    for page_id, title, revision_id, parent_id, seconds, sha1, text, flag in records:
        out.append(RECORD)
        out += struct.pack(_I64, page_id)
        _put_string(out, title)
        out += struct.pack(_I64, revision_id)
        out += struct.pack(_I64, -1 if parent_id is None else parent_id)
        out += struct.pack(_I64, seconds)
        _put_string(out, sha1)
        _put_string(out, text)
        out.append(1 if flag else 0)
    out.append(BLOCK_END)
    return bytes(out)


def encode_file(records) -> bytes:
    """Whole file bytes: magic, little-endian length, zlib stream."""
    deflater = zlib.compressobj(ZLIB_LEVEL, zlib.DEFLATED, ZLIB_WBITS, ZLIB_MEMLEVEL)
    stream = deflater.compress(encode_block(records)) + deflater.flush()
    return MAGIC + struct.pack(_U32, len(stream)) + stream
