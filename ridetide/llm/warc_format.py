"""Encoder and sequential reader for WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"


class CorruptRecordError(ValueError):
    """A record that is cut off, wrongly framed or does not match its digests."""


@dataclass
class Record:
    """A WARC record and the offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def format_digest(digest: bytes, algorithm: str = "sha1") -> str:
    """Format a digest as a WARC header value."""
    return f"{algorithm}:{base64.b32encode(digest).decode()}"


def encode_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting ``None`` headers and adding the block's digest and length."""
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **framing}.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=6,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt record is yielded with a ``problem`` and no payload, and reading resumes at the next gzip member.
    """
    reader = _GzipMemberReader(stream)
    while reader.open_next():
        record = Record(reader.start)
        try:
            record.headers, block = _read_headers_and_block(reader)
            record.payload = _extract_verified_payload(record.headers, block)
        except (CorruptRecordError, zlib.error) as error:
            record.problem = str(error)
            reader.skip_damage()
        yield record


class _GzipMemberReader:
    """Sequential gzip member reader that decompresses no more than the caller requests."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._compressed = bytearray()
        self._used = 0
        self.start = 0

    def open_next(self) -> bool:
        self._forget(self._used)
        self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        return bool(self._compressed) or self._fetch()

    def read(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` decompressed bytes, or empty bytes at the end of the current member."""
        while not self._inflater.eof:
            if self._used == len(self._compressed) and not self._fetch():
                raise CorruptRecordError("the archive ends inside a record")
            chunk = self._compressed[self._used : self._used + READ_BYTES]
            decompressed = self._inflater.decompress(chunk, min(max_bytes, 1 << 24))
            unconsumed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            self._used += len(chunk) - len(unconsumed)
            if decompressed:
                return decompressed
        return b""

    def skip_damage(self) -> None:
        """Skip to the next member. Decompressing corrupt data can overrun it, so scan from the current member."""
        if self._inflater.eof:
            return
        self._forget(1)
        while (next_offset := self._compressed.find(_GZIP_MAGIC)) < 0:
            self._forget(max(len(self._compressed) - len(_GZIP_MAGIC), 0))
            if not self._fetch():
                next_offset = len(self._compressed)
                break
        self._forget(next_offset)

    def _fetch(self) -> bool:
        chunk = self._stream.read(READ_BYTES)
        self._compressed += chunk
        return bool(chunk)

    def _forget(self, n_bytes: int) -> None:
        del self._compressed[:n_bytes]
        self.start += n_bytes
        self._used = 0


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """The headers, and the block that ``Content-Length`` marks out. Nothing in the block can end it early."""
    buffer = bytearray()
    while _BLANK_LINE not in buffer[-READ_BYTES - len(_BLANK_LINE) :]:
        chunk = reader.read(READ_BYTES)
        if not chunk or len(buffer) > MAX_HEADER_BYTES:
            raise CorruptRecordError("the header has no end")
        buffer += chunk
    header_bytes, _, body = buffer.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes.decode(errors="replace"))

    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise CorruptRecordError("the record has no valid Content-Length")
    size = int(content_length) + len(_BLANK_LINE)
    while len(body) <= size and (chunk := reader.read(size + 1 - len(body))):
        body += chunk
    if len(body) != size or not body.endswith(_BLANK_LINE):
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    return headers, bytes(memoryview(body)[: -len(_BLANK_LINE)])


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the gzip member holds no WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes | None:
    """Verify digests and strip any HTTP header. Revisits have no payload; their payload digest is another record's."""
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in headers:
        return
    label, _, expected = headers[name].partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(f"{name} uses the unknown algorithm {label}")
    digest = hashlib.new(algorithm, content).digest()
    if expected.upper().rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    ):
        raise CorruptRecordError(f"{name} does not match")
