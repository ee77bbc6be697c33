"""Tests for WARC round trips, record framing, integrity checks and recovery from corrupt records."""

import gzip
import hashlib
import io
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.errors import PythonException

from ridetide.llm import tables, warc
from ridetide.llm.warc_format import READ_BYTES, encode_gzip_member, read_records
from tests.llm.corpora import make_edge_case_pages, with_conflicting_columns

BLOCKS = [
    b"first",
    Random(1).randbytes(5 * READ_BYTES),
    b"",
    b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08",
    b"0" * 3_000_000,
]
MEMBERS = [encode_gzip_member({"WARC-Type": "resource"}, block) for block in BLOCKS]


def read(archive: bytes):
    return list(read_records(io.BytesIO(archive)))


def corrupt_member(member: bytes, old: bytes, new: bytes) -> bytes:
    """Return a valid gzip member containing a test record deliberately corrupted by replacing `old` with `new`."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_reads_records_with_gzip_member_offsets():
    records = read(b"".join(MEMBERS))
    assert [record.payload for record in records] == BLOCKS
    assert [record.offset for record in records] == [
        len(b"".join(MEMBERS[:i])) for i in range(len(MEMBERS))
    ]


def test_reads_records_lazily():
    stream = io.BytesIO(b"".join(MEMBERS))
    assert next(read_records(stream)).payload == b"first"
    assert stream.tell() == READ_BYTES


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (corrupt_member(MEMBERS[0], b"first", b"fir5t"), "warc-block-digest"),
        (corrupt_member(MEMBERS[0], b"Length: 5", b"Length: 4"), "Content-Length"),
        (corrupt_member(MEMBERS[0], b"Length: 5", b"Length: 6"), "Content-Length"),
        (corrupt_member(MEMBERS[0], b"Length: 5", b"Length: -5"), "Content-Length"),
        (corrupt_member(MEMBERS[0], b"WARC/", b"HTTP/"), "no WARC record"),
        (
            encode_gzip_member({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "warc-payload-digest",
        ),
        (gzip.compress(2 * gzip.decompress(MEMBERS[0])), "Content-Length"),
        (MEMBERS[0][:-8] + b"\0" * 8, "data check"),
        (MEMBERS[0][:40], ""),
        (b"not gzip at all" * 5000, "header check"),
    ],
    ids=range(10),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, problem):
    before, corrupt, after = read(MEMBERS[0] + damaged + MEMBERS[1])
    assert (before.payload, corrupt.payload, after.payload) == (
        BLOCKS[0],
        None,
        BLOCKS[1],
    )
    assert problem in corrupt.problem


def test_reports_truncated_archive():
    assert "ends inside" in read(b"".join(MEMBERS[:2])[:-100])[-1].problem


def test_accepts_hex_digests_and_folded_headers():
    digest = hashlib.sha256(b"body").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{digest}\r\nNote: a\r\n b\r\ncontent-length: 4"
    record = f"{header}\r\n\r\nbody\r\n\r\n"
    (parsed,) = read(gzip.compress(record.encode()))
    assert (parsed.payload, parsed.headers["note"]) == (b"body", "a b")


@pytest.mark.parametrize("handed_over_bytes", [0, warc.MAX_INLINE_BYTES])
def test_round_trip_restores_all_payloads(
    spark, odd_corpus_dir, tmp_path, handed_over_bytes
):
    archive_dir = str(tmp_path / "my archives")
    assert warc.write_archives(
        with_conflicting_columns(tables.pages(spark, odd_corpus_dir)), archive_dir
    ) == len(make_edge_case_pages())
    restored_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, handed_over_bytes=handed_over_bytes)
    )
    actual = Counter((row.page_id, bytes(row.payload)) for row in restored_df.collect())
    assert actual == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in make_edge_case_pages()
    )


def test_small_payloads_are_never_revisits_and_each_record_is_one_gzip_member(
    spark, odd_corpus_dir, tmp_path
):
    warc.write_archives(
        tables.pages(spark, odd_corpus_dir), str(tmp_path), min_revisit_bytes=1
    )
    members = []
    for archive in tmp_path.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    type_counts = Counter(member.split(b"\r\n")[1] for member in members)
    assert type_counts == {b"WARC-Type: response": 7, b"WARC-Type: revisit": 4}
    assert sum("same é".encode() in member for member in members) == 2
    with pytest.raises(FileExistsError):
        warc.write_archives(tables.pages(spark, odd_corpus_dir), str(tmp_path))


def test_corrupt_record_raises_in_strict_mode_and_is_reported_in_lenient_mode(
    spark, tmp_path
):
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member(MEMBERS[0], b"first", b"fir5t") + MEMBERS[0]
    )
    lenient_rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.problem is None for row in lenient_rows] == [False, True]
    with pytest.raises(PythonException, match="does not match"):
        warc.read_archives(spark, str(tmp_path)).collect()
