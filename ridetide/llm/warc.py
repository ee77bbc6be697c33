"""Spark source and sink for web archives. Each task reads or writes whole ``.warc.gz`` files sequentially."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ridetide.llm.sieve import with_bloom_match
from ridetide.llm.tables import save_result, working_tables
from ridetide.llm.warc_format import (
    CorruptRecordError,
    Record,
    encode_gzip_member,
    format_digest,
    read_records,
)
from ridetide.sources.files import SUCCESS_MARKER, Folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

# Spark loads archives up to this size inline, from any storage it supports. Tasks stream larger archives directly.
MAX_INLINE_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    ``response`` and the rest become ``revisit`` records. Pages tied for the smallest id are all responses, duplicate
    rows share a record id, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded.

    Each task writes a temporary file and renames it on completion, so a retry replaces the archive instead of
    duplicating it. Executors access the folder through an Arrow filesystem: a shared disk, HDFS, S3 or GCS.
    """
    target = Folder(pages.sparkSession, folder)
    if target.find("*"):
        raise FileExistsError(f"{target.path} is not empty")
    target.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    with working_tables() as save:
        first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
            "first"
        )
        eligible_pages = hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        groups = eligible_pages.groupBy("sha1").agg(first_page, F.count("*").alias("n"))
        first_page_columns = [
            F.col("first.page_id").alias("first_id"),
            F.col("first.url").alias("first_url"),
        ]
        duplicate_digests = save(
            groups.where(F.col("n") > 1).select("sha1", *first_page_columns)
        )

        # Pages the Bloom filter rules out as duplicates skip the join and are written directly from the scan.
        flagged = with_bloom_match(
            hashed_pages, duplicate_digests, ["sha1"], "may_repeat"
        )
        candidates = flagged.where("may_repeat").join(duplicate_digests, "sha1", "left")
        entries = candidates.unionByName(
            flagged.where(~F.col("may_repeat")), allowMissingColumns=True
        )
        counts = entries.mapInArrow(
            partial(_write_archive, folder=target.path, date=date), "records long"
        )
        n_written = counts.agg(F.sum("records")).first()[0] or 0
    target.mark(SUCCESS_MARKER)
    return n_written


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    handed_over_bytes: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Read every record of the ``.warc.gz`` files under a path, verifying its framing and digests.

    A corrupt record fails the job if ``strict``. Otherwise it produces a row with a ``problem`` and no payload, and
    the rest of its archive is still read. Revisits have no payload until ``resolve_revisits`` adds it.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    small_files = files.where(F.col("length") <= handed_over_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > handed_over_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    return small_files.union(large_files).mapInArrow(
        partial(_read_archives, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, shared: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``shared`` columns from the referenced response, whose page id is added as ``refers_to``.

    These columns are null when the referenced response is missing from ``records``.
    """
    records = save_result(records)
    shared = list(shared)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.where(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals = responses.select("record_id", "page_id", *shared).toDF(
        "refers_to_record", "refers_to", *shared
    )
    revisits = records.where(is_revisit).drop(*shared)
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = revisits.join(save_result(referenced), "refers_to_record", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for offset in range(0, len(batch), 64)
        for page in batch.slice(offset, 64).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    filesystem, root = _resolve_filesystem(folder)
    name = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for count, page in enumerate(chain([first_page], pages), 1):
            archive.write(_encode_page_record(page, date))
    filesystem.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"records": [count]})


def _encode_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if page["first_id"] in (None, page["page_id"]):
        return encode_gzip_member(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(page["first_id"], page["first_url"], page["sha1"]),
        "WARC-Refers-To-Target-URI": _target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_gzip_member(headers | revisit_headers, http_header)


def _record_id(page_id: int | None, url: str | None, sha1: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha1.hex()} {_target_uri(url)}')}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as stream:
                for record in read_records(stream):
                    if strict and record.problem:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "page_id": (
            int(get_header("page-id"))
            if re.fullmatch(r"-?[0-9]+", get_header("page-id", ""))
            else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
        "problem": record.problem,
    }


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_stream(
        file_path, compression=None, buffer_size=1 << 22
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified Hadoop path, which is unescaped and may use s3a or s3n."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@")
    )
