"""Read web archives (WARC, ISO 28500) compressed with one Zstandard frame per record."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from basketmine.execution import Lookup, materialize_with_metrics
from basketmine.llm.frames import ArchiveError, FrameFile, Split
from basketmine.llm.tasks import SLICE_BYTES, Batches

# Header fields required on every record, and additional fields required per record type.
_MANDATORY = ("warc-record-id", "warc-type", "warc-date", "content-length")
_MANDATORY_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": (
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ),
}
_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_FOLD = re.compile(r"\r\n[ \t]+")
_HADOOP_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)", re.DOTALL)
_RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_records(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Read all ``*.warc.zst`` files under ``path`` into a DataFrame with one row per record.

    Each row has the file ``path``, frame ``offset``, ``record_type``, ``headers`` with lowercase
    names, and ``payload`` (the block without its HTTP headers). A frame that is corrupt, fails
    header, length or digest validation, or decompresses to more than ``max_record_bytes`` yields
    an ``error`` instead of a record, and reading resumes at the next frame. Empty files yield no rows.

    Files larger than ``split_bytes`` are split across tasks that each hold one record at a time,
    so file size is unlimited. Spark cannot read a byte range of a binary file, so these tasks use
    Arrow. If Arrow cannot access the file system, files are read whole, up to Spark's 2 GB limit.
    """
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options)
    is_large = col("length") > split_bytes
    large_paths = files.where(is_large).select("path")
    sample_path = large_paths.agg(F.min("path")).first()[0]
    if sample_path is None or not _can_open(sample_path):
        return _read_whole_files(files, max_record_bytes)
    small_file_records = _read_whole_files(files.where(~is_large), max_record_bytes)
    return small_file_records.union(
        _read_in_splits(large_paths, max_record_bytes, split_bytes)
    )


def _read_whole_files(files: DataFrame, max_bytes: int) -> DataFrame:
    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                frames = FrameFile(io.BytesIO(content.as_py()), max_bytes)
                yield from _record_batches(path, frames.contents(Split(0, frames.size)))

    return files.select("path", "content").mapInArrow(
        read_files, from_arrow_schema(_RECORD)
    )


def _read_in_splits(paths: DataFrame, max_bytes: int, split_bytes: int) -> DataFrame:
    def plan_splits(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open(path) as file:
                splits = list(FrameFile(file, max_bytes).splits(split_bytes))
            bounds = [pa.array(column, pa.int64()) for column in zip(*splits)]
            yield pa.record_batch(
                [[path] * len(splits), *bounds], ["path", *Split._fields]
            )

    def read_splits(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open(path := row.pop("path")) as file:
                yield from _record_batches(
                    path, FrameFile(file, max_bytes).contents(Split(**row))
                )

    splits = paths.mapInArrow(
        plan_splits, "path string, start bigint, end bigint, dictionary bigint"
    )
    splits, metrics = materialize_with_metrics(splits, n="count(*)")
    partitioned_splits = splits.repartitionByRange(metrics["n"], "path", "start")
    return partitioned_splits.mapInArrow(read_splits, from_arrow_schema(_RECORD))


def _open(path: str) -> BinaryIO:
    """Open a Hadoop path string, which, unlike a URI, is not percent-encoded."""
    scheme, authority, file_path = _HADOOP_PATH.fullmatch(path).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, location = FileSystem.from_uri(
        f"{scheme}://{authority}{quote(file_path)}"
    )
    return io.BufferedReader(file_system.open_input_file(location), SLICE_BYTES)


def _can_open(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _record_batches(
    path: str, contents: Iterable[tuple[int, bytes | ArchiveError]]
) -> Batches:
    rows, n_bytes = [], 0
    for offset, content in contents:
        rows.append({"path": path, "offset": offset, **_try_parse_record(content)})
        n_bytes += 1024 + len(rows[-1].get("payload", b""))
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _try_parse_record(content: bytes | ArchiveError) -> dict:
    try:
        return (
            _parse_record(content)
            if isinstance(content, bytes)
            else {"error": str(content)}
        )
    except ArchiveError as error:
        return {"error": str(error)}


def _parse_record(record: bytes) -> dict:
    header_bytes, separator, body = record.partition(b"\r\n\r\n")
    if not separator:
        raise ArchiveError("the header does not end")
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    if not body.endswith(b"\r\n\r\n"):
        raise ArchiveError("the record does not end with two line breaks")
    block = payload = body[:-4]
    if not re.fullmatch(r"[0-9]{1,18}", length := headers["content-length"]):
        raise ArchiveError("content-length is not a number")
    if int(length) != len(block):
        raise ArchiveError(
            f"content-length is {length}, but the block has {len(block)} bytes"
        )
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    _verify_digest(headers, "warc-block-digest", block)
    # For revisit and segmented records, the payload digest covers content stored in other records.
    if headers["warc-type"] != "revisit" and "warc-segment-number" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return {"record_type": headers["warc-type"], "headers": headers, "payload": payload}


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = _FOLD.sub(" ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not start with WARC/1.0 or WARC/1.1")
    headers = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise ArchiveError("a header line is not a field")
        name, value = field[1].lower(), field[2].strip()
        if name in headers and name in _MANDATORY:
            raise ArchiveError(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _MANDATORY + _MANDATORY_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise ArchiveError(f"{name} is missing")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise ArchiveError("warc-date is not a date") from None
    return headers


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    """Verify content against an ``algorithm:value`` digest header (hex or Base32), if present."""
    algorithm, _, expected = (
        headers.get(name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise ArchiveError(f"{name} does not match")


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record from :func:`read_records`.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (size and SHA-256 of the payload
    as read), ``record_type``, ``refers_to`` and ``url``. A revisit takes its payload columns and
    ``refers_to`` page ID from the original response, or nulls if that response is missing.
    Raises ``ArchiveError`` if any record has an error.
    """
    summaries = records.selectExpr(
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "headers['warc-target-uri'] AS url",
        "headers[IF(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
        "concat(path, ' at ', offset, ': ', error) AS error",
    )
    summaries, metrics = materialize_with_metrics(
        summaries, n_errors="count(error)", example="min(error)"
    )
    if metrics["n_errors"]:
        raise ArchiveError(
            f"{metrics['n_errors']} faulty records, such as {metrics['example']}"
        )
    responses = summaries.where("record_type = 'response'")
    revisits = summaries.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_responses = responses.join(
        revisits.select("response_id").distinct(), "response_id"
    )
    originals = referenced_responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).dropDuplicates(["response_id"])
    resolved_revisits = Lookup.of(originals).join_to(revisits, ["response_id"], "left")
    pages = resolved_revisits.unionByName(responses.withColumn("refers_to", lit(None)))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
