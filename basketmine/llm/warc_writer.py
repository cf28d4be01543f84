"""Write pages as WARC archives readable by :mod:`basketmine.llm.warc`."""

import hashlib
import string
import struct
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, substring, unhex

from basketmine.execution import Lookup
from basketmine.llm.frames import DICTIONARY_MAGIC, SKIPPABLE_MAGIC
from basketmine.llm.sampling import bounded_sample
from basketmine.llm.tasks import Batches, slice_text_batches, utf8
from basketmine.sources.folders import list_names, publishing, rename

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The compression dictionary is trained on prefixes of sampled pages. It only affects file size.
_DICTIONARY_BYTES = 1 << 16
_SAMPLE_PAGES = 1000
_SAMPLE_PAGE_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the lowest ``page_id`` (nulls last) become
    responses and the rest become revisits. A null or empty URL is written as ``about:blank``.
    Records are timestamped with ``date`` (default: now). Files roll over at ``archive_bytes``.
    The directory is published atomically; empty input produces a directory with no records.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select("page_id", "url", utf8("html").alias("payload"))
    dictionary = _train_dictionary(df, timestamp)

    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = df.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("n")
    )
    df = Lookup.of(digest_stats.filter("n > 1").drop("n")).join_to(
        df, ["digest"], "left"
    )

    def build_archives(batches: Batches) -> Batches:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_checksum=True
        ).compress
        frames = bytearray()
        for batch in slice_text_batches(batches, "payload"):
            for row in batch.to_pylist():
                frames += compress(_serialize_record(timestamp, **row))
                if len(frames) >= archive_bytes:
                    yield _build_archive(dictionary, frames)
                    frames.clear()
        if frames:
            yield _build_archive(dictionary, frames)

    # Spark's text sink writes string bytes unchanged, supports any file system and is safe under
    # task retries. Each archive is written as the only row of its file.
    archives = df.drop("digest").mapInArrow(build_archives, "archive binary")
    with publishing(spark, output_dir) as staging_dir:
        writer = archives.selectExpr("string(archive)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(staging_dir, compression="none", lineSep="\n")
        for name in list_names(spark, staging_dir):
            if name.endswith(".txt"):
                rename(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{staging_dir}/{name.removesuffix('.txt')}.warc.zst",
                )


def _train_dictionary(df: DataFrame, timestamp: str) -> bytes:
    """Train a Zstandard dictionary on sampled records. Return empty bytes if there are too few."""
    sample = bounded_sample(df, "page_id", _SAMPLE_PAGES)
    sample = sample.withColumn("payload", substring("payload", 1, _SAMPLE_PAGE_BYTES))
    records = [
        _serialize_record(timestamp, **row) for row in sample.toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archive(dictionary: bytes, frames: bytearray) -> pa.RecordBatch:
    """Build an archive ending in a skippable frame header, so readers skip the sink's newline."""
    dict_frame = zstandard.compress(dictionary)
    header = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dict_frame)) + dict_frame
        if dictionary
        else b""
    )
    trailer = struct.pack("<II", SKIPPABLE_MAGIC[0], 1)
    return pa.record_batch({"archive": [b"".join([header, frames, trailer])]})


def _serialize_record(
    timestamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None = None,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = first_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so revisits can derive it and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
