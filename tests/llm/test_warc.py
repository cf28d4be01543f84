"""Test WARC round trips, compatibility with other writers, and handling of simulated corruption."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from basketmine.execution import create_literal_table
from basketmine.llm import warc
from basketmine.llm.frames import ArchiveError, FrameFile, Split
from basketmine.llm.warc import build_page_index, read_records
from basketmine.llm.warc_writer import write_archives
from tests.helpers import assert_rows
from tests.llm.corpus import prose, hypothesis_settings, with_conflicting_columns

RECORD_HEADER = (
    "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    "WARC-Date: 2025-01-01T00:00:00Z\r\nwarc-target-uri: http://example.com/\r\n"
    "X-Note: folded\r\n\tline\r\nContent-Length: 5\r\n"
    f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(b'hello').digest()).decode()}\r\n\r\n"
)
RECORD = f"{RECORD_HEADER}hello\r\n\r\n".encode()
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_conflicting_columns(create_literal_table(spark, rows, schema))


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_archive_records(spark, tmp_path, archive: bytes, **options) -> list:
    (tmp_path / "crawl.warc.zst").write_bytes(archive)
    return read_records(spark, str(tmp_path), **options).collect()


def test_pages_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", f"<p>{prose(n, 150)}</p>") for n in range(400)
    ]
    write_archives(
        make_pages_df(spark, rows), str(tmp_path / "out"), archive_bytes=20_000
    )
    files = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    assert len(files) > 6 and all(
        file.startswith(b"\x5d\x2a\x4d\x18") for file in files
    )
    actual_df = read_records(spark, str(tmp_path / "out")).selectExpr(
        "int(headers['warc-page-id'])", "headers['warc-target-uri']", "string(payload)"
    )
    assert_rows(actual_df, rows)

    n_records = 0
    for file in files:
        dictionary = zstandard.decompress(
            file[8 : 8 + int.from_bytes(file[4:8], "little")]
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        content = decompressor.stream_reader(file, read_across_frames=True).read()
        n_records += content.count(b"WARC/1.1\r\n")
    assert n_records == 400


def test_revisit_records_refer_to_min_page_id_and_edge_cases_round_trip(
    spark, tmp_path, any_plan
):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00" * 20
    expected = [
        *[(n, duplicate_html, "revisit", -2) for n in (None, 5, 5, *range(20, 60))],
        *[
            (n, html, "response", None)
            for n, html in [(-2, duplicate_html), (-2, duplicate_html), (6, short_html)]
        ],
        *[
            (n, html, "response", None)
            for n, html in [(7, short_html), (8, None), (9, "")]
        ],
        *[
            (n, html, "response", None)
            for n, html in [(None, warc_like_html), (10, prose(0, 450_000))]
        ],
    ]
    urls = [None, "", "http://example.com/a b\r\nContent-Length: 0"]
    pages_df = make_pages_df(
        spark, [(row[0], urls[n % 3], row[1]) for n, row in enumerate(expected)]
    )
    write_archives(pages_df, str(tmp_path / "out"))
    payloads = [(n, (html or "").encode(), rest) for n, html, *rest in expected]
    assert_rows(
        build_page_index(read_records(spark, str(tmp_path / "out"))).drop("url"),
        [
            (n, len(data), hashlib.sha256(data).hexdigest(), *rest)
            for n, data, rest in payloads
        ],
    )


def test_empty_input_writes_archive_without_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert build_page_index(read_records(spark, str(tmp_path / "out"))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path / "out"))


def test_reads_uncompressed_dictionary_extension_frames_and_unsized_frames(
    spark, tmp_path
):
    dictionary = zstandard.ZstdCompressionDict(RECORD_HEADER.encode())
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(RECORD)
    dict_frame = make_skippable_frame(0x184D2A5D, RECORD_HEADER.encode())
    extension_frame = make_skippable_frame(0x184D2A51, ZSTD_FRAME)
    first, second = read_archive_records(
        spark, tmp_path, dict_frame + frame + extension_frame + frame
    )
    assert (first.offset, second.offset) == (
        len(dict_frame),
        len(dict_frame + frame + extension_frame),
    )
    assert (second.payload, second.headers["x-note"]) == (b"hello", "folded line")
    assert read_archive_records(spark, tmp_path, frame)[0].error


def test_reports_each_validation_error_and_continues_reading(spark, tmp_path):
    corruptions = {
        "does not start with": (b"WARC/1.0", b"WARC/9"),
        "warc-record-id is missing": (b"WARC-Record-ID", b"Other"),
        "warc-target-uri is missing": (b"warc-target-uri", b"Other"),
        "warc-profile is missing": (b"resource", b"revisit"),
        "warc-date is not a date": (b"2025-01", b"2025-13"),
        "content-length is repeated": (b"X-Note", b"Content-Length"),
        "not a field": (b"X-Note:", b"X Note"),
        "not a number": (b"Length: 5", b"Length: -5"),
        "is 6, but the block has 5": (b"Length: 5", b"Length: 6"),
        "warc-block-digest does not match": (b"hello", b"jello"),
        "two line breaks": (b"hello\r\n", b"hello"),
        "header does not end": (b"\r\n\r\n", b"\r\n"),
        "more than 1000 bytes": (b"hello", b"hello" * 1000),
    }
    frames = {
        error: zstandard.compress(RECORD.replace(*edit))
        for error, edit in corruptions.items()
    }
    frames |= {"not a Zstandard frame": b"junk", "checksum": ZSTD_FRAME[:-4] + bytes(4)}
    archive = ZSTD_FRAME.join([*frames.values(), ZSTD_FRAME[:-9]])
    rows = read_archive_records(spark, tmp_path, archive, max_record_bytes=1000)
    assert [row.payload for row in rows[1::2]] == [b"hello"] * len(frames)
    for row, error in zip(rows[::2], [*frames, "cut off"], strict=True):
        assert error in row.error and row.payload is None
    with pytest.raises(ArchiveError, match="faulty records"):
        build_page_index(read_records(spark, str(tmp_path)))


def make_archive_with_dictionary(dictionary: bytes, n_records: int) -> bytes:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    frame = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True).compress(
        RECORD
    )
    return make_skippable_frame(0x184D2A5D, dictionary) + frame * n_records


# Random bytes are incompressible, so the inner frame is stored verbatim in the outer frame.
NESTED_FRAME = zstandard.compress(random.Random(0).randbytes(9000) + ZSTD_FRAME)
ARCHIVE_FRAGMENTS = [
    ZSTD_FRAME,
    NESTED_FRAME,
    b"junk",
    ZSTD_FRAME[:-4] + bytes(4),
    make_archive_with_dictionary(RECORD_HEADER.encode(), 2),
]


@hypothesis_settings
@given(st.lists(st.sampled_from(ARCHIVE_FRAGMENTS), max_size=12), st.integers(1, 2000))
def test_splits_yield_same_frames_and_errors_as_whole_file(fragments, split_bytes):
    def read_splits(splits):
        return [
            (offset, str(content))
            for split in splits
            for offset, content in frame_file.contents(split)
        ]

    frame_file = FrameFile(io.BytesIO(ZSTD_FRAME.join(fragments)), 1 << 20)
    assert read_splits(list(frame_file.splits(split_bytes))) == read_splits(
        [Split(0, frame_file.size)]
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    assert ZSTD_FRAME in NESTED_FRAME
    archive = (
        make_archive_with_dictionary(RECORD_HEADER.encode(), 150)
        + NESTED_FRAME
        + make_archive_with_dictionary(RECORD[40:], 150)
    )
    (tmp_path / "large 100% #1.warc.zst").write_bytes(archive)
    (tmp_path / "small.warc.zst").write_bytes(ZSTD_FRAME)
    unsplit_rows = (
        read_records(spark, str(tmp_path)).orderBy("path", "offset").collect()
    )
    split_df = read_records(spark, str(tmp_path), split_bytes=2000)
    assert sum(row.payload == b"hello" for row in unsplit_rows) == 301
    assert split_df.orderBy("path", "offset").collect() == unsplit_rows
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_reads_file_larger_than_2gb(spark, tmp_path):
    with open(tmp_path / "sparse.warc.zst", "wb") as file:
        file.write(ZSTD_FRAME + struct.pack("<II", 0x184D2A50, 3 << 30))
        last_offset = file.seek(3 << 30, io.SEEK_CUR)
        file.write(ZSTD_FRAME)
    rows = read_records(spark, str(tmp_path)).select("offset", "payload").collect()
    assert sorted(map(tuple, rows)) == [(0, b"hello"), (last_offset, b"hello")]


def test_falls_back_to_whole_file_read_when_only_spark_can_open_path(
    spark, tmp_path, monkeypatch
):
    original_open = warc._open
    monkeypatch.setattr(warc, "_open", lambda path: original_open(f"unknown{path}"))
    rows = read_archive_records(spark, tmp_path, ZSTD_FRAME * 3, split_bytes=10)
    assert [row.payload for row in rows] == [b"hello"] * 3
