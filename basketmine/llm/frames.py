"""Split Zstandard files (RFC 8878) at frame boundaries and decompress them frame by frame.

A file may start with a skippable frame containing a compression dictionary, which may itself be
compressed. All other frames are either data frames or skippable frames that readers ignore.
"""

import io
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, skippable frames and dictionary frames.
_DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_DATA_MAGIC_BYTES = _DATA_MAGIC.to_bytes(4, "little")
_MAX_HEADER_BYTES = 18
_SEARCH_BYTES = 1 << 16


class ArchiveError(ValueError):
    """Error for a malformed frame or record."""


class Split(NamedTuple):
    """The frames starting within a byte range, and the offset of the last preceding dictionary."""

    start: int
    end: int
    dictionary: int | None = None


class FrameFile:
    """Reader for a seekable Zstandard file that holds only one frame in memory at a time."""

    def __init__(self, file: BinaryIO, max_bytes: int):
        self._file, self._max_bytes = file, max_bytes
        self.size = file.seek(0, io.SEEK_END)

    def splits(self, split_bytes: int) -> Iterator[Split]:
        """Yield frame-aligned splits of roughly ``split_bytes`` without decompressing any frames.

        Boundaries are computed from frame lengths. Scanning for the magic number instead would
        mistake an archive nested inside a record for records of the outer archive.
        """
        split = Split(0, self.size)
        dictionary_offset = None
        end = 0
        while (start := end) < self.size:
            try:
                end = self._frame_end(start)
            except (ArchiveError, zstandard.ZstdError):
                end = self._next_data_frame(start)
                continue
            if start - split.start >= split_bytes:
                yield split._replace(end=start)
                split = Split(start, self.size, dictionary_offset)
            if self._number(start, 4) == DICTIONARY_MAGIC:
                dictionary_offset = start
        yield split

    def contents(self, split: Split) -> Iterator[tuple[int, bytes | ArchiveError]]:
        """Yield ``(offset, content)`` per data frame, or ``(offset, error)`` per invalid frame."""
        decoder = zstandard.ZstdDecompressor()
        end = split.start
        if split.dictionary is not None:
            # A corrupt dictionary is reported by the split that contains it.
            with suppress(ArchiveError, zstandard.ZstdError):
                decoder = self._decoder(split.dictionary)
        while (start := end) < split.end:
            try:
                end, magic = self._frame_end(start), self._number(start, 4)
                if magic == _DATA_MAGIC:
                    yield start, self._unpack(decoder, self._frame(start, end))
                elif magic == DICTIONARY_MAGIC:
                    decoder = self._decoder(start)
            except (ArchiveError, zstandard.ZstdError) as error:
                yield start, ArchiveError(str(error))
                # A corrupt frame's length is unreliable, so scan for the next data frame.
                if end == start or isinstance(error, zstandard.ZstdError):
                    end = self._next_data_frame(start)

    def _read(self, start: int, n_bytes: int) -> bytes:
        self._file.seek(min(start, self.size))
        return self._file.read(n_bytes)

    def _number(self, start: int, n_bytes: int) -> int:
        return int.from_bytes(self._read(start, n_bytes), "little")

    def _next_data_frame(self, after_offset: int) -> int:
        for start in range(after_offset + 1, self.size, _SEARCH_BYTES):
            index = self._read(start, _SEARCH_BYTES + len(_DATA_MAGIC_BYTES)).find(
                _DATA_MAGIC_BYTES
            )
            if index >= 0:
                return start + index
        return self.size

    def _frame_end(self, start: int) -> int:
        """Return the end offset of the frame at ``start``, using its frame or block headers."""
        header = self._read(start, _MAX_HEADER_BYTES)
        if int.from_bytes(header[:4], "little") in SKIPPABLE_MAGIC:
            end = start + 8 + int.from_bytes(header[4:8], "little")
        elif header.startswith(_DATA_MAGIC_BYTES):
            end = start + zstandard.frame_header_size(header)
            is_last = False
            while not is_last and end <= self.size:
                block_header = self._number(end, 3)
                is_last = block_header & 1
                is_rle = block_header >> 1 & 3 == 1
                size = block_header >> 3
                end += 3 + (1 if is_rle else size)
            end += 4 * zstandard.get_frame_parameters(header).has_checksum
        else:
            raise ArchiveError("not a Zstandard frame")
        if end > self.size:
            raise ArchiveError("the frame is cut off")
        return end

    def _frame(self, start: int, end: int) -> bytes:
        # This margin is well above the overhead added to incompressible data.
        if end - start > self._max_bytes + self._max_bytes // 64 + 1024:
            raise ArchiveError(f"the frame holds more than {self._max_bytes} bytes")
        return self._read(start, end - start)

    def _unpack(self, decoder: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
        if zstandard.frame_content_size(frame) > self._max_bytes:
            raise ArchiveError(f"the frame holds more than {self._max_bytes} bytes")
        return decoder.decompress(frame, max_output_size=self._max_bytes)

    def _decoder(self, start: int) -> zstandard.ZstdDecompressor:
        dictionary = self._frame(start + 8, self._frame_end(start))
        if dictionary.startswith(_DATA_MAGIC_BYTES):
            dictionary = self._unpack(zstandard.ZstdDecompressor(), dictionary)
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
