"""Encode WARC 1.1 records as individual gzip members, and scan for the records that start in a byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

# The two gzip magic bytes, followed by the code for deflate, its only compression method.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
# Maximum size of an uncompressed deflate block. An archive nested in a payload cannot look valid beyond this length.
_STORED_BLOCK_BYTES = 65_535
_FEED_BYTES, _FETCH_BYTES = 1 << 13, 1 << 22


class CorruptArchiveError(ValueError):
    """Raised when an expected WARC record cannot be decoded."""


@dataclass(frozen=True)
class Record:
    """A WARC record with its byte range in the archive. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


class ArchiveScanner:
    """Reads an archive from any offset, keeping one read buffer and one record in memory at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._fetched_at, self._fetched = 0, b""

    def records_starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield each record that starts in the byte range, reading it in full even if it extends past the range.

        Raises ``CorruptArchiveError`` on corrupt data. The next range's scanner would mistake corruption near its start
        for the tail of a record and skip it, so each scanner also validates the bytes following its own last record.
        """
        offset = (
            0
            if start == 0
            else next(filter(self._is_record, self._candidates(start, end)), None)
        )
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            yield record
            offset = record.end
        self._follow(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _FEED_BYTES):
            chunk = self._bytes(
                chunk_start, min(_FEED_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _is_record(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Validate consecutive records until EOF, or far enough to rule out an archive nested in a payload."""
        limit = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < limit:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        content, end = self._inflate(offset)
        header_bytes, _, body = content.partition(_BLANK_LINE)
        lines = _FOLDED_LINE.sub(" ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        block = body.removesuffix(_BLANK_LINE)
        length = re.fullmatch(r"0*(\d+)", headers.get("content-length", ""))
        if not (
            _VERSION.match(content)
            and "warc-type" in headers
            and length
            and length[1] == str(len(block))
        ):
            raise CorruptArchiveError(
                f"the gzip member at byte {offset} is not one WARC record"
            )
        return Record(offset, end, headers, block)

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        output_chunks = []
        position = offset
        while not decompressor.eof:
            if not (chunk := self._bytes(position, _FEED_BYTES)):
                raise CorruptArchiveError(
                    f"the gzip member at byte {offset} is cut off"
                )
            try:
                output_chunks.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no sound gzip member starts at byte {offset}"
                ) from error
            position += len(chunk)
        return b"".join(output_chunks), position - len(decompressor.unused_data)

    def _bytes(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if (
            offset < end
            and not self._fetched_at
            <= offset
            <= end
            <= self._fetched_at + len(self._fetched)
        ):
            self._fetched_at, self._fetched = offset, self._file.read_at(
                _FETCH_BYTES, offset
            )
        return self._fetched[offset - self._fetched_at : end - self._fetched_at]
