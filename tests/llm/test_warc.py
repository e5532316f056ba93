import gzip
import hashlib
from random import Random

import pyarrow as pa
import pytest

from assayline.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from assayline.llm.warc_records import (
    ArchiveScanner,
    CorruptArchiveError,
    encode_record,
)
from tests.llm.corpora import PAGE_SCHEMA, prose, with_clashing_columns
from tests.support import assert_rows_equal, parse_utc, make_df

CAPTURED_AT = parse_utc("2026-01-02T03:04:05")


def make_archive(blocks, level=6):
    return b"".join(
        encode_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, split_bytes):
    scanner = ArchiveScanner(pa.BufferReader(data))
    return [
        record.block
        for offset in range(0, len(data), split_bytes)
        for record in scanner.records_starting_in(offset, offset + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 2, 37, 10_000])
def test_each_record_is_read_by_exactly_one_split(size):
    blocks = [
        b"",
        *[Random(seed).randbytes(seed * 9) for seed in range(20)],
        b"\r\n\r\n",
    ]
    assert read_in_ranges(make_archive(blocks), size) == blocks


@pytest.mark.parametrize("size", [50, 40_000])
def test_nested_gzip_and_warc_payloads_are_not_parsed_as_records(size):
    # Synthetic payloads that mimic records; with compression disabled they appear verbatim in the archive.
    nested_archive = make_archive(
        [Random(seed).randbytes(size // 10) for seed in range(40)]
    )
    blocks = [
        b"\x1f\x8b\x08" * 30,
        gzip.compress(b"no record"),
        nested_archive,
        b"last",
    ]
    assert read_in_ranges(make_archive(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [300, 100_000, 10**6])
@pytest.mark.parametrize("place", [0, 100_500, -5])
def test_corrupt_archive_raises(size, place):
    # Deliberately corrupt one byte of the archive.
    data = bytearray(make_archive([Random(seed).randbytes(9000) for seed in range(30)]))
    data[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(bytes(data), size)


def test_round_trip_preserves_pages(spark, tmp_path):
    pages = [(seed, f"https://site.example/{seed}", prose(seed)) for seed in range(40)]
    pages += [(40, "https://site.example/é", "\r\n\r\n😀\x00" + prose(1, 200_000))]
    output_dir = str(tmp_path / "my 100% archives")
    written_df = write_warc(
        with_clashing_columns(make_df(spark, pages, PAGE_SCHEMA), "date"),
        output_dir,
        CAPTURED_AT,
    )
    assert all(
        gzip.open(path).read().startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*/*")
    )
    expected = [
        (str(page_id), url, html.encode(), "2026-01-02T03:04:05Z")
        for page_id, url, html in pages
    ]
    for archives_df, split_bytes in (
        (written_df, 20_000),
        (list_archives(spark, output_dir), 1 << 20),
    ):
        assert_rows_equal(
            read_warc(archives_df, split_bytes).select(
                "page_id", "url", "payload", "date"
            ),
            expected,
        )


def test_deduplicates_large_payloads(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (page_id, "a b\r\nWARC-Type: x", large_html)
        for page_id in (*range(300), 299, 7, None)
    ]
    pages += [
        (400, None, small_html),
        (401, None, small_html),
        (402, None, None),
        (403, "", ""),
    ]
    records_df = read_warc(
        write_warc(make_df(spark, pages, PAGE_SCHEMA), str(tmp_path), CAPTURED_AT)
    )
    assert {row.url for row in records_df.collect()} == {
        "a%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    }
    assert records_df.filter("length(payload) = 1000").count() == 2

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 299
        type_and_reference = ("revisit", 299) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert_rows_equal(
        resolve_revisits(records_df),
        [make_expected_row(page_id, html) for page_id, _, html in pages],
    )


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    archives_df = write_warc(
        make_df(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert (
        archives_df.count() == 0
        and resolve_revisits(read_warc(archives_df)).count() == 0
    )
