"""Tests for WARC round trips and recovery from corrupt archives. All pages and corruption are synthetic."""

import gzip
from datetime import UTC, datetime
from io import BytesIO

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.records import make_df, values
from tillbook.llm.warc import extract_pages, read_archives, write_archives
from tillbook.llm.warc_format import (
    GZIP_MAGIC,
    READ_CHUNK_BYTES,
    Gap,
    Record,
    build_record,
    gzip_member,
    recover_records,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 15, tzinfo=UTC)

# Each payload contains bytes that look like the start of a gzip member and of a WARC record.
PAYLOADS = [
    b"%d WARC/1.0\r\nno: record\r\n\r\n%s" % (n, GZIP_MAGIC) * 3 for n in range(6)
]


def record(payload: bytes) -> bytes:
    return build_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x>", "WARC-Date": "2025"},
        payload,
    )


@pytest.mark.parametrize("wrap", [bytes, gzip_member], ids=["plain", "gzip"])
@given(
    place=st.floats(0, 1), removed=st.integers(0, 400), inserted=st.binary(max_size=20)
)
def test_recovers_all_intact_records_and_accounts_for_every_byte(
    wrap, place, removed, inserted
):
    parts = [wrap(record(payload)) for payload in PAYLOADS]
    archive = b"".join(parts)
    start = int(place * len(archive))
    damaged = archive[:start] + inserted + archive[start + removed :]
    entries = list(recover_records(BytesIO(damaged)))
    recovered = {entry.payload for entry in entries if isinstance(entry, Record)}
    assert (
        {payload for payload, part in zip(PAYLOADS, parts) if part in damaged}
        <= recovered
        <= set(PAYLOADS)
    )
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(damaged),
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"stray bytes", "no version line"),
        (b"x" * (READ_CHUNK_BYTES - 3), "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "digest mismatch"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 99999"),
            "wrong content length",
        ),
        (record(b"abc").replace(b"WARC-Date", b"Some-Date"), "missing mandatory field"),
        (record(b"abc")[:50], "malformed header"),
        (gzip_member(record(b"abc"))[:-6] + b"wrong!", "corrupt gzip member"),
        (gzip_member(b"sound member, but no record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    valid = record(b"sound")
    before, gap, after = recover_records(BytesIO(valid + damaged + valid))
    assert (
        gap == Gap(len(valid), len(valid + damaged), reason)
        and before.payload == after.payload == b"sound"
    )


def test_reads_single_member_gzip_and_folded_headers():
    folded = record(b"one").replace(b"WARC-Date: 2025", b"warc-date:\r\n\t2025")
    entries = list(recover_records(BytesIO(gzip.compress(folded + record(b"two")))))
    assert [(entry.fields["warc-date"], entry.payload) for entry in entries] == [
        ("2025", b"one"),
        ("2025", b"two"),
    ]


def test_pages_round_trip_through_standard_gzip_files(spark, tmp_path):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\n\0"
    large_html = "large " * 3_000_000
    rows = [
        (1, "http://example.test/a b\r\nWARC-Type: x", edge_case_html),
        (2, "u", "same"),
        (2, "u", "same"),
        (3, None, "same"),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", large_html),
        (None, "u", "same"),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)),
        str(archive_dir),
        CAPTURED_AT,
        min_revisit_bytes=1,
    )
    entries_df = read_archives(spark, str(archive_dir))
    pages_df = extract_pages(entries_df)
    assert entries_df.count() == len(rows)
    assert values(
        pages_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "string(payload)",
    ) == [
        (None, "response", None, 4, "same"),
        (1, "response", None, len(edge_case_html.encode()), edge_case_html),
        (2, "revisit", 3, 4, None),
        (2, "revisit", 3, 4, None),
        (3, "response", None, 4, "same"),
        (4, "response", None, 0, ""),
        (5, "response", None, 0, ""),
        (6, "response", None, len(large_html), large_html),
    ]
    ids = values(
        entries_df,
        "fields['page-id']",
        "fields['warc-record-id']",
        "fields['warc-refers-to']",
    )
    assert ids[2][2] == ids[4][1]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)


@pytest.mark.parametrize(
    "whole_file_bytes", [10_000, 0], ids=["handed over", "streamed"]
)
def test_gaps_are_reported_with_file_path_and_byte_range(
    spark, tmp_path, whole_file_bytes
):
    member = gzip_member(record(b"sound"))
    (tmp_path / "100% torn.warc.gz").write_bytes(member[9:] + member + member[:30])
    (tmp_path / "empty.warc").touch()
    entries_df = read_archives(spark, str(tmp_path), whole_file_bytes)
    size = len(member)
    assert values(
        entries_df, "start", "end", "gap_reason", "endswith(archive, 'torn.warc.gz')"
    ) == [
        (0, size - 9, "no version line", True),
        (size - 9, 2 * size - 9, None, True),
        (2 * size - 9, 2 * size + 21, "truncated gzip member", True),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(
        make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "archives"), CAPTURED_AT
    )
    assert read_archives(spark, str(tmp_path / "archives")).isEmpty()
