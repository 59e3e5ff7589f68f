import gzip
import random
from pathlib import Path

import pytest

from rimelake.llm.tables import PAGES
from rimelake.llm.warc import read_warc, write_warc
from rimelake.llm.warc_records import (
    compress_record,
    build_page_record,
    recover_records,
)
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import prose, records, add_conflicting_columns
from tests.support import assert_rows_equal

DATE = "2024-01-01T00:00:00Z"


def stored(count, packed):
    raw_records = [
        build_page_record(n, b"http://a.test/", prose(n).encode(), None, DATE)
        for n in range(count)
    ]
    return (
        [compress_record(record) for record in raw_records] if packed else raw_records
    )


def test_round_trip_preserves_pages(spark, tmp_path, as_if_large):
    nested_record = build_page_record(99, None, b"inner", None, DATE).decode()
    rows = [
        (1, "http://a.test/1", "same é"),
        (3, "http://a.test/3", "same é"),
        (3, "http://a.test/3", "same é"),
        (None, "http://a.test/", "same é"),
        (4, None, None),
        (5, "http://a.test/a b\r\nWARC-Type: x", ""),
        (6, "http://a.test/6", f"\r\n\r\n\x00{nested_record}"),
        (7, "http://a.test/7", "long " * 3_500_000),
    ]
    pages = add_conflicting_columns(create_dataframe(spark, rows, PAGES.schema))
    location = write_warc(pages, str(tmp_path))
    result = read_warc(spark, location)
    assert result.gaps.isEmpty()
    metadata = result.records.select(
        "page_id", "record_type", "refers_to", "payload_bytes"
    )
    assert_rows_equal(
        metadata.filter("page_id IS NULL OR page_id < 6"),
        [(1, "revisit", 3, 7), (None, "revisit", 3, 7), (4, "revisit", 5, 0)]
        + [
            (3, "response", None, 7),
            (3, "response", None, 7),
            (5, "response", None, 0),
        ],
    )
    assert_rows_equal(
        result.pages().drop("url"), [(page_id, html or "") for page_id, _, html in rows]
    )
    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(location).glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 3


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    location = write_warc(
        create_dataframe(spark, rows, PAGES.schema), str(tmp_path), min_revisit_bytes=4
    )
    result = read_warc(spark, location).records.select("page_id", "refers_to")
    assert_rows_equal(result, [(1, None), (2, None), (3, 4), (4, None)])


def test_recovers_records_after_corruption_and_logs_gaps(spark, tmp_path, caplog):
    expected_gaps = []
    for name in ("plain.warc", "packed.warc.gz"):
        # Simulate corruption: overwritten bytes, bytes missing mid-record, junk and truncation.
        serialized = stored(9, packed=name.endswith(".gz"))
        serialized[1] = serialized[1][:-40] + b"????" + serialized[1][-36:]
        serialized[3] = serialized[3][:-90] + serialized[3][-50:]
        serialized[5] = b"junk \x1f\x8b\x08 WARC/1.0\r\nContent-Length: 5\r\n\r\n"
        serialized[8] = serialized[8][:-20]
        (tmp_path / name).write_bytes(b"".join(serialized))
        expected_gaps += [
            (len(b"".join(serialized[:n])), len(serialized[n])) for n in (1, 3, 5, 8)
        ]
    (tmp_path / "empty.warc").write_bytes(b"")
    result = read_warc(spark, str(tmp_path))
    assert_rows_equal(
        result.pages().drop("url"), [(n, prose(n)) for n in (0, 2, 4, 6, 7)] * 2
    )
    assert_rows_equal(result.gaps.select("offset", "length"), expected_gaps)
    problems = {gap["problem"] for gap in records(result.gaps)}
    assert {"digest mismatch", "truncated gzip member"} < problems
    assert "in 8 gaps" in caplog.text


@pytest.mark.parametrize("packed", [False, True])
def test_recovery_from_random_corruption_keeps_intact_records_and_accounts_for_all_bytes(
    packed,
):
    rng = random.Random(5)
    for _ in range(300):
        serialized, corrupt_idx = stored(4, packed), rng.randrange(4)
        offset = rng.randrange(len(serialized[corrupt_idx]))
        noise = rng.randbytes(rng.choice([0, 1, 30]))
        serialized[corrupt_idx] = (
            serialized[corrupt_idx][:offset]
            + noise
            + serialized[corrupt_idx][offset + rng.choice([1, 25]) :]
        )
        entries = list(recover_records(memoryview(b"".join(serialized)), 1 << 20))
        payloads = {entry["payload"] for entry in entries if "problem" not in entry}
        assert payloads >= {prose(n).encode() for n in range(4) if n != corrupt_idx}
        assert sum(entry["length"] for entry in entries) == sum(map(len, serialized))


def test_reads_single_member_gzip_archive_unless_oversized():
    compressed = memoryview(gzip.compress(b"junk".join(stored(2, packed=False))))
    assert [entry.get("page_id") for entry in recover_records(compressed, 1 << 20)] == [
        0,
        None,
        1,
    ]
    assert [entry["problem"] for entry in recover_records(compressed, 100)] == [
        "oversized gzip member"
    ]


def test_truncated_header_yields_gap_without_leaking_fields_into_next_record():
    # Simulate an interrupted write by truncating a revisit record at each byte of its header.
    revisit = build_page_record(
        1, b"http://a.test/", b"same", {"page_id": 2, "url": None}, DATE
    )
    [intact_record] = stored(1, packed=False)
    for prefix_length in range(1, revisit.index(b"\r\n\r\n")):
        gap, record = recover_records(
            memoryview(revisit[:prefix_length] + intact_record), None
        )
        assert (gap["offset"], gap["length"], record["offset"]) == (
            0,
            prefix_length,
            prefix_length,
        )
        assert (record["page_id"], record["refers_to"]) == (0, None)


def test_consecutive_truncated_headers_yield_single_gap():
    truncated_headers = b"WARC/1.0\r\nWARC-Type: " * 3000
    gap, record = recover_records(
        memoryview(truncated_headers + stored(1, packed=False)[0]), None
    )
    assert (gap["length"], record["payload"]) == (
        len(truncated_headers),
        prose(0).encode(),
    )


def test_parses_url_ending_in_warc_version_string():
    url = b"http://a.test/WARC/1.1"
    revisit = build_page_record(1, url, b"same", {"page_id": 2, "url": url}, DATE)
    [record] = recover_records(memoryview(revisit), None)
    assert (record["url"], record["refers_to"]) == (url.decode(), 2)
