"""Tests for WARC round trips, revisit records, and corrupt input."""

import gzip
import hashlib
import io
import random
from base64 import b32encode

import pytest

from emberline.llm import queries, warc
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_gzipped_record(
    block: bytes, *headers: str, length: int | None = None
) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def round_trip_warc(spark, folder, pages, **options):
    warc.write_warc(
        with_clashing_columns(create_small_dataframe(spark, pages, SCHEMA)),
        str(folder),
        **options,
    )
    return (
        warc.read_warc(spark, str(folder)).filter("record_type != 'warcinfo'").collect()
    )


def test_sample_data_round_trip(spark, sample):
    pages = sample.sql(
        "SELECT page_id, html, min(page_id) OVER (PARTITION BY coalesce(html, '')) FROM pages"
    )
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if page_id == original_id
                else ("revisit", original_id)
            ),
            None,
        )
        for page_id, html, original_id in pages
    ]
    assert_same_rows(queries.archived_pages(spark, sample.folder), expected)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    # Synthetic injection cases: a payload that looks like a WARC record and a URL that embeds a header.
    fake_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_payload = random.Random(0).randbytes(3_000_000).hex()
    pages = [
        (5, "u", "same"),
        (2, "u", "same"),
        (2, "u", "same"),
        (None, None, "same"),
        (7, "u", None),
        (8, "u", ""),
    ]
    pages += [
        (-1, "http://x/é a\r\nWARC-Type: forged", fake_record),
        (9, "u", large_payload),
        (None, "u", "alone"),
    ]
    records = round_trip_warc(spark, tmp_path / "a", pages)
    assert_same_rows(
        [(row.page_id, row.record_type, row.refers_to) for row in records],
        [(page_id, "response", None) for page_id in (2, 7, -1, 9, None)]
        + [
            (page_id, "revisit", original_id)
            for page_id, original_id in ((5, 2), (2, 2), (None, 2), (8, 7))
        ],
    )
    assert_same_rows(
        [
            (row.page_id, row.payload_bytes, row.payload_digest, row.fault)
            for row in records
        ],
        [
            (page_id, len((html or "").encode()), digest(html), None)
            for page_id, _, html in pages
        ],
    )
    by_record_id = {row.record_id: row for row in records}
    by_page_id = {row.page_id: row for row in records}
    assert (
        len(by_record_id) == len(pages)
        and by_record_id[by_page_id[5].refers_to_record].payload == b"same"
    )
    assert by_page_id[-1].payload == fake_record.encode()
    assert by_page_id[-1].url == "http://x/%C3%A9%20a%0D%0AWARC-Type:%20forged"


def test_small_payloads_are_not_deduplicated_and_files_roll_over(spark, tmp_path):
    pages = [(page_id, "u", "abc" if page_id % 2 else "ab") for page_id in range(40)]
    records = round_trip_warc(
        spark, tmp_path / "a", pages, min_revisit_bytes=3, file_bytes=2000
    )
    assert {row.page_id for row in records if row.record_type == "revisit"} == set(
        range(3, 40, 2)
    )
    assert len({row.file for row in records}) > 5
    for row in records:
        decompressed = gzip.decompress(
            (tmp_path / "a" / row.file).read_bytes()[row.offset :]
        )
        assert decompressed.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}".encode()
        )


def test_empty_input_yields_no_records_and_existing_output_raises(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path / "a", []) == []
    with pytest.raises(FileExistsError):
        round_trip_warc(spark, tmp_path / "a", [])


def test_reads_third_party_archives(spark, tmp_path):
    headers = (
        f"warc-block-digest: SHA-256:{hashlib.sha256(b'hi').hexdigest()}",
        "WARC-Target-URI:",
        "\thttp://x/",
    )
    (tmp_path / "crawl 1.warc.gz").write_bytes(make_gzipped_record(b"hi", *headers))
    [row] = warc.read_warc(spark, str(tmp_path)).collect()
    assert (row.url, row.payload, row.fault) == ("http://x/", b"hi", None)


# These records are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "damaged, fault",
    [
        (
            make_gzipped_record(b"abc", f"WARC-Block-Digest: sha1:{digest('abd')}"),
            "block does not match",
        ),
        (
            make_gzipped_record(b"abc", f"WARC-Payload-Digest: sha1:{digest('abd')}"),
            "payload does not match",
        ),
        (make_gzipped_record(b"abc", length=2), "Content-Length"),
        (make_gzipped_record(b"abc", length=10**15), "Content-Length"),
        (make_gzipped_record(b"abc")[:-8] + bytes(8), "data check"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (b"no gzip" * 9000, "header check"),
    ],
    ids=["block", "payload", "short", "long", "checksum", "foreign", "garbage"],
)
def test_reader_reports_corrupt_record_and_continues(damaged, fault):
    valid_record = make_gzipped_record(b"good")
    first, corrupt, last = warc.read_records(
        io.BytesIO(valid_record + damaged + valid_record)
    )
    assert fault in corrupt["fault"] and "fault" not in first and "fault" not in last
    assert (corrupt["offset"], last["offset"], last["payload"]) == (
        len(valid_record),
        len(valid_record + damaged),
        b"good",
    )


def test_reader_reports_truncated_final_record():
    complete, truncated = warc.read_records(
        io.BytesIO((make_gzipped_record(b"good") * 2)[:-5])
    )
    assert complete["payload"] == b"good" and "ends within" in truncated["fault"]
