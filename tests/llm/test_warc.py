import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tillbook.llm.warc import page_records, read_archives, write_archives
from tillbook.llm.warc_transactions import assemble_transactions, capture_index

# All pages and records in this module are synthetic. This payload mimics a record terminator followed by a new record.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r"
)
REQUEST = "GET / HTTP/1.1\r\n\r\n"


def round_trip_pages(spark, pages, path, **options):
    pages = table(
        spark, pages, "page_id bigint, url string, html string, request string"
    )
    pages = with_conflicting_columns(
        pages.withColumn("fetched_at", F.timestamp_seconds("page_id"))
    )
    write_archives(page_records(pages, **options), str(path))
    return assemble_transactions(read_archives(spark, str(path)))


def build_raw_record(warc_type, record_id, block=b"", concurrent_to=()):
    fields = [
        f"warc-type:  {warc_type} ",
        *(f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to),
    ]
    fields += [f"WARC-Record-ID: <{record_id}>"] if record_id else []
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        "same é",
        None,
        "same é",
        "",
        FAKE_WARC_RECORD,
        LONG_TEXT,
        "same é",
        "ab",
        "ab",
        "﻿\x00",
    ]
    texts += [
        "".join(rng.choices(["\r", "\n", "\r\n", "x"], k=20_000)) for _ in range(20)
    ]
    pages = [
        (i, f"http://example.org/{i}\r\nWARC-Type: x", text, REQUEST)
        for i, text in enumerate(texts)
    ]
    pages += [(None, None, "same é", None), pages[6]]
    transactions_df = round_trip_pages(
        spark, pages, tmp_path / "crawl", min_revisit_bytes=3
    )

    def build_expected_row(page_id, text):
        payload = (text or "").encode()
        refers_to = 6 if text == "same é" and page_id != 6 else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    assert Counter(map(tuple, capture_index(transactions_df).collect())) == Counter(
        build_expected_row(*page[::2]) for page in pages
    )
    (fake_record_capture,) = transactions_df.filter("target_uri LIKE '%/4%'").collect()
    assert fake_record_capture.response.payload == FAKE_WARC_RECORD.encode()
    assert [request.http_head for request in fake_record_capture.requests] == [
        REQUEST.encode()
    ]
    assert [record.payload for record in fake_record_capture.metadata] == [
        b"page-id: 4\r\n"
    ]


def test_assembles_records_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    metadata_records = [
        build_raw_record("metadata", f"note{i}", concurrent_to=["hot"])
        for i in range(60)
    ]
    gzip_records = [
        build_raw_record("warcinfo", "info"),
        build_raw_record("response", "a", bytes(range(256)), ["ask-a"]),
        build_raw_record("request", "ask-b", concurrent_to=["b"]),
        build_raw_record("metadata", "on-request", concurrent_to=["ask-a"]),
        build_raw_record("metadata", "on-both", concurrent_to=["a", "b"]),
    ]
    uncompressed_records = [
        build_raw_record("request", "ask-a"),
        build_raw_record("revisit", "b", concurrent_to=["ask-b"]),
        build_raw_record("request", "orphan", concurrent_to=["lost"]),
        build_raw_record("resource", None, b"nameless"),
        build_raw_record("response", "hot"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records + metadata_records))
    )
    (tmp_path / "two.warc").write_bytes(b"".join(uncompressed_records))
    rows = assemble_transactions(
        read_archives(spark, str(tmp_path)), companions_per_row=10
    ).collect()

    def summarize_capture(capture_id):
        (row,) = (row for row in rows if row.capture_id.startswith(capture_id))
        return row.response and row.response.payload, [
            record.record_id for record in row.requests + row.metadata
        ]

    assert summarize_capture("<a>") == (
        bytes(range(256)),
        ["<ask-a>", "<on-both>", "<on-request>"],
    )
    assert summarize_capture("<b>") == (b"", ["<ask-b>", "<on-both>"])
    assert summarize_capture("<orphan>") == (None, ["<orphan>"])
    assert summarize_capture("<urn:sha1:") == (b"nameless", [])
    hot_key_rows = [row for row in rows if row.capture_id == "<hot>"]
    assert len(rows) == 4 + len(hot_key_rows) and [
        row.part for row in hot_key_rows if row.response
    ] == [0]
    assert (
        sum(len(row.metadata) for row in hot_key_rows) == 60
        and max(len(row.metadata) for row in hot_key_rows) < 20
    )


def test_reads_uncompressed_archive_across_arbitrary_split_boundaries(
    spark, tmp_path, configure
):
    rng = random.Random(7)
    parts = [b"\r", b"\n", b"\r\n", b"\xff\x00", FAKE_WARC_RECORD.encode()]
    payloads = [b"".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(20)]
    for name in ("one.warc", "two.warc"):
        (tmp_path / name).write_bytes(
            b"".join(build_raw_record("resource", "a", payload) for payload in payloads)
        )
    configure("spark.sql.files.maxPartitionBytes", 2003)
    configure("spark.sql.sources.binaryFile.maxLength", 2003)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert Counter(
        row.payload for row in read_archives(spark, str(tmp_path)).collect()
    ) == Counter(payloads * 2)


@pytest.mark.parametrize(
    ("name", "encode"), [("damaged.warc.gz", gzip.compress), ("damaged.warc", bytes)]
)
@pytest.mark.parametrize(
    "content",
    [build_raw_record("response", "a", b"0123456789")[:-9], b"HTTP/1.1 200 OK\r\n\r\n"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, content, name, encode):
    (tmp_path / name).write_bytes(encode(content))
    with pytest.raises(PythonException, match=name):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        capture_index(round_trip_pages(spark, [], tmp_path / "crawl")).collect() == []
    )
