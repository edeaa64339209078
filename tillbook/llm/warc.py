"""Read and write WARC archives (ISO 28500) on any Hadoop file system.

Each record is a row with three columns: ``header`` (the WARC header as text), ``http_head`` (for HTTP messages, the
start of the content block up to and including the blank line) and ``payload`` (the rest of the content block).
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

LINE_END = "\r\n"
# Terminates both headers and records.
HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "page-id"
RECORD_SCHEMA = "file string, header string, http_head binary, payload binary"
BATCH_BYTES = 2**22
_HEADER = re.compile(rb"[\r\n]*((?:[^\r\n]+\r\n)+)\r\n")
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert crawled pages (``page_id``, ``url``, ``html``, ``fetched_at``, HTTP ``request``) to WARC records.

    Each page produces a response record, a request record if ``request`` is not null, and a metadata record with the
    page id. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id stores
    the payload, and the others become revisit records that refer to it.

    Null html becomes an empty payload, null ids sort lowest, and null fields are omitted. Line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records, empty input produces none, and extra columns are ignored.
    """
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", url.alias("url"), "fetched_at", "request", payload.alias("payload")
    )
    pages = pages.withColumns({"sha1": F.sha1("payload"), "bytes": F.length("payload")})

    fetch_key = F.struct("page_id", "url", "fetched_at")
    by_digest = pages.filter(F.col("bytes") >= min_revisit_bytes).groupBy(
        "sha1", "bytes"
    )
    originals = by_digest.agg(
        F.max(fetch_key).alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    pages = lookup(pages, materialize(originals), ["sha1", "bytes"])
    pages = pages.withColumn(
        "original", F.when(F.col("original") != fetch_key, F.col("original"))
    )

    is_revisit = F.col("original").isNotNull()
    empty = F.lit(b"")
    common_fields = {
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": _format_utc_timestamp("fetched_at"),
    }
    capture = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture", fetch_key),
        **common_fields,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("capture", F.col("original"))),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": _format_utc_timestamp("original.fetched_at"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }

    def build_companion_fields(warc_type: str, content_type: str) -> dict[str, Column]:
        fields = {
            "WARC-Type": F.lit(warc_type),
            "WARC-Record-ID": _record_id(warc_type, fetch_key),
            **common_fields,
        }
        return {
            **fields,
            "WARC-Concurrent-To": capture["WARC-Record-ID"],
            "Content-Type": F.lit(content_type),
        }

    request = record(
        build_companion_fields("request", "application/http; msgtype=request"),
        F.col("request"),
        empty,
    )
    page_id_line = _field_lines({PAGE_ID_FIELD: F.col("page_id")})
    records = F.array(
        record(
            capture,
            F.format_string(HTML_HEAD, "bytes"),
            F.when(is_revisit, empty).otherwise(F.col("payload")),
        ),
        F.when(F.col("request").isNotNull(), request),
        record(
            build_companion_fields("metadata", "application/warc-fields"),
            empty,
            page_id_line,
        ),
    )
    return pages.select(F.inline_outer(records)).filter(F.col("header").isNotNull())


def record(fields: Mapping[str, Column], http_head: Column, payload: Column) -> Column:
    """Build a ``(header, http_head, payload)`` struct, adding ``Content-Length`` and omitting null header fields."""
    http_head = http_head.cast("binary")
    payload = payload.cast("binary")
    lines = _field_lines(
        {**fields, "Content-Length": F.length(http_head) + F.length(payload)}
    )
    header = F.concat(F.lit("WARC/1.1" + LINE_END), lines)
    return F.struct(
        header.alias("header"), http_head.alias("http_head"), payload.alias("payload")
    )


def write_archives(
    records: DataFrame, path: str, compression_level: str = "BEST_SPEED"
) -> None:
    """Write one archive per partition to a new directory, using whole-file gzip at the given Hadoop zlib level."""
    serialized = F.concat(
        F.concat("header", F.lit(LINE_END)).cast("binary"), "http_head", "payload"
    ).cast("string")
    writer = records.select(serialized).write.option(
        "zlib.compress.level", compression_level
    )
    writer.text(path, compression="gzip", lineSep=HEADER_TERMINATOR.decode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all ``*.gz`` and ``*.warc`` archives at ``path``, along with their source ``file``.

    Each archive is streamed through one task, which buffers little more than one record at a time. Both per-record
    and whole-file gzip are supported. Spark splits uncompressed archives at arbitrary offsets, so their chunks are
    first repartitioned by file and sorted. Truncated or malformed archives raise an error.
    """

    def read_lines(pattern: str, separator: bytes) -> DataFrame:
        text = spark.read.text(path, lineSep=separator.decode(), pathGlobFilter=pattern)
        content = F.concat(F.col("value").cast("binary"), F.lit(separator))
        with_offsets = text.select(
            "_metadata.file_path", "_metadata.file_block_start", content
        )
        return with_offsets.toDF("file", "start", "content")

    # Only a single-byte separator is guaranteed to be detected consistently across split boundaries.
    chunks = read_lines("*.warc", b"\n").mapInArrow(
        _join_lines, "file string, start bigint, number bigint, content binary"
    )
    uncompressed = (
        chunks.repartition("file")
        .sortWithinPartitions("file", "start", "number")
        .drop("number")
    )
    return (
        read_lines("*.gz", HEADER_TERMINATOR)
        .union(uncompressed)
        .drop("start")
        .mapInArrow(_read_batches, RECORD_SCHEMA)
    )


def field_values(lines: Column, name: str) -> Column:
    """Extract all values of a field from a header or WARC fields block. ``name`` is case-insensitive."""
    return F.regexp_extract_all(
        lines, F.lit(rf"(?imd)^{re.escape(name)}:[ \t]*+([^\r\n]*[^\r\n \t])")
    )


def field(lines: Column, name: str) -> Column:
    """Return the first value of a field, or null if there is none."""
    return F.get(field_values(lines, name), 0)


def base32(hex_digest: Column, num_digits: int = 40) -> Column:
    """Convert a hex digest to RFC 4648 Base32, ten hex digits at a time."""
    chunks = (
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, num_digits, 10)
    )
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _field_lines(fields: Mapping[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE_END))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _record_id(kind: str, fetch_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same id."""
    digest = F.md5(F.concat(F.lit(kind), F.to_json(fetch_key), "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_utc_timestamp(column: str) -> Column:
    return F.date_format(
        F.convert_timezone(None, F.lit("UTC"), F.col(column)),
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into one chunk per file split, tagged with the batch index."""
    for batch_index, batch in enumerate(batches):
        for (file, start), split_lines in groupby(
            zip(*batch.to_pydict().values()), itemgetter(0, 1)
        ):
            content = b"".join(map(itemgetter(2), split_lines))
            yield pa.record_batch(
                {
                    "file": [file],
                    "start": [start],
                    "number": [batch_index],
                    "content": [content],
                }
            )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*(column.to_pylist() for column in batch.columns))
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block in _split_records(map(itemgetter(1), file_chunks), file):
            head, separator, payload = (
                block.partition(HEADER_TERMINATOR)
                if _HTTP_CONTENT_TYPE.search(header)
                else (b"", b"", block)
            )
            header_text = header.decode(errors="replace")
            rows.append(
                {
                    "file": file,
                    "header": header_text,
                    "http_head": head + separator,
                    "payload": payload,
                }
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(chunks: Iterable[bytes], file: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, block)`` for each record in a byte stream. Only ``Content-Length`` reliably delimits a block."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while header_match := _HEADER.match(buffer):
            header = header_match[1]
            length_match = _CONTENT_LENGTH.search(header_match[1])
            if not (length_match and header.startswith(b"WARC/")):
                raise ValueError(f"{file} has a malformed record: {header[:80]!r}")
            start = header_match.end()
            end = header_match.end() + int(length_match[1])
            if len(buffer) < end + len(HEADER_TERMINATOR):
                break
            yield header, bytes(buffer[start:end])
            del buffer[:end]
    if buffer.strip():
        raise ValueError(f"{file} ends in the middle of a record")
