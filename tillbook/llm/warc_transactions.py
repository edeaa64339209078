"""Group related WARC records into one transaction per capture, across archive files.

Crawlers differ in which record carries ``WARC-Concurrent-To``, so links are treated as bidirectional. A metadata
record may also link to its capture through the request. Links are resolved on ids only, and payloads are joined once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.warc import PAGE_ID_FIELD, base32, field, field_values
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = {"requests": "request", "metadata": "metadata"}
_SUMMARY = ("record_type", "refers_to", "payload_bytes", "payload_digest")


def assemble_transactions(
    records: DataFrame, companions_per_row: int = 256
) -> DataFrame:
    """Return one row per capture with its ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    The response's ``record_type``, ``target_uri``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` are
    top-level columns, so queries that only need these avoid shuffling payloads.

    Revisit and resource records are treated as responses, and other record types are dropped. A companion (request or
    metadata record) with no matching capture gets its own row with a null response; one that matches several captures
    appears in each. A capture with more than ``companions_per_row`` companions is split into rows of roughly that
    size, numbered by ``part``. Only part 0 contains the response.

    Missing record ids are derived from a content hash. Duplicates are preserved: responses as extra rows, companions
    as extra array elements. Arrays are sorted by id. Empty input produces no rows, and extra columns are ignored.
    """
    records = materialize(_parse_records(records))
    captures = records.filter(F.col("record_type").isin(*CAPTURE_TYPES))
    companions = records.filter(F.col("record_type").isin(*COMPANION_TYPES.values()))
    links = _link_companions_to_captures(records, captures, companions)

    part_counts = links.groupBy("capture_id").agg(
        F.ceil(F.count("*") / companions_per_row).alias("parts")
    )
    linked = lookup(companions, links, ["record_id"]).withColumn(
        "capture_id", F.coalesce("capture_id", "record_id")
    )
    part = F.coalesce(F.pmod(F.xxhash64("record_id"), "parts"), F.lit(0)).cast("int")
    record_struct = F.struct(
        "record_id", "record_type", "header", "http_head", "payload"
    )
    array_aggs = (
        F.sort_array(
            F.collect_list(F.when(F.col("record_type") == record_type, record_struct))
        ).alias(name)
        for name, record_type in COMPANION_TYPES.items()
    )
    oversized = materialize(part_counts.filter("parts > 1"))
    grouped = (
        lookup(linked, oversized, ["capture_id"])
        .groupBy("capture_id", part.alias("part"))
        .agg(*array_aggs)
    )

    capture_id = F.col("record_id").alias("capture_id")
    first_part = F.lit(0).alias("part")
    responses = captures.select(
        capture_id, first_part, "target_uri", *_SUMMARY, record_struct.alias("response")
    )
    transactions = responses.join(grouped, ["capture_id", "part"], "full")
    return transactions.withColumns(
        {name: F.coalesce(name, F.array()) for name in COMPANION_TYPES}
    )


def capture_index(transactions: DataFrame) -> DataFrame:
    """Build an index of the pages written by ``page_records``, resolving revisits to their original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, the original page id
    as ``refers_to``. Size and digest are computed from the stored payload, and are null if it is not in the input.
    """
    page_ids = F.transform(
        "metadata", lambda record: field(record.payload.cast("string"), PAGE_ID_FIELD)
    )
    page_id = F.get(F.array_compact(page_ids), 0).try_cast("bigint").alias("page_id")
    captures = materialize(
        transactions.filter("record_type IS NOT NULL").select(
            "capture_id", page_id, *_SUMMARY
        )
    )

    payload_info = F.struct("page_id", "payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = captures.filter(~is_revisit)
    originals = non_revisits.groupBy(F.col("capture_id").alias("refers_to")).agg(
        F.max(payload_info).alias("original")
    )
    revisits = lookup(captures.filter(is_revisit), originals, ["refers_to"]).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )
    return revisits.unionByName(
        non_revisits.drop("capture_id", "refers_to"), allowMissingColumns=True
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def get_warc_field(name: str) -> Column:
        return field(F.col("header"), f"WARC-{name}")

    records = records.select(
        "header",
        *(
            F.coalesce(name, F.lit(b"")).alias(name)
            for name in ("http_head", "payload")
        ),
    )
    content_id = F.concat(
        F.lit("<urn:sha1:"),
        F.sha1(F.concat("header", F.hex("http_head"), "sha1")),
        F.lit(">"),
    )
    return records.withColumn("sha1", F.sha1("payload")).select(
        F.coalesce(get_warc_field("Record-ID"), content_id).alias("record_id"),
        F.lower(get_warc_field("Type")).alias("record_type"),
        get_warc_field("Target-URI").alias("target_uri"),
        get_warc_field("Refers-To").alias("refers_to"),
        field_values(F.col("header"), "WARC-Concurrent-To").alias("concurrent_to"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        base32(F.col("sha1")).alias("payload_digest"),
        "header",
        "http_head",
        "payload",
    )


def _link_companions_to_captures(
    records: DataFrame, captures: DataFrame, companions: DataFrame
) -> DataFrame:
    """Return ``(record_id, capture_id)`` pairs that map request and metadata records to their captures."""
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = references.union(references.select("other", "record_id"))
    capture_ids = captures.select(F.col("record_id").alias("other"))
    direct = materialize(
        lookup(links, capture_ids, ["other"], "left_semi")
        .toDF("record_id", "capture_id")
        .distinct()
    )

    is_metadata = F.col("record_type") == "metadata"
    unmatched = lookup(
        companions.filter(is_metadata),
        direct.select("record_id"),
        ["record_id"],
        "left_anti",
    )
    unmatched_links = unmatched.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    indirect = (
        lookup(unmatched_links, direct.toDF("other", "capture_id"), ["other"], "inner")
        .drop("other")
        .distinct()
    )
    return direct.union(materialize(indirect))
