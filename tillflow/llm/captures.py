"""Builds WARC records from pages and groups WARC records into one nested row per capture."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName, with_pushdown_barrier
from tillflow.llm.runtime import store, to_utf8_bytes

PAGE_ID_FIELD = "Page-ID"
RECORDS_PER_ROW = 1000

_CAPTURE_TYPES = ("response", "revisit", "resource")
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group WARC records into one nested row per capture.

    The output columns are `capture_id`, `part`, `response`, `original`, `requests`, `metadata` and `others`.

    A capture is a response, revisit or resource record plus all records linked to it by `concurrent_to`. Links are
    followed in both directions, transitively and across archives. A record linked to several captures is assigned to
    the nearest, with ties broken by the smallest id. `original` is the record containing the payload: the response
    itself or, for a revisit, the referenced record if present. Records are nested with all their columns, so drop
    `payload` first if it is not needed.

    All records are preserved. A record that is not linked to a capture, or has no id, gets a row without a response.
    Records with the same id are grouped together, and any additional response among them goes in `others`. A capture
    with more than `records_per_row` records overflows into rows with `part` above 0 and no response. Empty input
    produces empty output.
    """
    is_capture = F.coalesce(F.col("record_type").isin(*_CAPTURE_TYPES), F.lit(False))
    record_key = F.coalesce(
        "record_id", F.concat(F.lit("unnamed:"), F.monotonically_increasing_id())
    )
    records = store(
        records.select(
            record_key.alias("name"),
            is_capture.alias("is_capture"),
            F.struct("*").alias("record"),
        )
    )
    assignments = _resolve_capture_ids(records)
    num_parts = F.ceil((F.count("*") + 1) / records_per_row).alias("parts")
    oversized = store(
        assignments.groupBy("capture_id").agg(num_parts).where("parts > 1")
    )
    part_assignments = assignments.join(oversized, "capture_id", "left").withColumn(
        "part", F.expr("pmod(xxhash64(name), parts)")
    )

    capture_id = F.coalesce("capture_id", "name")
    part = F.coalesce("part", F.lit(0)).cast("int")
    grouped = records.join(part_assignments, "name", "left").groupBy(
        capture_id.alias("capture_id"), part.alias("part")
    )
    collected = F.collect_list(
        F.struct(F.struct(~F.col("is_capture"), "name").alias("order"), "record")
    )
    sorted_records = F.array_sort(
        collected,
        lambda a, b: (a.order > b.order).cast("int") - (a.order < b.order).cast("int"),
    )
    captures = grouped.agg(sorted_records["record"].alias("records")).select(
        "capture_id", "part", *_build_capture_columns("records")
    )

    is_revisit = F.col("response.record_type") == "revisit"
    payload_records = records.where("is_capture AND record.record_type != 'revisit'")
    referenced = payload_records.join(
        records.select(F.col("record.refers_to").alias("name")).distinct(),
        "name",
        "left_semi",
    )
    originals = store(
        referenced.dropDuplicates(["name"]).select(
            "name", F.col("record").alias("original")
        )
    )
    # Fall back to the capture's own id to avoid skew: null join keys would all be shuffled to one task.
    join_key = F.coalesce(F.when(is_revisit, F.col("response.refers_to")), "capture_id")
    original = (
        F.when(is_revisit, F.col("original"))
        .otherwise(F.col("response"))
        .alias("original")
    )
    resolved = captures.join(originals, join_key == F.col("name"), "left")
    return resolved.select(
        "capture_id", "part", "response", original, "requests", "metadata", "others"
    )


def build_warc_records(pages: DataFrame, date: str) -> DataFrame:
    """Build a WARC record dated `date` for each row of `page_id`, `url` and `html`, deduplicating payloads.

    Among pages with the same payload, the one with the largest id, then URL, becomes the `response` and the rest
    become `revisit` records. Nulls sort lowest, and null html is treated as empty. Duplicate rows each get a record
    with a unique id. The page id is stored in the `Page-ID` header field. Other columns are ignored.
    """
    page = F.struct("page_id", "url").alias("page")
    payloads = pages.select(page, to_utf8_bytes("html").alias("payload")).withColumn(
        "sha1", F.sha1("payload")
    )
    page_counts = store(
        payloads.groupBy("sha1", F.length("payload").alias("size"), "page").count()
    )
    canonical_pages = store(
        page_counts.groupBy("sha1").agg(F.max("page").alias("holder"))
    )
    numbered = page_counts.join(canonical_pages, "sha1").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    revisits = numbered.where((F.col("page") != F.col("holder")) | (F.col("copy") > 1))
    responses = payloads.groupBy("sha1").agg(
        F.max("page").alias("page"), F.first("payload").alias("payload")
    )
    responses = responses.withColumns({"size": F.length("payload"), "copy": F.lit(1)})
    records = responses.unionByName(revisits, allowMissingColumns=True)

    is_revisit = F.col("holder").isNotNull()
    fields = {
        PAGE_ID_FIELD: F.col("page.page_id"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
    }
    entries = (
        part
        for field, value in fields.items()
        for part in (F.lit(field), value.cast("string"))
    )
    return records.select(
        with_pushdown_barrier(record_id("sha1", "page", "copy")).alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(date).alias("date"),
        F.col("page.url").alias("target_uri"),
        F.when(is_revisit, record_id("sha1", "holder", F.lit(1))).alias("refers_to"),
        F.concat(F.lit("sha1:"), sha1_to_base32("sha1")).alias("payload_digest"),
        F.lit(_HTTP_RESPONSE).alias("content_type"),
        F.create_map(*entries).alias("other_fields"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), "size").alias("http_head"),
        "payload",
    )


def record_id(*parts: ColumnOrName) -> Column:
    """Return a name-based UUID formatted as a WARC record id. It is deterministic, so stable across task retries."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    digest = F.md5(
        F.to_json(
            F.struct(
                *(part.alias(f"part_{index}") for index, part in enumerate(columns))
            )
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def sha1_to_base32(sha1: str) -> Column:
    """Convert a column of hexadecimal SHA-1 digests to RFC 4648 Base32, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    spark_digits = (string.digits + string.ascii_uppercase)[:32]
    standard_digits = string.ascii_uppercase + "234567"
    return F.translate(F.concat(*groups), spark_digits, standard_digits)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked non-capture record's `name` to a `capture_id` by breadth-first search from the captures."""
    directed_edges = records.select(
        "name", F.explode(F.array_compact("record.concurrent_to")).alias("other")
    )
    edges = directed_edges.selectExpr(
        "stack(2, name, other, other, name) AS (name, other)"
    )
    frontier = records.where("is_capture").select(
        "name", F.col("name").alias("capture_id")
    )
    assignments = frontier.limit(0)
    while not (edges := store(edges.join(frontier, "name", "left_anti"))).isEmpty():
        neighbours = edges.join(frontier.withColumnRenamed("name", "other"), "other")
        frontier = store(
            neighbours.groupBy("name").agg(F.min("capture_id").alias("capture_id"))
        )
        if frontier.isEmpty():
            break
        assignments = assignments.unionByName(frontier)
    return assignments


def _build_capture_columns(records_col: str) -> list[Column]:
    """Split a capture's record array into columns by record type. The response, if any, must come first."""
    first = F.col(records_col)[0]
    has_response = F.coalesce(first["record_type"].isin(*_CAPTURE_TYPES), F.lit(False))
    rest = F.slice(records_col, has_response.cast("int") + 1, F.size(records_col))

    def is_type(record: Column, *types: str) -> Column:
        return F.coalesce(record["record_type"], F.lit("")).isin(*types)

    return [
        F.when(has_response, first).alias("response"),
        F.filter(rest, lambda record: is_type(record, "request")).alias("requests"),
        F.filter(rest, lambda record: is_type(record, "metadata")).alias("metadata"),
        F.filter(rest, lambda record: ~is_type(record, "request", "metadata")).alias(
            "others"
        ),
    ]
