"""Read and write WARC 1.1 archives on any Hadoop file system, and convert pages to WARC records."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.functions.columns import (
    aggregate,
    sql_literal,
    get_existing_columns,
    with_sql_columns,
)
from stationcast.llm.corpus import sql_let, settle
from stationcast.operators.joins import salted_join
from stationcast.sources.files import save_with_suffix, whole_file_reader

# A blank line terminates a record's header, an HTTP header, and the record itself.
BLANK_LINE = b"\r\n\r\n"
# Maps record columns to their standard WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_SCHEMA = f"""{", ".join(f"{name} string" for name in HEADER_FIELDS)}, concurrent_to array<string>,
    other_fields array<struct<name: string, value: string>>, http_header string, payload binary,
    archive string, position long, damage string"""
BATCH_BYTES = 4 << 20


def base32_sha1(expr: str) -> str:
    """Return SQL for the Base32 SHA-1 digest that WARC uses. Every ten hex digits map to eight Base32 digits."""
    groups = ", ".join(
        f"lpad(conv(substring(digits, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    base32_expr = f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"
    return sql_let(base32_expr, digits=f"sha1({expr})")


def record_id(*exprs: str) -> str:
    """Return SQL for a deterministic id derived from ``exprs``, so that a retried task writes the same record."""
    digest = f"md5(to_json(struct({', '.join(exprs)})))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def build_page_records(
    pages_df: DataFrame, date: str, least_revisit_bytes: int = 0
) -> DataFrame:
    """Build a record for each (``page_id``, ``url``, ``html``) row with ISO capture ``date``, keeping ``page_id``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records that refer to it and store no payload. Null html is treated as
    empty, a null url becomes ``about:blank``, and null ids sort last. Duplicate rows produce identical records.
    """
    bodies_df = pages_df.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS body"
    )
    bodies_df = with_sql_columns(
        bodies_df,
        {
            "content": f"struct({base32_sha1('body')} AS digest, xxhash64(body) AS check)"
        },
    )
    bodies_df = with_sql_columns(
        bodies_df, {"record_id": record_id("page_id", "url", "content")}
    )
    agg_exprs = {
        "original": "min(struct(page_id IS NULL, page_id, record_id)).record_id",
        "count": "count(*)",
    }
    duplicates_df = aggregate(
        bodies_df.where(f"octet_length(body) >= {least_revisit_bytes}"),
        ["content"],
        agg_exprs,
    )
    duplicates_df = settle(duplicates_df.where("count > 1"))
    joined_df = salted_join(
        bodies_df,
        duplicates_df,
        ["content"],
        "left",
        spread_by="page_id, url",
        counts=duplicates_df,
    )
    return with_sql_columns(
        joined_df, {"refers_to": "nullif(original, record_id)"}
    ).selectExpr(
        "page_id",
        "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
        "record_id",
        f"{sql_literal(date)} AS date",
        "coalesce(url, 'about:blank') AS target_uri",
        "refers_to",
        f"if(refers_to IS NULL, NULL, '{IDENTICAL_PAYLOAD_PROFILE}') AS profile",
        "'sha1:' || content.digest AS payload_digest",
        "'application/http; msgtype=response' AS content_type",
        r"""'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' || octet_length(body)
            AS http_header""",
        "if(refers_to IS NULL, body, X'') AS payload",
    )


def _to_gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record to a gzip member without its final zero byte, which the writer adds as the row separator."""
    members = (
        gzip.compress(record + BLANK_LINE, compresslevel=1, mtime=0)
        for record in records.to_pylist()
    )
    # A member ends in the high byte of its uncompressed size. From 16 MiB that is nonzero, so append an empty member.
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 100_000
) -> None:
    """Write ``*.warc.gz`` files to a new directory, compressing each record separately so readers can seek to it.

    ``record_type``, ``record_id``, ``date``, ``http_header`` and ``payload`` are required; the other columns of
    ``read_archives`` are optional. Null fields are omitted, and line breaks within a field are percent-encoded.
    """

    def build_field_expr(name: str, value: str) -> str:
        return rf"{name} || ': ' || replace(replace({value}, '\r', '%0D'), '\n', '%0A')"

    field_exprs = {
        column: build_field_expr(f"'{name}'", column)
        for column, name in HEADER_FIELDS.items()
    }
    field_exprs["concurrent_to"] = (
        f"transform(concurrent_to, id -> {build_field_expr(repr(CONCURRENT_TO), 'id')})"
    )
    field_exprs["other_fields"] = (
        f"transform(other_fields, other -> {build_field_expr('other.name', 'other.value')})"
    )
    header_sql = ", ".join(
        field_exprs[column] for column in get_existing_columns(records, field_exprs)
    )
    blocks_df = with_sql_columns(
        records, {"block": r"concat_ws('', http_header || '\r\n\r\n', string(payload))"}
    )
    record_expr = rf"concat_ws('\r\n', 'WARC/1.1', {header_sql}, 'Content-Length: ' || octet_length(block), '', block)"
    # The text writer passes bytes through unchanged, and commits each file only once even if its task is retried.
    members_df = blocks_df.select(
        arrow_udf(_to_gzip_members, "binary")(F.expr(f"binary({record_expr})")).cast(
            "string"
        )
    )
    writer = (
        members_df.toDF("member")
        .write.format("text")
        .options(maxRecordsPerFile=records_per_file, lineSep="\0")
    )
    save_with_suffix(records.sparkSession, writer, output_dir, ".warc.gz")


def _parse_header(header: bytes) -> tuple[dict, str]:
    """Parse a header into record columns and Content-Length. Names are case-insensitive; folded lines are joined."""
    field_to_column = {name.lower(): column for column, name in HEADER_FIELDS.items()}
    record = {"concurrent_to": [], "other_fields": []}
    content_length = ""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        lower_name = name.lower()
        value = value.strip(" \t")
        if lower_name in field_to_column:
            record[field_to_column[lower_name]] = value
        elif lower_name == "content-length":
            content_length = value
        elif lower_name == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value)
        else:
            record["other_fields"].append((name, value))
    return record, content_length


def parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Yield the records of one archive, given its content split on blank lines."""
    for chunk in chunks:
        if not (header := chunk.lstrip(b"\r\n")):
            continue
        if not header.startswith(b"WARC/"):
            yield {"payload": chunk, "damage": "not a record"}
            continue
        record, content_length = _parse_header(header)
        if not (
            content_length.isascii()
            and content_length.isdigit()
            and len(content_length) < 19
        ):
            yield record | {"payload": b"", "damage": "no length"}
            continue

        block = bytearray()
        while (
            len(block) < int(content_length)
            and (next_chunk := next(chunks, None)) is not None
        ):
            block += next_chunk + BLANK_LINE
        if len(block) < int(content_length) or block[int(content_length) :].strip(
            b"\r\n"
        ):
            record["damage"], block = "wrong length", block[: -len(BLANK_LINE)]
        else:
            del block[int(content_length) :]
        if record.get("content_type", "").lower().startswith("application/http"):
            http_header, _, block = block.partition(BLANK_LINE)
            record["http_header"] = http_header.decode(errors="replace")
        yield record | {"payload": bytes(block)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``*.gz`` and ``*.warc`` files at ``path``, with their ``archive`` and ``position`` in it.

    Files are streamed, whether uncompressed, single-member or multi-member gzip. A malformed record is returned with
    its bytes and the reason in ``damage``, and parsing continues after it.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer, buffer_bytes = [], 0
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            chunks = (
                chunk for _, value in archive_rows for chunk in value.split(BLANK_LINE)
            )
            for position, record in enumerate(parse_records(chunks)):
                buffer.append(record | {"archive": archive, "position": position})
                if (
                    buffer_bytes := buffer_bytes + len(record["payload"]) + 1024
                ) > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # One task must read all chunks of a file in order. Spark never splits gzip files, but may split uncompressed ones.
    compressed_df, uncompressed_df = (
        reader.text(path, lineSep=BLANK_LINE.decode(), pathGlobFilter=pattern).select(
            "_metadata.file_path", "value"
        )
        for reader, pattern in [
            (spark.read, "*.gz"),
            (whole_file_reader(spark), "*.warc"),
        ]
    )
    return (
        compressed_df.union(uncompressed_df)
        .selectExpr("file_path", "binary(value)")
        .mapInArrow(parse_partition, RECORD_SCHEMA)
    )
