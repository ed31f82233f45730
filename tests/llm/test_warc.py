import base64
import gzip
import hashlib
import itertools
import zlib
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stationcast.llm import warc
from stationcast.llm.captures import assemble_captures, resolve_revisits
from tests.support import with_spark_conf

DATE = "2024-05-06T07:08:09Z"


def make_warc_record(
    record_type: str,
    record_id: str | None,
    *concurrent_ids: str,
    block: bytes = b"",
    more: str = "",
) -> bytes:
    """Build a synthetic WARC record, with any extra header lines given in ``more``."""
    fields = [
        f"warc-type: {record_type}",
        *(f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids),
    ]
    fields += (
        [f"WARC-Record-ID: <{record_id}>"] * bool(record_id)
        + [more] * bool(more)
        + [f"Content-Length: {len(block)}"]
    )
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def test_arbitrary_payloads_round_trip(spark, out_dir):
    payloads = [
        b"".join(parts)
        for size in range(6)
        for parts in itertools.product([b"\r", b"\n", b"a"], repeat=size)
    ]
    payloads += [
        bytes(range(256)) * 9000,
        make_warc_record("response", "inner", block=b"x"),
        b"\xef\xbb\xbf",
    ]
    rows = [
        (f"<{i}-{http_fields[0]}>", "resource", DATE, *http_fields, payload)
        for i, payload in enumerate(payloads)
        for http_fields in [(None, None), ("application/http", "HTTP/1.1 200 OK")]
    ]
    schema = "record_id string, record_type string, date string, content_type string, http_header string"
    schema += ", payload binary"
    records_df = spark.createDataFrame(rows, schema)
    warc.write_archives(records_df, out_dir, records_per_file=50)
    actual = (
        warc.read_archives(spark, out_dir)
        .select(*records_df.columns, "damage")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted((*row, None) for row in rows)


def test_each_record_is_a_separate_gzip_member(spark, out_dir):
    sizes = [0, 5, 17 << 20, 3000]
    pages_df = spark.createDataFrame(
        enumerate(sizes), "page_id long, size int"
    ).coalesce(1)
    records_df = warc.build_page_records(
        pages_df.selectExpr("page_id", "'u' AS url", "repeat('x', size) AS html"), DATE
    )
    warc.write_archives(records_df.coalesce(1), out_dir)
    (archive,) = Path(out_dir).glob("*.warc.gz")
    assert {path.name for path in Path(out_dir).glob("[!.]*")} == {
        archive.name,
        "_SUCCESS",
    }

    remaining_bytes = archive.read_bytes()
    payload_sizes = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        if content := decompressor.decompress(remaining_bytes):
            (record,) = warc.parse_records(iter(content.split(warc.BLANK_LINE)))
            payload_sizes.append(len(record["payload"]))
        assert decompressor.eof
        remaining_bytes = decompressor.unused_data
    read_back = (
        warc.read_archives(spark, out_dir).selectExpr("octet_length(payload)").collect()
    )
    assert sorted(payload_sizes) == sorted(row[0] for row in read_back) == sorted(sizes)
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(records_df, out_dir)


def test_uncompressed_archive_is_not_split_across_tasks(spark, tmp_path):
    blocks = [b"a\r\n\r\nb" * size for size in range(200)]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(make_warc_record("resource", None, block=block) for block in blocks)
    )
    with with_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        actual = (
            warc.read_archives(spark, str(tmp_path))
            .select("position", "payload")
            .collect()
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "10000"
    assert sorted(map(tuple, actual)) == list(enumerate(blocks))


def test_duplicate_pages_become_revisits_of_smallest_page_id(spark, out_dir):
    html = "<p>é\r\n\r\n</p>"
    rows = [
        (5, "http://a/\r\nX: y", html),
        *[(2, None, html)] * 2,
        (None, "u", html),
        (7, "u", None),
        (8, "u", ""),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.selectExpr("*", "1 AS body", "2 AS content")
    records_df = warc.build_page_records(pages_df, DATE, least_revisit_bytes=1)
    page_id_by_record_id = {row.record_id: row.page_id for row in records_df.collect()}
    warc.write_archives(records_df, out_dir)

    captures_df = resolve_revisits(
        assemble_captures(warc.read_archives(spark, out_dir))
    )
    captures_by_page_id = {
        page_id_by_record_id[row.capture_id]: row for row in captures_df.collect()
    }
    original_page_ids = {
        page_id: row.original and page_id_by_record_id[row.original.capture_id]
        for page_id, row in captures_by_page_id.items()
    }
    assert original_page_ids == {2: None, 5: 2, None: 2, 7: None, 8: None}
    revisit = captures_by_page_id[5].response
    assert (revisit.record_type, revisit.payload, revisit.target_uri) == (
        "revisit",
        b"",
        "http://a/%0D%0AX: y",
    )
    assert captures_by_page_id[5].original.response.payload == html.encode()
    assert (
        revisit.payload_digest
        == "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(out_dir).glob("*.gz")
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.count(
        b"WARC/1.1\r\n"
    ) == len(rows)


def test_captures_follow_transitive_references_in_both_directions_across_files(
    spark, tmp_path
):
    gzip_records = [
        make_warc_record("response", "r1", "q1", block=b"1"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("metadata", "m2", "q2"),
    ]
    revisit = make_warc_record("revisit", "r2", more="WARC-Refers-To: <gone>")
    plain_records = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", "r1"),
        revisit,
        make_warc_record("request", "lost", "nowhere"),
    ]
    plain_records += [
        make_warc_record("warcinfo", None),
        make_warc_record("conversion", "c1", "r1"),
        gzip_records[0],
    ]
    large_capture_records = [make_warc_record("resource", "r3")] + [
        make_warc_record("metadata", f"n{i}", "r3") for i in range(50)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records + large_capture_records))
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    rows = resolve_revisits(
        assemble_captures(warc.read_archives(spark, str(tmp_path)), records_per_row=10)
    ).collect()

    def get_record_ids(row) -> tuple:
        ids_by_role = (
            [record.record_id for record in row[role]]
            for role in ("requests", "metadata", "others")
        )
        return row.response and row.response.record_id, *ids_by_role

    fallback_id = f"<file:{tmp_path}/plain.warc#4>"
    assert sorted(
        (row.capture_id, *get_record_ids(row))
        for row in rows
        if row.capture_id != "<r3>"
    ) == [
        (fallback_id, None, [], [], [fallback_id]),
        ("<lost>", None, ["<lost>"], [], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>"], ["<c1>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>"], []),
    ]
    parts = [row for row in rows if row.capture_id == "<r3>"]
    assert len(parts) == 5 and sum(len(row.metadata) for row in parts) == 50
    assert [row.part for row in parts if row.response] == [0] and not any(
        row.original for row in rows
    )


def test_parser_reports_corrupt_records_and_continues():
    # These records are corrupted on purpose.
    wrong_length = make_warc_record("resource", "b", block=b"12345").replace(
        b"Length: 5", b"Length: 2"
    )
    invalid_length = make_warc_record("resource", "c").replace(
        b"Length: 0", b"Length: ?"
    )
    folded_header = make_warc_record("resource", "d", more="X-Note: one\r\n\ttwo")
    truncated = make_warc_record("resource", "e", block=b"x" * 50)[:-30]
    archive = (
        b"noise\r\n\r\n" + wrong_length + invalid_length + folded_header + truncated
    )
    records = list(warc.parse_records(iter(archive.split(warc.BLANK_LINE))))
    assert [record.get("damage") for record in records] == [
        "not a record",
        "wrong length",
        "no length",
        None,
        "wrong length",
    ]
    assert records[1]["payload"] == b"12345" and records[3]["other_fields"] == [
        ("X-Note", "one two")
    ]


def test_empty_input_returns_no_captures(spark, out_dir):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.build_page_records(pages_df, DATE), out_dir)
    assert (
        resolve_revisits(
            assemble_captures(warc.read_archives(spark, out_dir))
        ).collect()
        == []
    )
