"""Group WARC records into captures: a response together with the requests and metadata of the same fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stationcast.functions.columns import aggregate, quote_identifiers, with_sql_columns
from stationcast.llm.corpus import settle
from stationcast.operators.joins import salted_join

# Matches the record types that hold fetched content. Each such record defines one capture.
IS_RESPONSE = "coalesce(record_type IN ('response', 'revisit', 'resource'), false)"


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map non-response records to the nearest response via concurrent-to links; ties go to the smallest id."""
    directed_edges = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    # Treat edges as undirected: crawlers differ on whether the request references the response or vice versa.
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    frontier = records.filter(IS_RESPONSE).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    resolved = frontier.limit(0)
    while True:
        edges = settle(
            salted_join(edges, frontier, ["record_id"], "anti", spread_by="other"),
            edges,
        )
        if edges.isEmpty():
            return resolved
        neighbors = salted_join(
            edges,
            frontier.withColumnRenamed("record_id", "other"),
            ["other"],
            spread_by="record_id",
        )
        frontier = settle(
            aggregate(neighbors, ["record_id"], {"capture_id": "min(capture_id)"})
        )
        if frontier.isEmpty():
            return resolved
        resolved = resolved.union(frontier)


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group records into rows of ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    The last three are arrays. Records are nested as structs with all their columns, and may appear in any order
    and in any file. A record not linked to a response becomes its own capture with a null response. Records are
    deduplicated by id, and missing ids are derived from the archive and position. A capture is one row unless it
    has more than ``records_per_row`` non-response records, in which case it is split into parts of about that size,
    with the response in part 0. Empty input produces empty output.
    """
    with_ids = with_sql_columns(
        records,
        {"record_id": "coalesce(record_id, concat('<', archive, '#', position, '>'))"},
    )
    record_struct = f"struct({quote_identifiers(with_ids.columns)})"
    deduped = aggregate(
        with_ids,
        ["record_id"],
        {"record": f"min_by({record_struct}, struct(archive, position))"},
    )
    records = settle(deduped.select("record.*"))

    capture_ids = _resolve_capture_ids(records)
    large_captures = settle(
        capture_ids.groupBy("capture_id").count().filter(f"count > {records_per_row}")
    )
    part_counts = large_captures.selectExpr(
        "capture_id", f"ceil(count / {records_per_row}) AS parts"
    )
    capture_ids = salted_join(
        capture_ids,
        part_counts,
        ["capture_id"],
        "left",
        spread_by="record_id",
        counts=large_captures,
    )
    non_responses = records.filter(f"NOT {IS_RESPONSE}").selectExpr(
        "record_id", f"{record_struct} AS record"
    )
    non_responses = non_responses.join(capture_ids, "record_id", "left").selectExpr(
        "coalesce(capture_id, record_id) AS capture_id",
        "int(pmod(xxhash64(record_id), coalesce(parts, 1))) AS part",
        "decode(record.record_type, 'request', 'requests', 'metadata', 'metadata', 'others') AS role",
        "record",
    )
    roles = ("requests", "metadata", "others")
    role_aggs = {
        role: f"sort_array(collect_list(record) FILTER (WHERE role = '{role}'))"
        for role in roles
    }
    responses = records.filter(IS_RESPONSE).selectExpr(
        "record_id AS capture_id", "0 AS part", f"{record_struct} AS response"
    )
    captures = responses.join(
        aggregate(non_responses, ["capture_id", "part"], role_aggs),
        ["capture_id", "part"],
        "full",
    )
    return with_sql_columns(
        captures, {role: f"coalesce({role}, array())" for role in roles}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the capture that each revisit refers to as ``original``; null for non-revisits and unmatched revisits."""
    captures = settle(captures.drop("original"))
    originals = captures.filter("response IS NOT NULL").selectExpr(
        "capture_id AS _target", "struct(*) AS original"
    )
    is_revisit = expr("response.record_type <=> 'revisit'")
    revisits = with_sql_columns(
        captures.filter(is_revisit), {"_target": "response.refers_to"}
    )
    revisits = salted_join(
        revisits, originals, ["_target"], "left", spread_by="capture_id"
    ).drop("_target")
    return revisits.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
