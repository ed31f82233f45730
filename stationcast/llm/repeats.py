"""Exact substring deduplication using a suffix array partitioned into buckets of bounded size.

Texts are split into segments, keyed so that equal windows land in the same bucket (see ``anchors``). Only segments
with a repeated key are shuffled, and identical segments are collapsed to one row. Each bucket is then sorted and
scanned for maximal repeats (see the ``suffix_array`` module). Hashes are only used for bucketing; repeats are
confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.functions.columns import aggregate, with_sql_columns
from stationcast.llm import anchors
from stationcast.llm.corpus import (
    ROW_KEY_SQL,
    TEXT_SQL,
    join_to_documents,
    sql_let,
    settle,
    iter_text_slices,
)
from stationcast.llm.suffix_array import (
    get_covered_ranges,
    find_maximal_repeats,
    build_suffix_array,
)
from stationcast.operators.joins import salted_join
from stationcast.sources.files import scratch_scope

SEGMENT_OCCURRENCE_SCHEMA = "key long, anchor int, content binary, starts array<long>"
BUCKET_SCHEMA = """key long, suffixes array<struct<segment: long, offset: int>>,
    repeats array<struct<first: int, last: int, length: int, occurrences: long>>,
    covered array<struct<segment: long, start: int, end: int>>"""
# Approximate number of parts that each segment of a hot bucket is split into per pass.
FAN_OUT = 13
SUFFIXES_PER_BATCH = 50_000


@dataclass(frozen=True)
class RepeatSettings:
    # Minimum length of a repeated substring, in bytes.
    window: int = 200
    # Buckets with more distinct segments than this are split further. This does not affect which bytes are matched.
    bucket_segments: int = 2048

    def __post_init__(self):
        if not 8 <= self.window <= anchors.SCAN_BLOCK_BYTES // 2:
            raise ValueError(
                f"The window must be 8 to {anchors.SCAN_BLOCK_BYTES // 2} bytes long"
            )


@dataclass(frozen=True)
class RepeatIndex:
    """The suffix array and maximal repeats of each bucket, plus segment occurrences in the documents (``places``)."""

    buckets: DataFrame
    places: DataFrame

    def _at_places(self, segment_df: DataFrame) -> DataFrame:
        """Join segment-level rows to every text that contains the segment."""
        return salted_join(self.places, segment_df, ["key", "segment"], spread_by="row")

    def _members(self) -> DataFrame:
        """Return the ``row`` and ``start`` of every occurrence of each ``part`` (a maximal repeat within a bucket)."""
        parts = self.buckets.selectExpr(
            "key", "suffixes", "inline(repeats)"
        ).selectExpr(
            "key",
            "struct(key, first, length, occurrences) AS part",
            "inline(slice(suffixes, first + 1, last - first + 1))",
        )
        start_sql = "explode(transform(starts, origin -> origin + offset)) AS start"
        return self._at_places(parts).selectExpr("part", "row", start_sql)

    def groups(self) -> DataFrame:
        """Return one row per repeat occurrence: ``group_id``, ``length``, ``occurrences``, ``doc_id`` and ``start``.

        A long repeat spans many buckets. Its parts overlap and share the same occurrence pattern, so they are merged
        here. If a substring of the repeat also occurs elsewhere, the repeat may be reported as separate groups
        before, within and after that substring.
        """
        members = settle(self._members())
        first_occurrences = settle(
            aggregate(members, ["part"], {"lead": "min(struct(row, start))"})
        )
        join_members = partial(
            salted_join, members, keys=["part"], spread_by="row, start"
        )
        pattern_agg = {
            "pattern": "sum(cast(xxhash64(row, start - lead.start) AS decimal(20)))"
        }
        parts = aggregate(
            join_members(first_occurrences), ["part", "lead"], pattern_agg
        )
        # Each window partition only holds parts that first occur in the same text, so the text length bounds its size.
        window_spec = "PARTITION BY lead.row, pattern ORDER BY lead.start, part"
        previous_end_sql = f"max(lead.start + part.length) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        parts = with_sql_columns(
            parts, {"opener": f"if(lead.start <= {previous_end_sql}, NULL, part)"}
        )
        parts = with_sql_columns(
            parts, {"opener": f"last(opener, true) OVER ({window_spec})"}
        )
        merged_repeats = aggregate(
            parts,
            ["opener"],
            {"length": "max(lead.start + part.length) - min(lead.start)"},
        )
        return join_members(
            settle(
                merged_repeats.withColumnRenamed("opener", "part"), first_occurrences
            )
        ).selectExpr(
            "xxhash64(part) AS group_id",
            "length",
            "part.occurrences",
            "row.doc_id",
            "start",
        )

    def spans(self) -> DataFrame:
        """Return the sorted, merged byte ranges (end exclusive) covered by repeats, for each ``row`` that has any."""
        covered_df = self._at_places(self.buckets.selectExpr("key", "inline(covered)"))
        absolute_ranges_sql = "transform(starts, origin -> struct(origin + start AS start, origin + end AS end))"
        ranges = covered_df.selectExpr(
            "row", f"explode({absolute_ranges_sql}) AS range"
        )
        # Merge intervals: with starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
        merged_sql = sql_let(
            """zip_with(filter(lows, (low, i) -> i = 0 OR low > get(highs, i - 1)),
                        filter(highs, (high, i) -> i = size(highs) - 1 OR get(lows, i + 1) > high),
                        (low, high) -> struct(low AS start, high AS end))""",
            lows="sort_array(ranges.start)",
            highs="sort_array(ranges.end)",
        )
        return aggregate(ranges, ["row"], {"ranges": "collect_set(range)"}).selectExpr(
            "row", f"{merged_sql} AS spans"
        )


def _count_keys(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            segments = anchors.split_into_segments(batch["text"][text_slice], window)
            keys = pa.table(
                {
                    "text_hash": batch["text_hash"][text_slice].take(segments.texts),
                    "key": segments.keys,
                }
            )
            yield from keys.group_by(keys.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()


def _with_repeated_keys(docs: DataFrame, window: int) -> DataFrame:
    """Return ``row``, ``text`` and the repeated ``keys`` of each document with a key that occurs more than once."""
    hashed_df = with_sql_columns(docs, {"text_hash": "xxhash64(text)"})
    count_keys = partial(_count_keys, window=window)
    key_counts = settle(
        hashed_df.drop("doc_id").mapInArrow(
            count_keys, "text_hash long, key long, count_all long"
        )
    )
    repeated_keys = settle(
        aggregate(key_counts, ["key"], {"count": "sum(count_all)"}).where("count > 1")
    )
    # Duplicate texts produce identical rows here, so salt by the row index in the file to tell them apart.
    indexed_df = key_counts.select("*", "_metadata.row_index")
    text_keys = salted_join(
        indexed_df,
        repeated_keys.select("key"),
        ["key"],
        "semi",
        spread_by="row_index",
        counts=repeated_keys,
    )
    # Every copy of a text contains all of its keys, so the mean count per key is an upper bound on the number of copies.
    agg_exprs = {
        "keys": "collect_set(key)",
        "count": "sum(count_all) DIV size(collect_set(key))",
    }
    text_keys = settle(
        aggregate(text_keys, ["text_hash"], agg_exprs), key_counts, repeated_keys
    )
    candidates = salted_join(
        hashed_df,
        text_keys,
        ["text_hash"],
        spread_by="doc_id",
        counts=text_keys,
        may_broadcast=False,
    )
    return candidates.selectExpr(f"{ROW_KEY_SQL} AS row", "text", "keys")


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the segments that match their row's ``keys``, deduplicated within each text and with all start offsets."""
    for chunk in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        segments = anchors.split_into_segments(chunk["text"], window)
        is_repeated = pc.is_in(segments.keys, chunk["keys"].flatten()).to_numpy(
            zero_copy_only=False
        )
        fields = (
            segments.texts,
            segments.keys,
            segments.starts,
            segments.ends,
            segments.anchors,
            segments.text_bounds[segments.texts],
        )
        data = segments.data.tobytes()
        starts_by_segment = defaultdict(list)
        for text_index, key, start, end, anchor, text_start in zip(
            *(field[is_repeated].tolist() for field in fields)
        ):
            starts_by_segment[text_index, key, anchor - start, data[start:end]].append(
                start - text_start
            )
        if starts_by_segment:
            text_indices, *segment_columns = map(list, zip(*starts_by_segment))
            yield pa.record_batch(
                [
                    chunk["row"].take(text_indices),
                    *segment_columns,
                    list(starts_by_segment.values()),
                ],
                schema=layout,
            )


def _split_hot_buckets(
    occurrences: DataFrame, window: int, band_width: int
) -> DataFrame:
    """Group windows into bands of ``band_width`` anchor offsets and rekey each band by the bytes its windows share.

    Equal windows still land in the same bucket, but the many different contexts of a common phrase no longer do.
    """
    min_offset_sql = f"(anchor - octet_length(content) + {window})"
    banded_df = occurrences.selectExpr(
        "*",
        f"explode(sequence({min_offset_sql} DIV {band_width}, anchor DIV {band_width})) AS band",
    )
    bounds = {
        "low": f"greatest({min_offset_sql}, band * {band_width})",
        "high": f"least(anchor, (band + 1) * {band_width} - 1)",
    }
    return with_sql_columns(banded_df, bounds).selectExpr(
        "row",
        f"xxhash64(key, band, substring(content, anchor - band * {band_width} + 1, {window - band_width + 1})) AS key",
        "int(high) AS anchor",
        f"substring(content, anchor - high + 1, high - low + {window}) AS content",
        "transform(starts, origin -> origin + anchor - high) AS starts",
    )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], window: int, layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results, num_suffixes = [], 0
    for key, bucket in groupby(rows, itemgetter(0)):
        suffixes = build_suffix_array([row[1:] for row in bucket], window)
        if repeats := list(find_maximal_repeats(suffixes, window)):
            suffix_positions = [(suffix.segment, suffix.offset) for suffix in suffixes]
            results.append(
                (key, suffix_positions, repeats, get_covered_ranges(suffixes, repeats))
            )
            num_suffixes += len(suffixes)
        if num_suffixes > SUFFIXES_PER_BATCH:
            yield pa.record_batch([*map(list, zip(*results))], schema=layout)
            results, num_suffixes = [], 0
    if results:
        yield pa.record_batch([*map(list, zip(*results))], schema=layout)


def _build_bucket_index(segments: DataFrame, window: int) -> DataFrame:
    scan = partial(
        _scan_buckets,
        window=window,
        layout=to_arrow_schema(StructType.fromDDL(BUCKET_SCHEMA)),
    )
    return (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(scan, BUCKET_SCHEMA)
    )


def _exclude_hot_keys(segments: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return salted_join(
        segments, hot_keys, ["key"], "anti", spread_by="segment", counts=hot_keys
    )


def index_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> RepeatIndex:
    """Index all substrings of at least ``window`` UTF-8 bytes that occur at two or more positions in the corpus."""
    window = settings.window
    candidates = _with_repeated_keys(
        docs.select("doc_id", "text").where(f"octet_length(text) >= {window}"), window
    )
    schema = StructType(
        [candidates.schema["row"], *StructType.fromDDL(SEGMENT_OCCURRENCE_SCHEMA)]
    )
    occurrences = candidates.mapInArrow(
        partial(_extract_segments, window=window, layout=to_arrow_schema(schema)),
        schema,
    )

    levels = []
    band_width = anchors.count_anchor_positions(window)
    while True:
        occurrences = settle(
            with_sql_columns(occurrences, {"segment": "xxhash64(anchor, content)"})
        )
        segments = settle(
            aggregate(
                occurrences,
                ["key", "segment", "anchor", "content"],
                {"copies": "sum(size(starts))"},
            )
        )
        hot_keys = settle(
            segments.groupBy("key")
            .count()
            .where(col("count") > settings.bucket_segments)
        )
        # At a band width of 1 the key covers the whole window, so each bucket holds one distinct segment.
        is_last_level = band_width == 1 or hot_keys.isEmpty()
        buckets = _build_bucket_index(
            segments if is_last_level else _exclude_hot_keys(segments, hot_keys), window
        )
        levels.append(
            (
                settle(buckets, segments),
                occurrences.select("key", "segment", "row", "starts"),
            )
        )
        if is_last_level:
            return RepeatIndex(
                *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels))
            )
        band_width = math.ceil(band_width / FAN_OUT)
        occurrences = _split_hot_buckets(
            salted_join(occurrences, hot_keys, ["key"], "semi", spread_by="row"),
            window,
            band_width,
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add the byte ``spans`` covered by any occurrence of a repeat, and the remaining bytes as ``kept``.

    Repeats are detected on the original input. They may overlap or recur within one text, but never cross text
    boundaries. A span boundary can split a multibyte character, so ``kept`` is binary. Null and short texts have no
    spans. Each row is treated as a separate text regardless of its ID, so duplicate rows count as repeats of each
    other. Empty input produces empty output.
    """
    with scratch_scope() as retain:
        spans = retain(settle(index_repeats(docs, settings).spans()))
    annotated_df = with_sql_columns(
        join_to_documents(docs, spans), {"spans": "coalesce(spans, array())"}
    )
    gaps_sql = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(octet_length(bytes))),
                       (low, high) -> string(substring(bytes, low + 1, high - low)))"""
    return with_sql_columns(
        annotated_df,
        {
            "kept": sql_let(
                f"binary(array_join({gaps_sql}, ''))", bytes=f"binary({TEXT_SQL})"
            )
        },
    )
