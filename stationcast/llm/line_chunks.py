"""Deduplicate runs of lines using content-defined chunking, without Python UDFs.

A chunk boundary is placed wherever a rolling hash over consecutive line hashes is a multiple of three. Boundaries
depend only on the lines in the hash window, so a passage is split the same way at any position. Chunks average three
lines.

Short passages and the edges of long ones don't fill a whole chunk. Every run of ``least_lines`` lines outside the
duplicate chunks is therefore compared too, so a duplicate passage is removed in full wherever the boundaries fall.

Only non-blank lines are hashed, numbered and compared, so blank lines don't affect matching. A blank line is kept or
removed with the preceding non-blank line, or with the first non-blank line if it is at the start of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate
from stationcast.llm.corpus import (
    ROW_KEY_SQL,
    WHITESPACE_CHARS,
    TEXT_SQL,
    join_to_documents,
    sql_let,
    settle,
    with_struct_fields,
)
from stationcast.operators.joins import salted_join
from stationcast.sources.files import scratch_scope

MEAN_CHUNK_LINES = 3
LINES_SQL = rf"split({TEXT_SQL}, '\n')"
HAS_WORD = f"RLIKE r'[^{WHITESPACE_CHARS}]'"
NON_BLANK_LINES_SQL = f"filter({LINES_SQL}, line -> line {HAS_WORD})"


@dataclass(frozen=True)
class ChunkSettings:
    # Rolling hash window size, in lines.
    window: int = 2
    # Minimum passage length, in non-blank lines. Shorter passages are never removed, however often they repeat.
    least_lines: int = 2

    def __post_init__(self):
        if not 1 <= self.window <= 64:
            raise ValueError("The rolling hash covers 1 to 64 lines")
        if self.least_lines < 1:
            raise ValueError("A passage has at least one line")


def spans(settings: ChunkSettings = ChunkSettings()) -> str:
    """Build the SQL expression for the spans of ``text`` to compare: its chunks and its runs of ``least_lines`` lines.

    Each element has a ``hash`` and a ``span`` struct with the ``first`` and ``last`` line, an ``is_chunk`` flag, and the
    index of the containing ``chunk``, which is -1 for a run that crosses a chunk boundary.
    """
    lagged = [
        f"coalesce(get(hashes, i - {lag}), 0L)" for lag in range(1, settings.window)
    ]
    rotated = [
        f"(shiftleft({h}, {lag}) | shiftrightunsigned({h}, {64 - lag}))"
        for lag, h in enumerate(lagged, 1)
    ]
    is_chunk_start = f"i = 0 OR pmod(get(rolling, i), {MEAN_CHUNK_LINES}) = 0"
    last_offset = settings.least_lines - 1
    chunk_sql = "struct(cuts[c] AS first, cuts[c + 1] - 1 AS last, true AS is_chunk, c AS chunk)"
    run_sql = f"struct(i AS first, i + {last_offset} AS last, false AS is_chunk, if(i + {last_offset} < cuts[c + 1], c, -1) AS chunk)"
    chunk_spans_sql = f"concat(array({chunk_sql}), transform(sequence(cuts[c], cuts[c + 1] - 1), i -> {run_sql}))"
    hash_sql = (
        "xxhash64(s.is_chunk, transform(sequence(s.first, s.last), i -> hashes[i]))"
    )
    return sql_let(
        f"transform(eligible, s -> struct({hash_sql} AS hash, s AS span))",
        texts=NON_BLANK_LINES_SQL,
        hashes="transform(texts, line -> xxhash64(line))",
        rolling=f"transform(hashes, (own, i) -> {' ^ '.join(['own', *rotated])})",
        cuts=f"concat(filter(sequence(0, size(texts)), i -> {is_chunk_start}), array(size(texts)))",
        every=f"flatten(transform(sequence(0, size(cuts) - 2), c -> {chunk_spans_sql}))",
        eligible=f"filter(every, s -> s.last - s.first >= {last_offset} AND s.first >= 0 AND s.last < size(texts))",
    )


def find_duplicate_spans(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return the ``row`` key and span of each duplicate chunk or run.

    A span is a duplicate if it also occurs in a document with a smaller id, or earlier in the same text without
    overlapping. Runs inside a duplicate chunk are omitted.
    """
    docs = docs.select("doc_id", "text")
    hashed_df = settle(_explode_spans(docs, spans(settings)))
    # Hashes only select candidates. Content is fetched for those spans alone and compared to confirm each match.
    hash_counts_df = settle(hashed_df.groupBy("hash").count().filter("count > 1"))
    skew_join = partial(
        salted_join, spread_by="row, span", counts=hash_counts_df, may_broadcast=False
    )
    matched_df = skew_join(hashed_df, hash_counts_df.select("hash"), ["hash"], "semi")
    spans_by_row_df = settle(
        aggregate(matched_df, ["row"], {"wanted": "collect_set(struct(hash, span))"}),
        hashed_df,
    )
    content_sql = r"array_join(transform(sequence(w.span.first, w.span.last), i -> texts[i]), '\n')"
    candidates_sql = sql_let(
        f"transform(wanted, w -> struct(w.hash AS hash, w.span AS span, {content_sql} AS content))",
        texts=NON_BLANK_LINES_SQL,
    )
    candidates_df = settle(
        _explode_spans(
            join_to_documents(docs, spans_by_row_df, how="inner"), candidates_sql
        ),
        spans_by_row_df,
    )

    def find_later_occurrences(df: DataFrame) -> DataFrame:
        first_occurrence_agg = {
            "original": "min(struct(row.doc_id IS NULL AS has_no_id, row, span))"
        }
        joined_df = skew_join(
            df,
            settle(aggregate(df, ["hash", "content"], first_occurrence_agg)),
            ["hash", "content"],
        )
        return joined_df.filter(
            "row != original.row OR span.first > original.span.last"
        ).select("row", "span.*")

    duplicate_chunks_df = settle(
        find_later_occurrences(candidates_df.filter("span.is_chunk"))
    )
    # Skip runs inside a duplicate chunk: they are removed with the chunk and can't be a first occurrence.
    runs_df = candidates_df.filter("NOT span.is_chunk").selectExpr("*", "span.chunk")
    remaining_runs_df = settle(
        runs_df.join(duplicate_chunks_df.hint("merge"), ["row", "chunk"], "anti"),
        candidates_df,
    )
    return duplicate_chunks_df.unionByName(find_later_occurrences(remaining_runs_df))


def _explode_spans(docs: DataFrame, spans_sql: str) -> DataFrame:
    return docs.selectExpr("*", f"{ROW_KEY_SQL} AS row").selectExpr(
        "row", f"inline({spans_sql})"
    )


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence; add ``n_lines`` and ``n_removed_lines``.

    Every row is returned, with ``removed_chunks`` listing the indices of chunks that are duplicates in full. Lines
    removed outside those chunks count only towards ``n_removed_lines``. Null text stays null, and a text with all its
    lines removed becomes empty. Rows with a null id are ordered last, and rows sharing an id are ordered by text hash.
    Rows with the same id and text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    removed_indices_sql = """struct(sort_array(collect_set(if(is_chunk, chunk, NULL))) AS chunks,
                        flatten(collect_set(sequence(first, last))) AS lines)"""
    with scratch_scope() as keep:
        removed_df = keep(
            settle(
                aggregate(
                    find_duplicate_spans(docs, settings),
                    ["row"],
                    {"removed_chunks": removed_indices_sql},
                )
            )
        )
    line_range_sql = "sequence(if(n = 0, 0, worded[n]), coalesce(get(worded, n + 1), size(texts)) - 1)"
    result_sql = sql_let(
        r"""struct(if(text IS NULL, NULL, array_join(kept, '\n')) AS text, bigint(size(texts)) AS n_lines,
                   bigint(size(texts) - size(kept)) AS n_removed_lines,
                   coalesce(removed_chunks.chunks, array()) AS removed_chunks)""",
        texts=LINES_SQL,
        gone="coalesce(removed_chunks.lines, array())",
        worded=f"if(size(gone) = 0, array(0), filter(sequence(0, size(texts) - 1), i -> texts[i] {HAS_WORD}))",
        places=f"flatten(transform(array_except(sequence(0, size(worded) - 1), gone), n -> {line_range_sql}))",
        kept="transform(places, i -> texts[i])",
    )
    return with_struct_fields(join_to_documents(docs, removed_df), result_sql)
