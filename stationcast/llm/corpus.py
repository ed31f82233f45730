"""Shared utilities for corpus operators: row keys, intermediate tables, and NumPy representations of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, inline, make_valid_utf8

from stationcast.functions.columns import quote_identifier
from stationcast.session import temporary_conf
from stationcast.sources.files import materialize, release

TEXT_SQL = "coalesce(text, '')"
# Ids may be null or duplicated, so rows are keyed by id and text hash. Unlike a bare id, this join key is null-safe.
ROW_KEY_SQL = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
# Words are separated by ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Tasks process about this many bytes of text at a time to keep temporary arrays small.
SLICE_BYTES = 1 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which shuffle files are deleted as soon as each write completes."""
    return temporary_conf(spark, SHUFFLE_CLEANUP_CONF, "true")


def settle(df: DataFrame, *upstream_dfs: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, then delete its shuffle files and release ``upstream_dfs``."""
    with eager_shuffle_cleanup(df.sparkSession):
        materialized = materialize(df)
    release(*upstream_dfs)
    return materialized


def sql_let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order. Spark would otherwise re-evaluate it per lambda call."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def join_to_documents(
    docs: DataFrame,
    annotations: DataFrame,
    join_key: str = ROW_KEY_SQL,
    how: str = "left",
) -> DataFrame:
    """Join materialized ``annotations`` to ``docs``, matching their first column to the SQL expression ``join_key``.

    Annotations grow with the corpus, so they are never broadcast. The key includes the id, so duplicate texts are
    spread across partitions. Both sides are plain scans, which lets adaptive query execution split skewed
    partitions even when both id and text repeat.
    """
    key_col, *value_cols = annotations.columns
    docs = docs.drop(*value_cols).alias("docs")
    annotations = annotations.alias("facts").hint("merge")
    return docs.join(annotations, expr(f"{join_key} = facts.{key_col}"), how).select(
        "docs.*", *map(quote_identifier, value_cols)
    )


def with_struct_fields(df: DataFrame, struct_expr: str | Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    fields = inline(
        array(expr(struct_expr) if isinstance(struct_expr, str) else struct_expr)
    )
    other_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quote_identifier, other_cols), fields)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each covering at most ``limit`` bytes plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return map(slice, [0, *splits], [*splits, len(texts)])


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF, treating null as an empty string."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts, limit)]
        )

    return arrow_udf(apply_to_slices, return_type)(make_valid_utf8(expr(TEXT_SQL)))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values."""
    values = (values ^ (values >> 31)) * GOLDEN_RATIO_64
    return values ^ (values >> 29)


class TokenizedTexts(NamedTuple):
    """Newline-terminated texts in a single byte array, with the byte range of each word."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, bounds = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, bounds, word_bounds[::2].copy(), word_bounds[1::2].copy())

    def counts(self, bounds: np.ndarray) -> np.ndarray:
        """Count the words between each pair of consecutive byte offsets."""
        return np.diff(np.searchsorted(self.starts, bounds))

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes, which is sufficient for statistics."""
        view = sliding_uint64_view(np.pad(self.data, (0, 8)))
        lengths = (self.ends - self.starts).astype(np.uint64)
        unused_bits = (8 - np.minimum(lengths, 8)) * 8
        head = view[self.starts] << unused_bits
        tail = view[np.maximum(self.ends - 8, self.starts)] << unused_bits
        return mix64(mix64(head + lengths) + tail)


def sizes_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group id of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)
