"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into shards of bounded size. Within a shard, each document is assigned to the shortest
context window it fits in. Tiers are packed from longest to shortest, with gaps filled from the shorter tiers. Sequences
of the same tier and similar attention cost are then grouped into steps to balance load across data-parallel workers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationcast.llm.corpus import TEXT_SQL, sql_let
from stationcast.llm.tokens import Encoder, broadcast_encoder
from stationcast.session import get_shuffle_parallelism

SEQUENCE_SCHEMA = (
    "sequence_id long, step_id long, step_slot int, context int, attention_cost long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Added to each row's text size so that empty documents also count towards the shard size.
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class PackingSettings:
    contexts: tuple[int, ...] = (512, 1024, 2048, 4096)
    sequences_per_step: int = 8
    end_of_document: int = 2
    shard_bytes: int = 12 << 20
    tokenizer_path: str | None = None

    def __post_init__(self):
        if min(self.contexts, default=0) < 1 or self.sequences_per_step < 1:
            raise ValueError(
                "Packing needs positive context sizes and at least one sequence per step"
            )


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class _PiecePool:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, max_length: int):
        self.counts = np.zeros(max_length + 1, np.int64)
        self.pieces: dict[int, list[Piece]] = defaultdict(list)

    def put(self, piece: Piece) -> None:
        self.counts[piece.length] += 1
        self.pieces[piece.length].append(piece)

    def has_longer_than(self, length: int) -> bool:
        return bool(self.counts[length + 1 :].any())

    def fill(self, context_size: int) -> list[Piece]:
        """Take the longest piece, then add others until they total ``context_size`` tokens or the pool is empty."""
        sequence = [self._take(np.flatnonzero(self.counts)[-1])]
        gap = context_size - sequence[0].length
        while gap and self.has_longer_than(0):
            sequence.append(self._take_for(gap))
            gap -= sequence[-1].length
        return sequence

    def _take(self, length: int) -> Piece:
        self.counts[length] -= 1
        return self.pieces[length].pop()

    def _take_for(self, gap: int) -> Piece:
        """Take a piece for the gap, preferring one that fills it alone or in a pair. Split a piece only if none fits."""
        if self.counts[gap]:
            return self._take(gap)
        if len(fitting_lengths := np.flatnonzero(self.counts[:gap])):
            # Pick the most balanced pair to save short pieces, which the shorter tiers need to fill their own gaps.
            paired_lengths = fitting_lengths[
                self.counts[gap - fitting_lengths] > (2 * fitting_lengths == gap)
            ]
            return self._take(
                paired_lengths[len(paired_lengths) // 2]
                if len(paired_lengths)
                else fitting_lengths[-1]
            )
        doc_index, start, length = self._take(np.flatnonzero(self.counts)[0])
        self.put(Piece(doc_index, start + gap, length - gap))
        return Piece(doc_index, start, gap)


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Return the sum of squared piece lengths, since attention is quadratic within each piece."""
    return sum(piece.length**2 for piece in sequence)


def plan_steps(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[tuple[int, tuple[list[Piece], ...]]]:
    """Yield each step's context size and sequences. Only the last step can have too few sequences or tokens."""
    tiers = sorted(set(settings.contexts), reverse=True)
    step_size = settings.sequences_per_step
    pool = _PiecePool(tiers[0])
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[0]):
            pool.put(Piece(doc_index, start, min(tiers[0], length - start)))

    for context_size, next_context_size in zip(tiers, [*tiers[1:], 0]):
        sequences = []
        # Pack all pieces too long for the next tier, then use shorter ones to complete this tier's last step.
        while pool.has_longer_than(
            0 if len(sequences) % step_size else next_context_size
        ):
            sequences.append(pool.fill(context_size))
        sequences.sort(
            key=lambda pieces: (
                -sum(piece.length for piece in pieces),
                -attention_cost(pieces),
            )
        )
        for step in batched(sequences, step_size):
            yield context_size, step


def _pack_rows(
    rows: pa.Table, encoder: Encoder, first_step_id: int, settings: PackingSettings
) -> Iterator[dict]:
    token_ids, bounds = encoder.encode(rows["text"].combine_chunks())
    token_ids = np.insert(token_ids, bounds[1:], settings.end_of_document).astype(
        "<u4", copy=False
    )
    doc_tokens = np.split(token_ids, (bounds + np.arange(len(bounds)))[1:-1])
    doc_ids = rows["doc_id"].to_pylist()
    for step_id, (context_size, step) in enumerate(
        plan_steps([*map(len, doc_tokens)], settings), first_step_id
    ):
        for slot, sequence in enumerate(step):
            offsets = accumulate((piece.length for piece in sequence), initial=0)
            yield {
                "sequence_id": step_id * settings.sequences_per_step + slot,
                "step_id": step_id,
                "step_slot": slot,
                "context": context_size,
                "attention_cost": attention_cost(sequence),
                "token_ids": b"".join(
                    doc_tokens[doc_index][start : start + length]
                    for doc_index, start, length in sequence
                ),
                "pieces": [
                    (
                        doc_ids[doc_index],
                        start,
                        length,
                        len(doc_tokens[doc_index]),
                        offset,
                    )
                    for (doc_index, start, length), offset in zip(sequence, offsets)
                ],
            }


def _split_oversized_shard(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or as several if skew from duplicate rows pushes it over ``max_bytes``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_documents(
    docs: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents into sequences, one per row, with ``token_ids`` (32-bit little-endian) and their ``pieces``.

    Every token of every row, including an appended end-of-document token, belongs to exactly one piece. All but one
    sequence per shard fill their ``context`` exactly. A null or empty text yields only the end-of-document token, a
    text longer than the largest context is split, and duplicate rows are packed once per occurrence. Empty input
    returns an empty DataFrame. The result depends only on the rows and settings, not on row order or the cluster.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    get_encoder = broadcast_encoder(spark, settings.tokenizer_path)
    arrow_schema = to_arrow_schema(schema)
    total_bytes = (
        docs.selectExpr(
            f"sum(octet_length({TEXT_SQL}) + {ROW_OVERHEAD_BYTES})"
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / settings.shard_bytes)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_step_id = key[0].as_py() << 28
        for rows in _split_oversized_shard(batches, 2 * settings.shard_bytes):
            for sequences in batched(
                _pack_rows(rows, get_encoder(), next_step_id, settings), 256
            ):
                next_step_id = sequences[-1]["step_id"] + 1
                yield pa.RecordBatch.from_pylist(list(sequences), arrow_schema)

    sharded_df = docs.selectExpr(
        f"int(pmod(xxhash64(doc_id, text), {num_shards})) AS shard",
        "bigint(doc_id) AS doc_id",
        f"make_valid_utf8({TEXT_SQL}) AS text",
    )
    sharded_df = sharded_df.repartitionById(
        min(num_shards, get_shuffle_parallelism(spark)), col("shard")
    )
    return (
        sharded_df.sortWithinPartitions("shard", "doc_id", "text")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its source, position, token ids and their CRC-32."""
    pieces_sql = "transform(pieces, piece -> struct(piece, substring(ids, 4 * piece.offset + 1, 4 * piece.length) AS own))"
    return sequences.selectExpr(
        "*", f"inline({sql_let(pieces_sql, ids='token_ids')})"
    ).selectExpr(
        *(
            "piece.doc_id",
            "piece.start",
            "piece.length",
            "crc32(own) AS ids_crc32",
            "piece.doc_tokens",
        ),
        *(
            "sequence_id",
            "piece.offset",
            "context",
            "step_id",
            "step_slot",
            "own AS token_ids",
        ),
    )
