"""Exact top-k inner-product search by columnar branch and bound (after de Vries et al., 2002).

Query blocks are cross joined with candidate blocks to form tiles of bounded size. Each tile stores its candidates by
dimension and accumulates scores a few dimensions at a time. By Cauchy-Schwarz, the remaining score is bounded by the
norms of both vectors' remaining components, so candidates that can't reach the top k are pruned before their other
dimensions are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate
from stationcast.llm.corpus import settle
from stationcast.operators.ordering import top_n_per_key
from stationcast.operators.tasks import map_cogroups

INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class SearchSettings:
    k: int = 10
    # These sizes bound a task's memory and work; the result doesn't depend on them.
    candidates_per_tile: int = 16_384
    queries_per_tile: int = 32_768
    dimensions_per_block: int = 16


def quantize(embeddings_df: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantized to an integer ``vector``, floor(scale * x), for exact scoring.

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    valid_df = embeddings_df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def branch_and_bound(
    columns: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    query: np.ndarray,
    k: int,
    block_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate indices in ``active`` that may be in the top ``k``, including ties, and their full scores.

    ``columns`` has one row per dimension, and ``sq_norms`` holds each candidate's squared L2 norm.
    """
    # Process the query's largest components first, since they tighten the bound fastest.
    dim_order = np.argsort(-np.abs(query), kind="stable")
    scores = np.zeros(len(active), columns.dtype)
    sq_norms = sq_norms[active]
    for start in range(0, len(dim_order), block_size):
        for dim in dim_order[start : start + block_size]:
            values = columns[dim].take(active)
            scores += query[dim] * values
            sq_norms -= values * values
        if len(active) > k:
            remaining_dims = dim_order[start + block_size :]
            top_k = np.argpartition(scores, -k)[-k:]
            threshold = (
                scores[top_k]
                + query[remaining_dims] @ columns[np.ix_(remaining_dims, active[top_k])]
            ).min()
            # Widen the bound by more than any floating-point rounding error.
            max_gain = np.sqrt(
                sq_norms.astype(float)
                * float(query[remaining_dims] @ query[remaining_dims])
            ) * (1 + 1e-9)
            keep_indices = np.flatnonzero(threshold - scores <= max_gain)
            active = active[keep_indices]
            scores = scores[keep_indices]
            sq_norms = sq_norms[keep_indices]
    return active, scores


def _as_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(
    queries: pa.Table, candidates: pa.Table, settings: SearchSettings
) -> dict:
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        ),
    )
    query_matrix, candidate_matrix = _as_matrix(
        queries["vector"], num_dims
    ), _as_matrix(candidates["vector"], num_dims)
    if (
        max(
            np.square(matrix, dtype=float).sum(axis=1).max()
            for matrix in (query_matrix, candidate_matrix)
        )
        >= 2.0**61
    ):
        # Fall back to Python integers, which are slow but don't overflow.
        query_matrix, candidate_matrix = query_matrix.astype(
            object
        ), candidate_matrix.astype(object)
    columns = np.ascontiguousarray(candidate_matrix.T)
    sq_norms = (candidate_matrix * candidate_matrix).sum(axis=1)

    ids, results = candidates["vec_id"].to_numpy(), []
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix):
        eligible = np.flatnonzero(ids != query_id)
        active, scores = branch_and_bound(
            columns,
            sq_norms,
            eligible,
            query,
            settings.k,
            settings.dimensions_per_block,
        )
        top_k = np.lexsort((ids[active], -scores))[: settings.k]
        scores = np.clip(scores[top_k], INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        results.append((np.full(len(top_k), query_id), ids[active[top_k]], scores))
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def search_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the schema returned by ``quantize``. Ties are broken by the smaller id, and a query never
    matches its own id. Rows are deduplicated, and a query id with several vectors uses the smallest. Shorter vectors
    are zero-padded, and scores are clipped to the int64 range. The result is empty if either input is empty.
    """
    queries_df = settle(aggregate(queries_df, ["vec_id"], {"vector": "min(vector)"}))
    candidates_df = settle(candidates_df.select("vec_id", "vector").distinct())
    block_counts = {
        "query_block": max(
            1, math.ceil(queries_df.count() / settings.queries_per_tile)
        ),
        "candidate_block": max(
            1, math.ceil(candidates_df.count() / settings.candidates_per_tile)
        ),
    }

    def assign_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        hash_expr = (
            f"pmod(xxhash64(vec_id, vector), {block_counts[hash_col]}) AS {hash_col}"
        )
        return df.selectExpr(
            "*",
            hash_expr,
            f"explode(sequence(0L, {block_counts[replica_col] - 1})) AS {replica_col}",
        )

    tile_top_k_df = map_cogroups(
        assign_tiles(queries_df, "query_block", "candidate_block"),
        assign_tiles(candidates_df, "candidate_block", "query_block"),
        list(block_counts),
        partial(_search_tile, settings=settings),
        "query_id long, vec_id long, score long",
    )
    top_k_df = top_n_per_key(
        tile_top_k_df, ["query_id"], "score DESC, vec_id", settings.k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
