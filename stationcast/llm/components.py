"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.columns import aggregate
from stationcast.llm.corpus import settle
from stationcast.operators.joins import salted_join
from stationcast.operators.tasks import map_groups
from stationcast.sources.files import release


def merge(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` pair, updating ``roots`` in place to the smallest index in each component."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges: pa.Table) -> dict:
    nodes, node_indices = np.unique(
        np.append(edges["node"].to_numpy(), edges["root"].to_numpy()),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    merge(roots, *node_indices.reshape(2, -1))
    is_non_root = nodes != nodes[roots]
    return {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``root``.

    ``edges`` must have two non-null long columns. Tasks contract bounded buckets of edges into stars, then pointer
    jumping redirects each edge to its root's root, as in the small-star and large-star steps of Kiveris et al.
    (2014). Edges are hash-partitioned by their larger endpoint, so the root of a huge component doesn't cause skew.
    """
    oriented = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = settle(oriented.filter("node != root"))
    while True:
        num_buckets = max(1, math.ceil(edges.count() / links_per_task))
        bucketed = edges.selectExpr(
            "*", f"pmod(xxhash64(node), {num_buckets}) AS portion"
        )
        stars = settle(
            map_groups(
                bucketed, ["portion"], _contract_edges, "node long, root long"
            ).drop("portion"),
            edges,
        )
        min_roots = settle(
            aggregate(stars, ["node"], {"above": "min(root)", "roots": "count(*)"})
        )
        joined = salted_join(
            stars,
            min_roots.selectExpr("node AS root", "above"),
            ["root"],
            "left",
            spread_by="node",
        )
        edges = settle(
            joined.selectExpr(
                "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
            ),
            stars,
        )
        converged = (
            edges.filter("moved").isEmpty() and min_roots.filter("roots > 1").isEmpty()
        )
        release(min_roots)
        if converged:
            return edges.drop("moved")
