import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stationcast.llm import gray_index, jobs
from stationcast.llm.components import connected_components
from stationcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import get_executed_plan


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    groups = np.arange(len(values))
    while not np.array_equal(
        propagated := np.where(adjacency, groups, len(values)).min(axis=1), groups
    ):
        groups = propagated[propagated]
    return groups.tolist()


def test_near_duplicates_job_matches_brute_force(spark, small_tables, tmp_path):
    base_words = generate_text(1, 600).split(" ")
    edited_rows = [
        (9200 + i, " ".join(base_words[: 9 * i] + ["EDIT"] + base_words[9 * i + 2 :]))
        for i in range(50)
    ]
    rows = (
        read_sample_rows(small_tables)
        + edge_case_rows()
        + edited_rows
        + [(9100, " ONE\t"), (9101, "É b c"), (9102, "é b c")]
    )
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_groups(fingerprints, 4)
    id_group_pairs = [
        (row[0], group) for row, group in zip(rows, groups) if row[0] is not None
    ]
    min_id_by_group = {
        group: doc_id for doc_id, group in sorted(id_group_pairs, reverse=True)
    }
    expected = [
        (row[0], f"{value:016x}", min_id_by_group.get(group))
        for row, value, group in zip(rows, fingerprints, groups)
    ]
    assert Counter(
        map(
            tuple,
            jobs.near_duplicates(spark, write_documents(tmp_path, rows)).collect(),
        )
    ) == Counter(expected)


def test_band_width_increases_with_corpus_size():
    layouts = [
        gray_index.BandLayout.suited_to(count, 4)
        for count in (0, 10**6, 10**8, 10**10, 10**12)
    ]
    assert [(len(layout.orders), layout.bits) for layout in layouts] == [
        (5, 12),
        (5, 12),
        (15, 20),
        (35, 27),
        (70, 32),
    ]


@pytest.mark.parametrize("distance, blocks", [(0, 1), (4, 5), (4, 7), (4, 8), (32, 33)])
def test_block_permutation_round_trips(spark, distance, blocks):
    layout = gray_index.BandLayout(distance, blocks)
    fingerprints = [-(2**63), -0x1234_5678_9ABC_DEF1, -1, 0, 0x7EDC_BA98_7654_3213]
    trees = (
        layout.arrange(spark.createDataFrame(pa.table({"fingerprint": fingerprints})))
        .toPandas()
        .groupby("tree")
        .value
    )
    assert len(trees) == len(layout.orders)
    assert all(
        sorted(layout.restore(values.to_numpy().view(np.uint64), tree)) == fingerprints
        for tree, values in trees
    )


@pytest.mark.parametrize(
    "distance, page_size, chance_matches", [(4, 16, 512), (7, 300, 512), (4, 128, 1e-5)]
)
def test_index_preserves_connectivity_across_pages(
    spark, monkeypatch, distance, page_size, chance_matches
):
    monkeypatch.setattr(gray_index, "FAN_OUT", 8)
    monkeypatch.setattr(gray_index, "CHANCE_MATCHES", chance_matches)
    rng = random.Random(distance)
    values = {0, 2**64 - 1, 2**63}
    for cluster_index in range(60):
        value = center = rng.getrandbits(64)
        for _ in range(8 if cluster_index else 300):
            flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
            value = (value if cluster_index else center) ^ sum(
                1 << bit for bit in flipped_bits
            )
            values.add(value)
    fingerprints = np.sort(np.array(list(values), np.uint64).view(np.int64))
    edges_df = gray_index.find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        page_size,
    )
    roots = fingerprints[reference_groups(fingerprints.view(np.uint64), distance)]
    expected = {node: root for node, root in zip(fingerprints, roots) if node != root}
    assert dict(connected_components(edges_df).collect()) == expected


def test_connected_components_with_edges_split_across_tasks(spark):
    chain = random.Random(1).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4970, 5030)),
        (7000, 7000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=20
    ).collect()
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (leaf, 4970) for leaf in range(4971, 5030)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_drop_near_duplicates_keeps_one_intact_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        edge_case_rows()
        + [(9008, generate_text(9008, 90), "en"), (None, generate_text(1_9009, 80))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    # One shuffle for the texts and one for the group representatives.
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2
    actual = deduplicated_df.collect()
    assert set(actual) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter(
        [9001, *range(9004, 9010), 9009, None, -(2**63)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
