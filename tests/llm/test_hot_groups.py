"""Verify that splitting hot keys to mitigate skew does not change results."""

import pytest

from stationcast.llm import line_chunks, mixing, repeats, simhash, warc
from stationcast.llm.captures import assemble_captures, resolve_revisits
from stationcast.operators import joins
from tests.llm.corpora import create_documents_df, generate_text


def run_near_duplicate_groups(docs):
    return simhash.find_near_duplicate_groups(
        docs, simhash.SimHashSettings(max_distance=8)
    )


def run_repeat_groups(docs):
    return repeats.index_repeats(docs).groups()


def run_remove_repeats_with_split_buckets(docs):
    return repeats.remove_repeats(docs, repeats.RepeatSettings(bucket_segments=20))


def run_plan_mixture(docs):
    return mixing.plan_mixture(docs, mixing.MixingSettings(topic_column="topic"))


def run_captures(docs):
    """Assemble captures from the documents' page records and as many synthetic metadata records, all referencing one response."""
    pages_df = warc.build_page_records(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        "2024-05-06",
    )
    pages_df = pages_df.select("record_id", "record_type", "refers_to")
    concurrent_to_expr = (
        f"array('{pages_df.agg({'record_id': 'min'}).first()[0]}') AS concurrent_to"
    )
    metadata_df = pages_df.selectExpr(
        "'note' || record_id AS record_id",
        "'metadata' AS record_type",
        concurrent_to_expr,
    )
    records_df = pages_df.unionByName(metadata_df, allowMissingColumns=True).selectExpr(
        "*", "'a' AS archive", "0L AS position"
    )
    return resolve_revisits(assemble_captures(records_df, records_per_row=10))


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a skewed corpus: a third exact duplicates, a third near-duplicates, and a third sharing a passage."""
    rows = [(i, generate_text(1, 150), "en", "hot") for i in range(30)]
    rows += [
        (i, f"{generate_text(2, 150)} {generate_text(i, 2)}", "de", f"source{i % 3}")
        for i in range(30, 60)
    ]
    rows += [
        (
            i,
            f"{generate_text(i, 60)}\n{generate_text(3, 120)}\n{generate_text(100 + i, 60)}",
            None,
            None,
        )
        for i in range(60, 90)
    ]
    return create_documents_df(spark, [*rows, rows[0], (None, None), (99, "")])


@pytest.mark.parametrize(
    "operator",
    [
        line_chunks.remove_repeated_chunks,
        run_near_duplicate_groups,
        run_repeat_groups,
        run_remove_repeats_with_split_buckets,
        run_plan_mixture,
        run_captures,
    ],
)
def test_hot_key_splitting_preserves_results(crowded, operator, monkeypatch):
    expected = sorted(map(repr, operator(crowded).collect()))
    original_hot_key_pieces = joins._hot_key_pieces
    split_counts = []

    def spy_hot_key_pieces(counts):
        splits_by_key = original_hot_key_pieces(counts)
        split_counts.extend(splits_by_key.values())
        return splits_by_key

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "_hot_key_pieces", spy_hot_key_pieces)
    assert sorted(map(repr, operator(crowded).collect())) == expected
    assert max(split_counts) > 2
