import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationcast.llm import jobs
from stationcast.llm.crf import LinearChainCRF, forward_backward
from stationcast.llm.line_features import extract_line_features
from stationcast.llm.quality_model import fit_quality_model, label_lines, score_quality
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_labels,
    read_sample_rows,
    write_documents,
    split_words,
)


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return jobs.trained_quality_model(spark, sample_tables)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 10)
    transitions = rng.normal(0, 1, (2, 2))
    is_first = np.isin(np.arange(10), [0, 5, 6])
    label_sequences = np.array(list(itertools.product([0, 1], repeat=10)))
    weights = np.exp(
        label_sequences @ log_odds
        + transitions[np.roll(label_sequences, 1, axis=1), label_sequences] @ ~is_first
    )
    joint, log_partition = forward_backward(log_odds, transitions, is_first)
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert joint[:, 1].sum(axis=0) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )


def test_crf_transitions_improve_accuracy_on_noisy_features():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(0, 2, 400), 10)
    is_first = np.arange(4000) % 40 == 0
    features = (labels + rng.normal(0, 0.8, 4000))[:, None]
    crf = LinearChainCRF.fit(
        features[:2000], labels[:2000], is_first[:2000], penalty=1.0
    )
    crf_accuracy = np.mean(
        (crf.marginals(features[2000:], is_first[2000:]) > 0.5) == labels[2000:]
    )
    assert crf_accuracy > np.mean((features[2000:, 0] > 0.5) == labels[2000:]) + 0.12


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = read_sample_labels(sample_tables)
    scored_rows = jobs.quality_scores(spark, sample_tables).orderBy("doc_id").collect()
    assert [row.held_out for row in scored_rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in scored_rows
    ]
    held_out_predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out_predictions.items()
                    if labels[doc_id] == label
                ]
            )
            > 0.93
        )

    flipped_labels = [
        label ^ (doc_id in held_out_predictions) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    rescored_df = jobs.quality_scores(
        spark,
        write_documents(tmp_path, [row[:2] for row in read_sample_rows(sample_tables)]),
    )
    scores = [row.score for row in rescored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx([row.score for row in scored_rows], abs=2e-9)


def test_document_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    # The second half is intentionally corrupted to produce low-quality lines.
    mixed_text = (
        generate_text(1, 160, 40)
        + "\n\n"
        + generate_text(2, 160, 40).replace(" ", "### ")
    )
    rows = label_lines(
        score_quality(
            create_documents_df(spark, edge_case_rows() + [(1, mixed_text)]), model
        ),
        model,
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        lines = (row.text or "").split("\n")
        lengths = [
            len("".join(split_words(lines[line.number])).encode()) for line in row.lines
        ]
        expected_score = (
            np.average([line.probability for line in row.lines], weights=lengths)
            if lengths
            else 0
        )
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            expected_score, abs=1e-8
        )
    line_labels = [
        {line.number: line.good for line in row.lines}
        for row in rows
        if row.doc_id == 1
    ]
    assert line_labels == [
        dict.fromkeys(range(4), True) | dict.fromkeys(range(5, 9), False)
    ]


def test_features_are_independent_of_batching():
    texts = [
        "a",
        "a a",
        "",
        "a a a\n\na a a",
        "b",
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    unbatched_features = np.vstack(
        [extract_line_features(pa.array([text])).features for text in texts]
    )
    assert np.array_equal(
        extract_line_features(pa.array(texts)).features, unbatched_features
    )


def test_line_probability_is_one_half_without_valid_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 1), (2, 0), (2, 1), (77, 0)], "doc_id long, quality int"
    )
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_quality_model(docs, labels_df)
    assert [
        row.score
        for row in score_quality(docs, untrained_model).orderBy("doc_id").collect()
    ] == [0.5, 0.0]
    assert (
        score_quality(create_documents_df(spark, []), untrained_model).collect() == []
    )
