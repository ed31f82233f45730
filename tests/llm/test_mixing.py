import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stationcast.llm import jobs
from stationcast.llm.mixing import MixingSettings, sample_mixture, plan_mixture
from stationcast.llm.raking import RakingSettings, calibrate
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)


def expected_tokens(pdf: pd.DataFrame, margin: str) -> dict:
    return (
        (pdf.n_tokens * pdf.probability)
        .groupby(pdf[margin].fillna("none"))
        .sum()
        .to_dict()
    )


def test_raking_matches_targets_on_three_margins(spark):
    rng = random.Random(1)
    combinations = itertools.product(["a", "b", "it's", None], ["en", "fr"], [0, 1, 2])
    cells = [(*cell, rng.randint(500, 3000)) for cell in combinations]
    source_weights = {"a": 1, "it's": 2, None: 1, "absent": 9}
    targets = {
        "source": source_weights,
        "lang": {"en": 0.7, "fr": 0.3},
        "topic": {0: 1, 1: 1, 2: 2},
    }
    df = spark.createDataFrame(
        cells, "source string, lang string, topic int, n_tokens long"
    )
    actual = calibrate(
        df, list(targets), targets, RakingSettings(token_share=0.3)
    ).toPandas()
    token_budget = 0.3 * actual.n_tokens.sum()
    expected_shares = {
        "source": [0.25, 0, 0.5, 0.25],
        "lang": [0.7, 0.3],
        "topic": [0.25, 0.25, 0.5],
    }
    for margin, shares in expected_shares.items():
        assert list(expected_tokens(actual, margin).values()) == pytest.approx(
            np.multiply(shares, token_budget), rel=1e-4
        )
    assert actual.probability.between(0, 1).all() and actual.probability.max() == 1


def test_join_based_fit_matches_in_memory_fit_and_fully_samples_scarce_source(spark):
    cells = [
        ("big", "en", 900),
        ("big", "fr", 300),
        ("scarce", "en", 10),
        ("scarce", "fr", 30),
        ("big", "fr", None),
    ]
    df = spark.createDataFrame(cells, "source string, lang string, n_tokens long")
    in_memory, join_based = (
        calibrate(
            df,
            ["source", "lang"],
            settings=RakingSettings(smoothing=0, max_sweeps=3, cells_in_memory=limit),
        )
        .orderBy(df.columns)
        .toPandas()
        for limit in (100, 0)
    )
    pd.testing.assert_frame_equal(in_memory, join_based)
    assert expected_tokens(join_based, "source") == pytest.approx(
        {"big": 310, "scarce": 40}
    )


def test_job_downsamples_dominant_source(spark, sample_tables, tmp_path):
    rows = [
        (*row[:3], "hot" if row[0] % 3 == 0 else row[3])
        for row in read_sample_rows(sample_tables)
    ]
    plan = jobs.source_mixture(spark, write_documents(tmp_path, rows)).toPandas()
    assert sorted(plan.doc_id) == sorted(row[0] for row in rows)
    for margin in ("source", "lang", "topic"):
        sqrt_tokens = plan.groupby(margin).n_tokens.sum() ** 0.5
        target_tokens = sqrt_tokens / sqrt_tokens.sum() * plan.n_tokens.sum() / 2
        assert expected_tokens(plan, margin) == pytest.approx(
            target_tokens.to_dict(), rel=1e-3
        )
    for _, group in plan.groupby(plan.source == "hot"):
        assert group.kept.mean() == pytest.approx(group.probability.mean(), abs=0.07)


def test_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(2)
    subject_vocabs, language_vocabs = (
        [generate_text(seed, 25).split() for seed in seeds]
        for seeds in ((1, 2), (3, 4))
    )
    doc_words = [
        rng.choices(subject_vocabs[i % 2], k=40)
        + rng.choices(language_vocabs[i // 60], k=120)
        for i in range(120)
    ]
    rows = [
        (i, " ".join(words), f"lang{i // 60}", "web")
        for i, words in enumerate(doc_words)
    ]
    plan = plan_mixture(
        create_documents_df(spark, rows), MixingSettings(topics=2)
    ).toPandas()
    assert abs(np.mean(plan.topic == plan.doc_id % 2) - 0.5) > 0.45


def test_sampling_returns_planned_rows_unchanged_regardless_of_input_order(spark):
    rows = edge_case_rows() + [
        (i, generate_text(i, 20), ["en", None][i % 2], f"s{i % 3}") for i in range(60)
    ]
    settings = MixingSettings(topic_column="topic")
    plan = plan_mixture(create_documents_df(spark, rows), settings).collect()
    assert len(plan) == len(rows) and [
        row.n_tokens for row in plan if row.doc_id in (9001, 9002)
    ] == [1, 1]
    sampled_rows = sample_mixture(
        create_documents_df(spark, rows[::-1]).repartition(2), settings
    ).collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in plan if row.kept
    )
    assert set(sampled_rows) <= set(create_documents_df(spark, rows).collect())


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "targets",
    [{"hue": {"a": 1}}, {"source": {"a": -1}}, {"source": {"a": 0}}, {"source": {}}],
)
def test_rejects_invalid_targets(spark, targets):
    with pytest.raises(ValueError):
        calibrate(create_documents_df(spark, []), ["source"], targets)
