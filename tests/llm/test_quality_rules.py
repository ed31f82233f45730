from collections import Counter

import numpy as np
import pandas as pd
import pytest

from stationcast.llm import jobs
from stationcast.llm.quality_rules import apply_quality_rules
from stationcast.llm.robust import chi_square_quantile, with_robust_distance
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    read_sample_labels,
    read_sample_rows,
    write_documents,
    split_words,
)
from tests.support import with_spark_conf


def reference_quality_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference_and_only_low_quality_documents_are_outliers(
    spark, sample_tables, tmp_path
):
    rows = (
        read_sample_rows(sample_tables)
        + edge_case_rows()
        + [(9100, "a a a"), (9101, "a a a a"), (9102, "a b a b a\n \n \nx")]
    )
    results = jobs.quality_verdicts(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:7] for row in results) == Counter(
        (row[0], *reference_quality_stats(row[1])) for row in rows
    )
    assert all(row.kept is False for row in results if row.base_failed)

    labels = read_sample_labels(sample_tables)
    base_passed_rows = [row for row in results if not row.base_failed]
    kept_flags_by_label = [
        [row.kept for row in base_passed_rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(kept_flags_by_label[0]) < 0.1 and np.mean(kept_flags_by_label[1]) > 0.99
    )


def test_robust_distance_resists_outlier_masking(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 1400)
    # Multivariate outliers: each coordinate is in the normal range, but the combination is not.
    outliers = rng.normal([30, -30], 8, (600, 2))
    points = np.vstack([inliers, outliers, inliers + [500, 0], [[0, 0], [0, 900]]])
    groups = ["a"] * 2000 + [None] * 1400 + ["tiny"] * 2
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=["u", "v"]).assign(id=range(len(points)), g=groups)
    )
    with with_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = (
            with_robust_distance(df, ["g"], ["u", "v"])
            .orderBy("id")
            .toPandas()["distance"]
            .to_numpy()
        )

    threshold = chi_square_quantile(0.999, 2)
    offsets = np.vstack([inliers, outliers, inliers])
    expected = np.einsum(
        "ij,jk,ik->i", offsets, np.linalg.inv(covariance + np.eye(2)), offsets
    )
    assert (
        np.allclose(actual[:-2], expected, rtol=0.2, atol=0.2)
        and np.median(actual[1400:2000]) > 2 * threshold
    )
    assert actual[-2] < threshold < actual[-1]
    centred = points[:2000] - points[:2000].mean(axis=0)
    classical_distances = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(centred.T)), centred
    )
    assert (classical_distances[1400:] > threshold).mean() < 0.01


def test_chi_square_quantiles_match_known_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 5)] == pytest.approx(
        [5.0239, 12.8325], abs=1e-4
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_rejects_all_documents_without_training_data(spark, rows):
    results = apply_quality_rules(create_documents_df(spark, rows)).collect()
    assert [(row.kept, row.distance) for row in results] == [(False, None)] * len(rows)
