"""Tests that optimizations for skewed keys and large tables return the same rows as the naive implementations."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stationcast.operators import joins, quantiles
from stationcast.operators.ordering import (
    deterministic_sample,
    top_n_per_key,
    with_positions,
)
from stationcast.plans import features
from stationcast.settings import Panel
from tests.support import (
    assert_same_rows,
    with_spark_conf,
    to_pandas,
    get_executed_plan,
    sql,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df) -> float:
    partition_sizes = to_pandas(
        df.select(spark_partition_id().alias("task"), "*")
    ).task.value_counts()
    return partition_sizes.max() / partition_sizes.sum()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with some null keys and one hot key that holds half the rows, mostly at a single timestamp."""
    return spark.range(120_000, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 201) END AS key",
        f"TIMESTAMP_NTZ '{datetime(2024, 1, 1)}' + if(id % 10 < 7, 0, hash(id) % 500) * INTERVAL '1' HOUR AS time",
        "if(id % 11 = 0, NULL, 1e9 + xxhash64(id) / 1e17) AS fine",
        "double(hash(id) % 4) AS coarse",
        "pow(-10D, id % 200) / 1e100 AS wide",
        "double(NULL) AS empty",
    )


def test_quantiles_are_exact_for_any_distribution(skewed):
    columns = ["fine", "coarse", "wide", "empty"]
    probabilities = [0.0, 0.02, 0.5, 0.731, 1.0]
    expected = to_pandas(skewed)[columns].quantile(probabilities)
    actual = pd.DataFrame(
        quantiles.compute_column_quantiles(skewed, columns, probabilities), dtype=float
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-14)


def test_quantiles_ignore_non_finite_values(skewed):
    non_finite_df = skewed.selectExpr(
        "array(0D, double('NaN'), double('Infinity'), double('-Infinity'))[int(id % 4)] AS x"
    )
    assert quantiles.compute_column_quantiles(
        non_finite_df, ["x"], [0.0, 0.5, 1.0]
    ) == {"x": [0.0, 0.0, 0.0]}


@pytest.mark.parametrize("session", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_group_quantiles_are_exact_for_hot_and_regular_keys(spark, skewed, session):
    columns = ["fine", "coarse", "empty"]
    probabilities = [0.25, 0.5]
    groups = to_pandas(skewed).groupby("key")
    with with_spark_conf(spark, session):
        actual = quantiles.compute_group_quantiles(
            skewed, Panel(key="key", row_id="id"), columns, probabilities
        ).collect()
    assert (
        len(actual) == groups.ngroups
        and groups.size().max() > quantiles.MAX_COLLECT_LIST_ROWS
    )
    for row in actual:
        group = groups.get_group(row.key)[columns]
        assert [row.row_count, *(stat.value_count for stat in row.stats)] == [
            len(group),
            *group.count(),
        ]
        np.testing.assert_allclose(
            np.array([stat.quantiles for stat in row.stats], float),
            group.quantile(probabilities).T,
            rtol=1e-14,
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    left_df = skewed.select("id", "key", "coarse")
    join_keys = ["key", "coarse"]
    lookup_df = (
        left_df.groupBy(join_keys)
        .agg(F.min("id").alias("first"))
        .where("key != '3' AND coarse != 1")
    )
    key_counts_df = left_df.groupBy("key").count()
    with with_spark_conf(spark, NO_COALESCING):
        joined_df = joins.salted_join(
            left_df,
            lookup_df,
            join_keys,
            how,
            spread_by="id",
            counts=key_counts_df,
            may_broadcast=False,
        )
        assert "_salt" in get_executed_plan(joined_df)
        assert_same_rows(
            to_pandas(joined_df), to_pandas(left_df.join(lookup_df, join_keys, how))
        )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, skewed):
    lookup_df = skewed.groupBy("key").count().where("key != '3'")
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.lookup_join(skewed, lookup_df, ["key"])
    )
    with with_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"} | NO_COALESCING
    ):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"])
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert largest_task_share(joined_df) < 0.45
        assert_same_rows(
            to_pandas(joined_df),
            to_pandas(skewed).merge(to_pandas(lookup_df), on="key", how="left"),
        )


def test_positions_are_consecutive_across_partitions(spark, skewed):
    with with_spark_conf(spark, NO_COALESCING):
        actual = to_pandas(
            with_positions(
                skewed.selectExpr("id % 3 AS part", "string(id) AS text"),
                ["part"],
                "text",
            )
        )
    sorted_groups = actual.sort_values("text").groupby("part")
    assert (sorted_groups.cumcount().sort_index() == actual.position).all()
    assert (actual.group_size == 40_000).all()


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        top_n_per_key(skewed, ["key"], "id", 21, "place")
    )


def test_sample_is_unbiased_and_independent_of_row_order_and_partitioning(skewed):
    sample, repartitioned_sample = (
        to_pandas(deterministic_sample(df, ["id"], 5000, 42))
        for df in (skewed, skewed.repartition(13, "fine"))
    )
    assert_same_rows(sample, repartitioned_sample)
    assert sample.id.nunique() == 5000
    assert (
        abs((sample.key == "hot").mean() - 0.5) < 0.04
        and abs((sample.id < 60_000).mean() - 0.5) < 0.04
    )


def test_feature_matrix_plan_has_two_shuffles_and_no_join(spark, sample_tables):
    plan = get_executed_plan(
        features.daily_feature_matrix(spark, sample_tables).where(
            "location_name = 'Hub'"
        )
    )
    assert plan.count("Exchange") == 2 and "Join" not in plan
    assert "EqualTo(location_name,Hub)" in plan and "condition_text" not in plan
