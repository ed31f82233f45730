"""Test recursive forecasts and explanations from stored models against a brute-force reference."""

import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationcast.functions.lookback import feature_names
from stationcast.operators import stored_models
from stationcast.plans import features_sql, serving, stored_forecasts
from stationcast.schemas import COVARIATES
from stationcast.settings import Panel
from stationcast.sources import store
from tests import brute_force
from tests.support import assert_same_rows, to_pandas, sql

KEY = "location_name"
TARGET = "temperature_celsius"
MODEL = "depthwise_boosting"
FEATURES = feature_names(Panel())


def load_holdout_days(data_dir: str) -> pd.DataFrame:
    return sql(data_dir, features_sql.SPLIT_MATRIX).query("split == 'test'")


def expected_forecasts(
    data_dir: str, steps: int, weights: dict[str, dict[str, float]]
) -> pd.DataFrame:
    models = brute_force.load_stored_models(data_dir)
    rows = []
    for location, series in sql(data_dir, features_sql.DAILY_SERIES).groupby(KEY):
        if model_weights := weights.get(location):
            values = brute_force.forecast_recursively(
                series,
                steps,
                lambda row: sum(
                    w * brute_force.predict(models[name], row)
                    for name, w in model_weights.items()
                ),
            )
            rows += [
                (location, step, series.day.max() + timedelta(days=step), value)
                for step, value in enumerate(values, 1)
            ]
    return pd.DataFrame(rows, columns=[KEY, "step", "day", f"forecast_{TARGET}"])


@pytest.fixture(scope="module")
def blended(any_tables) -> pd.DataFrame:
    models = brute_force.load_stored_models(any_tables)
    weights = {}
    for location, days in load_holdout_days(any_tables).groupby(KEY):
        rows = days.to_dict("records")
        errors = {
            name: [row[TARGET] - brute_force.predict(trees, row) for row in rows]
            for name, trees in models.items()
        }
        inverse_rmse = 1 / (np.sqrt((pd.DataFrame(errors) ** 2).mean()) + 1e-6)
        weights[location] = dict(inverse_rmse / inverse_rmse.sum())
    return expected_forecasts(any_tables, 90, weights)


def rank_by_location(
    table: pd.DataFrame, score_col: str, method: str = "min"
) -> pd.Series:
    return (
        table[score_col]
        .round(9)
        .groupby(table[KEY])
        .rank(method=method, ascending=False)
    )


def test_single_model_forecast_matches_brute_force(spark, any_tables):
    locations = sql(any_tables, features_sql.DAILY_SERIES).dropna(subset=TARGET)[KEY]
    expected = expected_forecasts(
        any_tables, 30, dict.fromkeys(locations, {MODEL: 1.0})
    )
    assert_same_rows(
        to_pandas(stored_forecasts.recursive_forecast(spark, any_tables)), expected
    )


def test_ensemble_forecast_matches_brute_force(spark, any_tables, blended, out_dir):
    actual = to_pandas(
        stored_forecasts.recursive_ensemble_forecast(spark, any_tables, out_dir)
    )
    assert_same_rows(actual, blended.query("step <= 30"))
    np.testing.assert_allclose(
        to_pandas(store.load(spark, out_dir, "weights")).groupby(KEY).weight.sum(), 1.0
    )


def test_backtest_matches_forecasts_from_history_truncated_at_each_origin(
    spark, awkward, tmp_path
):
    rows = pd.read_parquet(f"{awkward}/observations.parquet").assign(
        day=lambda df: df.last_updated.dt.date
    )
    # Start one covariate partway through the backtest to check that it does not leak into earlier origins.
    rows.loc[
        rows.last_updated
        < rows.groupby(KEY).last_updated.transform("max") - timedelta(days=4),
        "humidity",
    ] = None
    full_dir, truncated_dir = (
        shutil.copytree(awkward, tmp_path / name) for name in ("whole", "cut")
    )
    rows.drop(columns="day").to_parquet(full_dir / "observations.parquet", index=False)

    observed = rows.groupby([KEY, "day"])[TARGET].mean().dropna()
    last_training_day = (
        sql(str(full_dir), features_sql.SPLIT_DAYS)
        .query("split == 'train'")
        .groupby(KEY)
        .day.max()
    )
    origins = [
        (name, day)
        for name, day in observed.index
        if day >= last_training_day.get(name, date.max)
    ]
    histories = [rows[(rows[KEY] == name) & (rows.day <= day)] for name, day in origins]
    keyed_by_origin = [
        history.assign(**{KEY: str(idx)}) for idx, history in enumerate(histories)
    ]
    pd.concat(keyed_by_origin).to_parquet(
        truncated_dir / "observations.parquet", index=False
    )
    errors = [
        (
            name,
            step,
            observed[name, day] - forecast,
            observed[name, day] - observed[origins[int(idx)]],
        )
        for idx, step, day, forecast in stored_forecasts.recursive_ensemble_forecast(
            spark, str(truncated_dir)
        ).collect()
        if (name := origins[int(idx)][0], day) in observed.index
    ]
    expected = pd.DataFrame(errors, columns=[KEY, "step", "error", "drift"]).groupby(
        [KEY, "step"], as_index=False
    )
    expected = expected.agg(
        origin_count=("error", "size"),
        bias=("error", "mean"),
        mae=("error", lambda error: error.abs().mean()),
        rmse=("error", lambda error: np.sqrt((error**2).mean())),
        persistence_rmse=("drift", lambda error: np.sqrt((error**2).mean())),
    )
    assert_same_rows(
        to_pandas(stored_forecasts.recursive_backtest(spark, str(full_dir))), expected
    )


def test_overwriting_models_invalidates_cached_responses(
    spark, awkward, tmp_path, out_dir
):
    data_dir = str(shutil.copytree(awkward, tmp_path / "in"))
    before = to_pandas(serving.serve_forecast_requests(spark, data_dir, out_dir))
    trees = pq.read_table(f"{data_dir}/model_trees.parquet")
    zero_weight_trees = trees.drop_columns("tree_weight").append_column(
        "tree_weight", [[0.0] * len(trees)]
    )
    pq.write_table(zero_weight_trees, f"{data_dir}/model_trees.parquet")
    after = to_pandas(serving.serve_forecast_requests(spark, data_dir, out_dir))
    assert (
        len(after) == len(before)
        and before[f"forecast_{TARGET}"].any()
        and not after[f"forecast_{TARGET}"].any()
    )


def test_rejects_single_model_exceeding_max_nodes(spark, awkward, monkeypatch):
    monkeypatch.setattr(stored_models, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="nodes"):
        stored_forecasts.recursive_forecast(spark, awkward)


def test_csv_export_writes_sorted_file_per_location_with_index(
    spark, any_tables, blended, out_dir
):
    history = (
        sql(any_tables, features_sql.DAILY_SERIES)
        .sort_values("day")
        .groupby(KEY)
        .tail(90)
    )
    future = blended.query("step <= 30").rename(columns={f"forecast_{TARGET}": TARGET})
    days = pd.concat(
        [
            history[history[KEY].isin(future[KEY])].assign(type="historical"),
            future.assign(type="forecast"),
        ]
    )
    expected = days.assign(date=days.day.astype(str))[[KEY, "date", "type", TARGET]]
    assert_same_rows(
        to_pandas(stored_forecasts.forecast_csv_export(spark, any_tables, out_dir)),
        expected,
    )

    index = pd.concat(
        pd.read_csv(path, na_filter=False)
        for path in Path(out_dir).glob("forecast_csv_locations/*/*.csv")
    )
    assert sorted(index[KEY]) == sorted(set(expected[KEY]))
    for partition, location in zip(index.location, index[KEY]):
        (path,) = Path(out_dir).glob(f"forecast_csv/*/location={partition}/*.csv")
        written = pd.read_csv(path)
        expected_rows = expected[expected[KEY] == location].drop(columns=KEY)
        pd.testing.assert_frame_equal(
            written, expected_rows.reset_index(drop=True), atol=5.01e-4, rtol=0
        )
        assert written[TARGET].equals(written[TARGET].round(3))


def test_chart_series_overlap_on_first_forecast_day(spark, any_tables, blended):
    points = to_pandas(
        stored_forecasts.forecast_chart_points(spark, any_tables)
    ).sort_values([KEY, "date"])
    np.testing.assert_allclose(
        points.forecast.dropna(), blended.query("step <= 30")[f"forecast_{TARGET}"]
    )
    last_values = (
        sql(any_tables, features_sql.SPLIT_DAYS)
        .sort_values("day")
        .groupby(KEY)[TARGET]
        .last()
    )
    np.testing.assert_allclose(points.dropna().historical, last_values, atol=1e-9)


def test_serves_and_caches_valid_requests_and_rejects_invalid_ones(
    spark, any_tables, blended, out_dir
):
    requests = (
        pd.read_parquet(f"{any_tables}/service_requests.parquet")
        .query("endpoint == 'forecast'")
        .fillna({"horizon": 30})
    )
    responses = (
        requests.query("7 <= horizon <= 90")
        .merge(blended, on=KEY)
        .query("step <= horizon")
    )
    expected = responses[["request_id", "step", KEY, "day", f"forecast_{TARGET}"]]
    for _ in range(2):
        assert_same_rows(
            to_pandas(serving.serve_forecast_requests(spark, any_tables, out_dir)),
            expected,
        )
        cached = pd.concat(
            map(pd.read_parquet, Path(out_dir).glob("answers/*/*/*.parquet"))
        )
        assert not cached.duplicated([KEY, "horizon"]).any()
    rejected = to_pandas(store.load(spark, out_dir, "refused_requests"))
    assert sorted(rejected.request_id) == sorted(
        set(requests.request_id) - set(expected.request_id)
    )
    assert rejected.reason.nunique() == 3
