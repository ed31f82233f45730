"""Tests for per-location models: invariants, holdout accuracy, data leakage and determinism."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from stationcast.functions.lookback import feature_names
from stationcast.models.forest import Forest
from stationcast.operators import daily, stumps
from stationcast.plans import features_sql, forecasting
from stationcast.settings import ENSEMBLE_MEMBERS, TREE_MODELS, Panel, PooledSettings
from stationcast.sources import store
from stationcast.sources.tables import read_table
from tests import brute_force
from tests.support import SMALL_FORECAST_SETTINGS, assert_same_rows, to_pandas, sql

KEY = "location_name"
TARGET = "temperature_celsius"
FORECAST = "forecast_temperature_celsius"


def rmse(errors: pd.Series, by: pd.Series) -> pd.Series:
    return np.sqrt((errors**2).groupby(by).mean())


def long_series_keys(days: pd.DataFrame) -> pd.Index:
    train_sizes = days.query("split == 'train'").groupby(KEY).size()
    return train_sizes.index[train_sizes >= 365]


@pytest.fixture(scope="module")
def days(any_tables) -> pd.DataFrame:
    return sql(any_tables, features_sql.SPLIT_MATRIX).sort_values(
        [KEY, "day"], ignore_index=True
    )


@pytest.fixture(scope="module")
def folder(spark, any_tables, tmp_path_factory) -> str:
    """Run the full forecasting job with default settings and return its output directory."""
    path = str(tmp_path_factory.mktemp("forecast"))
    forecasting.forecast_all_locations(spark, any_tables, path)
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return lambda name: to_pandas(store.load(spark, folder, name))


def test_weights_ensemble_and_scores_are_consistent_with_member_predictions(
    stored, days
):
    predictions = stored("test_predictions")
    scores = stored("scores").set_index([KEY, "model"]).sort_index()
    expected = days.query("split == 'test'")[[KEY, "day", TARGET]].rename(
        columns={TARGET: "actual"}
    )
    for model in [*ENSEMBLE_MEMBERS, "ensemble"]:
        assert_same_rows(
            predictions[predictions.model == model][list(expected)], expected
        )

    errors = predictions.actual - predictions.predicted
    group_keys = [predictions[KEY], predictions.model]
    np.testing.assert_allclose(scores.rmse, rmse(errors, group_keys), atol=1e-9)
    np.testing.assert_allclose(
        scores.mae, errors.abs().groupby(group_keys).mean(), atol=1e-9
    )
    inverse_rmse = (1 / (scores.rmse.drop("ensemble", level="model") + 1e-6)).fillna(0)
    np.testing.assert_allclose(
        scores.weight.dropna(),
        inverse_rmse / inverse_rmse.groupby(KEY).transform("sum"),
    )
    weighted_sum = (
        (predictions.weight * predictions.predicted)
        .groupby([predictions[KEY], predictions.day])
        .sum()
    )
    np.testing.assert_allclose(
        predictions.query("model == 'ensemble'").sort_values([KEY, "day"]).predicted,
        weighted_sum,
    )
    assert dict(scores[scores.is_best].index.to_list()) == dict(
        scores.mae.unstack()[[*ENSEMBLE_MEMBERS, "ensemble"]].idxmin(axis=1)
    )


def test_failures_and_short_series_are_recorded(any_tables, stored):
    failures = stored("failures")
    scores = stored("scores")
    assert len(failures) and failures.reason.str.contains("needs").all()
    assert_same_rows(
        failures[[KEY, "model"]],
        scores[scores.rmse.isna() & (scores.weight == 0)][[KEY, "model"]],
    )
    excluded = (
        sql(any_tables, features_sql.SERIES_READINESS)
        .query("train_days == 0")
        .rename(columns={"status": "reason"})
    )
    assert_same_rows(stored("left_out"), excluded[[KEY, "span_days", "reason"]])


def test_tree_models_are_comparable_to_naive_baseline_and_forests_stay_in_training_range(
    stored, days
):
    predictions = stored("test_predictions").merge(days)
    for model in TREE_MODELS:
        model_rows = predictions[predictions.model == model]
        assert np.isfinite(model_rows.predicted).all()
        rmse_ratios = rmse(
            model_rows.actual - model_rows.predicted, model_rows[KEY]
        ) / rmse(model_rows.actual - model_rows[f"{TARGET}_lag_1"], model_rows[KEY])
        assert (
            long_series_keys(days).empty
            or rmse_ratios[long_series_keys(days)].median() <= 1.2
        )

    train_range = (
        days.query("split == 'train'")
        .groupby(KEY)[TARGET]
        .agg(["min", "max"])
        .reset_index()
    )
    all_predictions = pd.concat(
        [predictions, stored("forecast").rename(columns={FORECAST: "predicted"})]
    )
    forest_rows = all_predictions[all_predictions.model.isin(TREE_MODELS[:2])].merge(
        train_range
    )
    assert forest_rows.predicted.between(
        forest_rows["min"] - 1e-12, forest_rows["max"] + 1e-12
    ).all()


def test_stored_tree_models_forecast_recursively_from_ensemble_predictions(
    any_tables, stored
):
    forecast = stored("forecast")
    series = sql(any_tables, features_sql.DAILY_SERIES).groupby(KEY)
    for location, models in stored("models").groupby(KEY):
        location_rows = forecast[forecast[KEY] == location]
        pivoted = location_rows.pivot(index="step", columns="model", values=FORECAST)
        weights = location_rows.groupby("model").weight.first()
        assert (
            location_rows.day
            == [
                series.get_group(location).day.max() + timedelta(days=step)
                for step in location_rows.step
            ]
        ).all()
        np.testing.assert_allclose(
            pivoted.ensemble, (pivoted * weights).sum(axis=1), atol=1e-9
        )

        feature_rows, ensemble_values = [], iter(pivoted.ensemble)
        brute_force.forecast_recursively(
            series.get_group(location),
            30,
            lambda row: feature_rows.append(row) or next(ensemble_values),
        )
        x = pd.DataFrame(feature_rows)[feature_names(Panel())].to_numpy()
        for model_row in models[models.model.isin(TREE_MODELS)].itertuples():
            np.testing.assert_allclose(
                pivoted[model_row.model],
                Forest.from_bytes(model_row.trees).predict(x),
                atol=1e-8,
            )


def get_member_predictions(load_table, model: str) -> pd.DataFrame:
    predictions = pd.concat(
        [
            load_table("test_predictions"),
            load_table("forecast").rename(columns={FORECAST: "predicted"}),
        ]
    )
    return predictions[predictions.model == model].dropna(subset="predicted")[
        [KEY, "day", "predicted"]
    ]


def test_arima_satisfies_ar_recurrence_and_is_comparable_to_random_walk(
    spark, any_tables, days, stored, out_dir
):
    predictions = to_pandas(
        forecasting.arima_forecast(spark, any_tables, out_dir)
    ).sort_values([KEY, "day"])
    phase_groups = predictions.groupby([KEY, "phase"])
    assert (phase_groups.cumcount() + 1 == predictions.step).all() and (
        phase_groups.size()[:, "future"] == 30
    ).all()
    predictions["change"] = phase_groups.predicted.diff()
    diffs = predictions.groupby([KEY, "phase"]).change
    assert (
        predictions.change
        - predictions.ar1 * diffs.shift(1)
        - predictions.ar2 * diffs.shift(2)
    ).abs().max() < 1e-9
    failures = predictions[predictions.predicted.isna()][
        [KEY, "phase"]
    ].drop_duplicates()
    assert_same_rows(
        to_pandas(store.load(spark, out_dir, "failures"))[[KEY, "phase"]], failures
    )
    assert_same_rows(
        predictions[~predictions[KEY].isin(failures[KEY])][[KEY, "day", "predicted"]],
        get_member_predictions(stored, "arima"),
    )

    test = predictions.query("phase == 'test'")
    baseline = test[KEY].map(days.query("split == 'train'").groupby(KEY)[TARGET].last())
    rmse_ratios = rmse(test.actual - test.predicted, test[KEY]) / rmse(
        test.actual - baseline, test[KEY]
    )
    assert (
        long_series_keys(days).empty
        or rmse_ratios[long_series_keys(days)].median() <= 1.15
    )


def test_seasonal_trend_prediction_is_sum_of_valid_components(
    spark, any_tables, days, stored
):
    predictions = to_pandas(
        forecasting.seasonal_trend_forecast(spark, any_tables)
    ).sort_values([KEY, "day"])
    history = predictions.query("phase != 'future'").rename(
        columns={"phase": "split", "actual": TARGET}
    )
    assert_same_rows(
        history[[KEY, "day", "split", TARGET]], days[[KEY, "day", "split", TARGET]]
    )
    predictions = predictions[
        ~predictions[KEY].isin(predictions[KEY][predictions.predicted.isna()])
    ]
    assert_same_rows(
        predictions.query("phase != 'train'")[[KEY, "day", "predicted"]],
        get_member_predictions(stored, "seasonal_trend"),
    )
    np.testing.assert_allclose(
        predictions.predicted,
        predictions.trend + predictions.weekly + predictions.yearly,
    )
    for _, location_rows in predictions.query("phase != 'future'").groupby(KEY):
        train = location_rows.query("phase == 'train'")
        changepoints = (
            np.flatnonzero(np.abs(np.diff(location_rows.trend, 2)) > 1e-9) + 1
        )
        assert len(changepoints) <= 25 and (changepoints < len(train)).all()
        assert (location_rows.weekly.rolling(7).sum().dropna().abs() < 1e-9).all()
        assert location_rows.yearly.any() <= (len(train) >= 365)
        if len(train) >= 100:
            day = np.arange(len(train))
            cycles = np.outer(
                day,
                [
                    *np.arange(1, 4) / 7,
                    *(np.arange(1, 11) / 365.25 if len(day) >= 365 else []),
                ],
            )
            design_matrix = np.c_[
                np.ones(len(day)),
                day,
                np.sin(2 * np.pi * cycles),
                np.cos(2 * np.pi * cycles),
            ]
            linear_trend_rmse = np.std(
                train.actual
                - design_matrix @ np.linalg.lstsq(design_matrix, train.actual)[0]
            )
            assert (
                np.sqrt(np.mean((train.actual - train.predicted) ** 2))
                <= linear_trend_rmse + 1e-6
            )


def test_fit_is_independent_of_other_locations_test_data_and_row_order(
    spark, small_tables, tmp_path
):
    observations_df = read_table(spark, small_tables, "observations")
    is_largest_location = (
        col(KEY)
        == observations_df.groupBy(KEY).count().orderBy(desc("count")).first()[0]
    )
    perturbed_target = col(TARGET) + when(
        col("last_updated") >= "2025-01-01", 30
    ).otherwise(0)
    input_dfs = [
        observations_df,
        observations_df.where(is_largest_location)
        .withColumn(TARGET, perturbed_target)
        .repartition(5, "humidity"),
    ]
    trees = []
    for i, input_df in enumerate(input_dfs):
        forecasting.run_forecast(
            input_df,
            f"{tmp_path}/{i}",
            replace(SMALL_FORECAST_SETTINGS, members=TREE_MODELS),
        )
        trees.append(
            store.load(spark, f"{tmp_path}/{i}", "models")
            .where(is_largest_location)
            .select("model", "trees")
            .collect()
        )
    assert sorted(trees[0]) == sorted(trees[1]) and len(trees[0]) == 4


def test_location_where_all_members_fail_is_recorded_without_affecting_others(
    spark, awkward, out_dir
):
    observations_df = spark.read.parquet(f"{awkward}/observations.parquet")
    corrupted_df = observations_df.withColumn(
        TARGET, when(col(KEY) == "hub", 1e300).otherwise(col(TARGET))
    )
    forecast = to_pandas(
        forecasting.run_forecast(
            corrupted_df, out_dir, SMALL_FORECAST_SETTINGS
        ).forecast
    ).query("model == 'ensemble'")
    assert (forecast[FORECAST].isna() == (forecast[KEY] == "hub")).all()
    assert store.load(spark, out_dir, "failures").where(
        col(KEY) == "hub"
    ).count() == len(ENSEMBLE_MEMBERS)


def test_scores_are_invariant_to_feature_scale(spark, small_tables, tmp_path):
    observations_df = read_table(spark, small_tables, "observations").withColumn(
        TARGET, col("wind_kph") * 2
    )
    settings = replace(SMALL_FORECAST_SETTINGS, members=("depthwise_boosting",))
    scores = []
    for i, scale in enumerate((1.0, 2.0**-40)):
        rescaled_df = observations_df.withColumn("wind_kph", col("wind_kph") * scale)
        scores.append(
            to_pandas(
                forecasting.run_forecast(
                    rescaled_df, f"{tmp_path}/{i}", settings
                ).scores
            )
        )
    assert_same_rows(*scores)


@pytest.mark.parametrize("model", TREE_MODELS)
def test_each_holdout_job_fits_its_own_model(spark, awkward, out_dir, model):
    predictions = to_pandas(
        getattr(forecasting, f"{model}_holdout")(
            spark, awkward, out_dir, SMALL_FORECAST_SETTINGS
        )
    )
    expected = (
        sql(awkward, features_sql.SPLIT_MATRIX)
        .query("split == 'test'")
        .rename(columns={TARGET: "actual"})
    )
    assert_same_rows(
        predictions.drop(columns="predicted"), expected[[KEY, "day", "actual"]]
    )
    assert np.isfinite(predictions.predicted).all() and set(
        to_pandas(store.load(spark, out_dir, "models")).model
    ) == {model}


def test_holdout_size_is_20_percent_of_usable_days_rounded_up(spark):
    series_df = spark.range(1, 17).selectExpr(
        "id AS usable", "explode(sequence(1, int(id) + 7)) AS number"
    )
    series_df = series_df.selectExpr(
        f"usable AS {KEY}",
        "date_add(DATE '2024-01-01', number) AS day",
        f"1D AS {TARGET}",
    )
    holdout_sizes = dict(
        daily.with_train_test_split(series_df, Panel(), 0.2)
        .where("split = 'test'")
        .groupBy(KEY)
        .count()
        .collect()
    )
    assert [
        holdout_sizes.get(usable_days) for usable_days in (1, 2, 5, 6, 10, 11, 15, 16)
    ] == [None, 1, 1, 2, 2, 3, 3, 4]


def test_pooled_thresholds_are_exact_quantiles_of_all_rows(spark):
    train_df = spark.range(40_001).selectExpr(
        "array(double(id)) AS features", "double(id > 30000) AS label"
    )
    trees = to_pandas(stumps.fit_stumps(train_df, PooledSettings(rounds=1, bins=4)))
    assert trees.threshold[1] == pytest.approx(30_000, abs=1e-6)


def test_holdout_job_persists_models_with_configured_tree_count(
    spark, awkward, out_dir
):
    predictions = to_pandas(
        forecasting.extra_trees_holdout(
            spark, awkward, out_dir, SMALL_FORECAST_SETTINGS
        )
    )
    assert (
        len(predictions)
        == (sql(awkward, features_sql.SPLIT_DAYS).split == "test").sum()
    )
    for model_row in store.load(spark, out_dir, "models").collect():
        assert (
            Forest.from_bytes(model_row.trees).tree_count
            == SMALL_FORECAST_SETTINGS.extra_trees.trees
        )


def test_single_model_forecasts_recursively(spark, awkward, out_dir):
    forecast = to_pandas(
        forecasting.single_model_forecast(
            spark, awkward, out_dir, settings=SMALL_FORECAST_SETTINGS
        )
    ).sort_values("step")
    series = sql(awkward, features_sql.DAILY_SERIES).groupby(KEY)
    feature_columns = feature_names(Panel())
    for model_row in store.load(spark, out_dir, "models").collect():
        forest = Forest.from_bytes(model_row.trees)
        expected = brute_force.forecast_recursively(
            series.get_group(model_row[KEY]),
            30,
            lambda row: forest.predict(
                np.array([[row[name] for name in feature_columns]])
            )[0],
        )
        np.testing.assert_allclose(
            forecast[forecast[KEY] == model_row[KEY]][FORECAST], expected, atol=1e-8
        )


def test_world_series_is_forecast_as_a_single_location(spark, awkward):
    forecast = to_pandas(
        forecasting.forecast_world(
            spark, awkward, settings=replace(SMALL_FORECAST_SETTINGS, horizon=9)
        )
    )
    assert len(forecast) == 7 * 9 and forecast.day.min() == sql(
        awkward, features_sql.WORLD_SERIES
    ).day.max() + timedelta(days=1)
    members = forecast.query("model != 'ensemble' and step == 1")
    np.testing.assert_allclose(
        members.weight * (members.rmse + 1e-6), 1 / (1 / (members.rmse + 1e-6)).sum()
    )


def test_uncertainty_band_covers_about_two_thirds_of_holdout_days(
    spark, sample_tables, tmp_path
):
    observations = pd.read_parquet(f"{sample_tables}/observations.parquet")
    cutoff = observations.groupby(KEY).last_updated.transform(
        "max"
    ).dt.normalize() - pd.Timedelta(days=29)
    observations[observations.last_updated < cutoff].to_parquet(
        tmp_path / "observations.parquet", index=False
    )
    band = to_pandas(
        forecasting.forecast_uncertainty_band(
            spark, str(tmp_path), settings=SMALL_FORECAST_SETTINGS
        )
    ).sort_values([KEY, "step"])
    assert band.groupby(KEY)["std"].is_monotonic_increasing.all()
    with_actuals = band.merge(sql(sample_tables, features_sql.DAILY_SERIES))
    assert (
        0.55
        < with_actuals[TARGET]
        .between(with_actuals.band_low, with_actuals.band_high)
        .mean()
        < 0.85
    )


@pytest.mark.parametrize(
    "options",
    [PooledSettings(), PooledSettings(8, 0.3, max_depth=3)],
    ids=["one pass", "mllib"],
)
def test_pooled_model_beats_naive_baseline(spark, sample_tables, options):
    expected = sql(sample_tables, features_sql.SPLIT_MATRIX).query("split == 'test'")
    predictions = to_pandas(
        forecasting.pooled_model_holdout(
            spark,
            sample_tables,
            settings=replace(SMALL_FORECAST_SETTINGS, pooled=options),
        )
    ).merge(expected)
    assert (
        len(predictions) == len(expected) and np.isfinite(predictions.predicted).all()
    )
    assert ((predictions.actual - predictions.predicted) ** 2).mean() < (
        (predictions.actual - predictions[f"{TARGET}_lag_1"]) ** 2
    ).mean()


def test_pooled_fit_is_independent_of_test_data_and_row_order(
    spark, small_tables, tmp_path
):
    observations = pd.read_parquet(f"{small_tables}/observations.parquet").dropna(
        subset=TARGET
    )
    (tmp_path / "0").mkdir()
    observations.to_parquet(tmp_path / "0" / "observations.parquet", index=False)
    first_test_day = (
        sql(f"{tmp_path}/0", features_sql.SPLIT_DAYS)
        .query("split == 'test'")
        .groupby(KEY)
        .day.min()
    )
    observations.loc[
        observations.last_updated
        >= pd.to_datetime(observations[KEY].map(first_test_day)),
        TARGET,
    ] += 30
    (tmp_path / "1").mkdir()
    observations[::-1].to_parquet(tmp_path / "1" / "observations.parquet", index=False)

    trees = []
    for run_dir in (tmp_path / "0", tmp_path / "1"):
        forecasting.pooled_model_holdout(spark, str(run_dir), str(run_dir))
        trees += map(pd.read_parquet, run_dir.glob("stumps-*"))
    assert_same_rows(*trees)
    assert len(trees[0]) == 1 + PooledSettings().rounds


def test_single_pass_boosting_matches_brute_force(spark):
    train_df = spark.range(3000, numPartitions=3).selectExpr(
        "id", "array(double(id % 5), double(hash(id) % 4), id % 10 + 0D) AS features"
    )
    train_df = train_df.selectExpr(
        "*",
        "features[0] * features[1] + abs(features[2] - 4) + hash(id, 1) / 2e9 AS label",
    )
    trees_df = stumps.fit_stumps(train_df, PooledSettings(rounds=60))
    predictions = to_pandas(
        train_df.selectExpr(
            "*", f"{stumps.stump_prediction_sql(trees_df)} AS predicted"
        )
    )
    x = np.stack(predictions.features)
    y = predictions.label.to_numpy()
    expected = np.full(len(y), y.mean())
    for _ in range(60):
        expected += 0.05 * brute_force.fit_predict_tree(x, y - expected, 1, 2, 20, 0.0)
    np.testing.assert_allclose(predictions.predicted, expected, atol=1e-6)
