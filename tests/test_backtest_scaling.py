"""Tests that a backtest keeps its tables on the executors and builds its forecasts from compact inputs."""

import numpy as np
import pytest

from stationcast.functions.lookback import feature_names
from stationcast.operators import backtest, daily
from stationcast.operators.model_input import build_forecast_inputs
from stationcast.operators.stored_models import StoredModels
from stationcast.settings import Panel
from tests.support import with_spark_conf, to_pandas, get_executed_plan, create_df

PANEL = Panel(drivers=("humidity",))
TREES_SCHEMA = """tree_id bigint, model string, tree_weight double, nodes array<struct<
    feature: string, threshold: double, left_child: int, right_child: int, leaf_value: double, cover: bigint>>"""


@pytest.fixture(scope="module")
def readings(spark):
    return spark.range(60, numPartitions=2).selectExpr(
        "string(id % 2) AS location_name",
        "TIMESTAMP_NTZ '2024-11-10 12:00:00' + (id DIV 2) * INTERVAL '1' DAY AS last_updated",
        "hash(id) % 100 / 7D AS temperature_celsius",
        "if(id % 2 = 0, NULL, hash(-id) % 100 / 3D) AS humidity",
    )


def test_backtest_does_not_broadcast_tables(spark, readings):
    models = StoredModels(
        create_df(
            spark,
            TREES_SCHEMA,
            [(1, "constant", 1.0, [{"leaf_value": 3.0, "cover": 1}])],
        ),
        PANEL,
    )
    with with_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        forecasts_df = backtest.backtest_forecasts(readings, models, 30, 0.2)
        assert [row.predicted for row in forecasts_df.collect()] == [3.0] * 30
        assert "Broadcast" not in get_executed_plan(forecasts_df)


@pytest.mark.parametrize("horizon", [8, 40])
def test_forecast_inputs_match_future_features(readings, horizon):
    series_df = daily.resample_daily(readings, PANEL)
    expected = to_pandas(
        daily.build_future_features(series_df, PANEL, horizon)
    ).sort_values([PANEL.key, "step"])
    actual = [
        step
        for row in sorted(build_forecast_inputs(series_df, PANEL, horizon).collect())
        for step in row.future
    ]
    np.testing.assert_array_equal(
        np.array(actual, float), expected[feature_names(PANEL)].to_numpy(float)
    )
