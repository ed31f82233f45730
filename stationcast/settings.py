"""Column roles and parameters for all jobs, with defaults for the weather-station feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

from stationcast import schemas

ARIMA = "arima"
SEASONAL_TREND = "seasonal_trend"
SERIES_MODELS = (ARIMA, SEASONAL_TREND)
TREE_MODELS = (
    "random_forest",
    "extra_trees",
    "depthwise_boosting",
    "leafwise_boosting",
)
ENSEMBLE_MEMBERS = SERIES_MODELS + TREE_MODELS
ENSEMBLE = "ensemble"
DEFAULT_TREE_MODEL = "depthwise_boosting"
PERMUTATION_METRICS = ("rmse", "mse", "mae", "mape", "r2")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Panel:
    """Column roles, lags and rolling window sizes for a panel dataset (multiple time series in one table)."""

    key: str = "location_name"
    time: str = "last_updated"
    row_id: str = "obs_id"
    target: str = "temperature_celsius"
    drivers: tuple[str, ...] = schemas.COVARIATES
    lags: tuple[int, ...] = (1, 7)
    windows: tuple[int, ...] = (3, 7)

    def __post_init__(self) -> None:
        _require(
            bool(self.lags and self.windows),
            "at least one lag and one window are needed",
        )
        _require(
            min(self.lags + self.windows) >= 1, "lags and windows must be at least 1"
        )

    @property
    def variables(self) -> tuple[str, ...]:
        return (self.target, *self.drivers)

    @property
    def lookback(self) -> int:
        """The number of preceding rows required to compute a row's features."""
        return max(self.lags + self.windows)

    def within(self, columns: list[str]) -> Panel:
        """Return a copy whose covariates (``drivers``) are restricted to those in ``columns``."""
        return replace(
            self, drivers=tuple(name for name in self.drivers if name in columns)
        )


@dataclass(frozen=True)
class IsolationForestSettings:
    trees: int = 200
    sample_rows: int = 256
    contamination: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class PreparationSettings:
    """Data preparation settings. ``extra_csv_fields`` declares additional raw CSV columns as (name, type) pairs.

    ``multi_line_csv`` allows newlines in the string fields of a processed CSV, but makes its files non-splittable.
    """

    panel: Panel = Panel(row_id="row_no", drivers=schemas.MAIN_VARIABLES[1:])
    epoch: str = "last_updated_epoch"
    outlier_columns: tuple[str, ...] = schemas.SENSORS
    scaled_columns: tuple[str, ...] = schemas.COORDINATES + schemas.SENSORS
    category_columns: tuple[str, ...] = schemas.CATEGORICAL_COLUMNS
    fence_multiplier: float = 1.5
    isolation: IsolationForestSettings = IsolationForestSettings()
    drop_outliers: bool = False
    drop_short_history: bool = True
    extra_csv_fields: tuple[tuple[str, str], ...] = ()
    multi_line_csv: bool = False


@dataclass(frozen=True)
class NeighbourSettings:
    """Nearest-neighbour anomaly detection settings.

    For approximate scoring, each point is also assigned to the cells within ``reach`` times its search radius.
    """

    columns: tuple[str, ...] = schemas.MAIN_VARIABLES
    neighbours: int = 20
    contamination: float = 0.02
    reach: float = 1.0
    cell_points: int = 100_000
    least_cells: int = 8

    def __post_init__(self) -> None:
        _require(self.neighbours >= 1, "at least one neighbour is needed")
        _require(
            self.reach > 0 and self.least_cells >= 1,
            "the reach and the number of cells must be positive",
        )


@dataclass(frozen=True)
class ExplorationSettings:
    panel: Panel = Panel()
    histogram_columns: tuple[str, ...] = schemas.HISTOGRAM_VARIABLES
    bins: int = 50
    heat_columns: tuple[str, ...] = ("temperature_celsius", "precip_mm")
    air_quality_columns: tuple[str, ...] = schemas.AIR_QUALITY
    weather_columns: tuple[str, ...] = schemas.MAIN_VARIABLES[:4]
    sample_rows: int = 5000
    seed: int = 42
    anomalies: NeighbourSettings = NeighbourSettings()


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 300
    max_depth: int | None = 10
    bootstrap: bool = True
    random_thresholds: bool = False


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting settings.

    ``ridge`` is the L2 regularization term. It is added to each leaf's row count, shrinking the values of small leaves.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    ridge: float = 0.0


@dataclass(frozen=True)
class PooledSettings:
    """Pooled model settings. Decision stumps split on the edges of ``bins`` quantile bins per feature."""

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int = 1
    min_leaf_rows: int = 20
    bins: int = 32

    def __post_init__(self) -> None:
        _require(self.bins >= 2, "at least two bins are needed")


@dataclass(frozen=True)
class ForecastSettings:
    panel: Panel = Panel()
    horizon: int = 30
    test_share: float = 0.2
    history_days: int = 90
    seed: int = 42
    members: tuple[str, ...] = ENSEMBLE_MEMBERS
    arima_order: tuple[int, int, int] = (2, 1, 2)
    random_forest: ForestSettings = ForestSettings()
    extra_trees: ForestSettings = ForestSettings(
        bootstrap=False, random_thresholds=True
    )
    depthwise_boosting: BoostingSettings = BoostingSettings(max_depth=5, ridge=1.0)
    leafwise_boosting: BoostingSettings = BoostingSettings(
        max_leaves=31, min_leaf_rows=20
    )
    pooled: PooledSettings = PooledSettings()
    stored_model: str = DEFAULT_TREE_MODEL

    def __post_init__(self) -> None:
        _require(self.horizon >= 1, "the horizon must be at least one day")
        _require(
            0 < self.test_share < 1, "the test share must lie strictly between 0 and 1"
        )
        _require(
            bool(self.members) and set(self.members) <= set(ENSEMBLE_MEMBERS),
            f"members must be among {ENSEMBLE_MEMBERS}",
        )


@dataclass(frozen=True)
class ExplanationSettings:
    """Model explanation settings.

    ``shapley_days`` caps the number of test days randomly sampled for Shapley values; None uses all of them.
    ``shuffle_score`` is the metric used for permutation importance.
    """

    model: str = DEFAULT_TREE_MODEL
    shapley_days: int | None = None
    shuffles: int = 10
    leading_features: int = 15
    seed: int = 42
    shuffle_score: str = "rmse"

    def __post_init__(self) -> None:
        _require(
            self.shuffle_score in PERMUTATION_METRICS,
            f"the shuffle score must be among {PERMUTATION_METRICS}",
        )


@dataclass(frozen=True)
class ServiceSettings:
    """Request limits and forecast and explanation settings for the dashboard."""

    min_horizon: int = 7
    max_horizon: int = 90
    forecast: ForecastSettings = ForecastSettings()
    explanation: ExplanationSettings = ExplanationSettings(
        shapley_days=300, shuffles=8, leading_features=20
    )


@dataclass(frozen=True)
class Paths:
    """Input and output paths. ``raw`` is read as Parquet if it ends in ``.parquet``, otherwise as a CSV file or directory.

    ``processed_csv`` is an externally processed table. When set, it is used instead of preparing ``raw``.
    """

    raw: str | None
    processed: str
    results: str
    processed_csv: str | None = None

    @classmethod
    def under(
        cls, base_dir: str, raw: str | None = None, processed_csv: str | None = None
    ) -> Paths:
        return cls(
            raw,
            f"{base_dir.rstrip('/')}/processed",
            f"{base_dir.rstrip('/')}/results",
            processed_csv,
        )


@dataclass(frozen=True)
class RunSettings:
    preparation: PreparationSettings = PreparationSettings()
    exploration: ExplorationSettings = ExplorationSettings()
    service: ServiceSettings = ServiceSettings()


AnySettings = TypeVar("AnySettings")


def apply_overrides(settings: AnySettings, overrides: Mapping[str, Any]) -> AnySettings:
    """Return a copy of ``settings`` with a nested mapping of overrides, such as parsed JSON, applied."""
    _require(
        isinstance(overrides, Mapping),
        f"{type(settings).__name__} must be given as a mapping, not {overrides!r}",
    )
    field_names = {field.name for field in fields(settings)}
    _require(
        set(overrides) <= field_names,
        f"unknown {type(settings).__name__} entries: {sorted(set(overrides) - field_names)}",
    )

    def convert_value(name: str, value: Any) -> Any:
        current = getattr(settings, name)
        if is_dataclass(current):
            return apply_overrides(current, value)
        return tuple(value) if isinstance(value, list) else value

    return replace(
        settings,
        **{name: convert_value(name, value) for name, value in overrides.items()},
    )
