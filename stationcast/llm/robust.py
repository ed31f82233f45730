"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest determinant. It is
approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initial estimates,
then reweighted. Every covariance is regularized by adding the identity matrix, so features must be scaled to units
of their smallest meaningful standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    aggregate,
    sql_literal,
    quote_identifier,
    with_sql_columns,
)
from stationcast.llm.corpus import settle
from stationcast.operators.joins import lookup_join, row_size_sql

# Features are quantized to this many steps per unit, which merges duplicates and makes sums order-independent.
GRID_RESOLUTION = 32
# Number of histogram bins per doubling of distance. Binning avoids sorting the points of a group.
DISTANCE_BINS = 32
REWEIGHTED_SHARE = 0.975
MAX_STEPS = 30
# The concentration steps have converged once no log determinant decreases by more than this.
TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(500)
    )


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


class _FeatureSpace:
    """SQL expressions for points (``x0, x1, ...``, ``weight``) and estimates (means ``m0, ...``, precision matrix)."""

    def __init__(self, size: int):
        self.axes = range(size)
        self.pairs = {
            (i, j): f"a{i}_{j}" for i, j in combinations_with_replacement(self.axes, 2)
        }
        self.parameters = [*(f"m{i}" for i in self.axes), *self.pairs.values()]
        self.moments = {
            "n": "sum(double(weight))",
            **{f"m{i}": f"sum(double(weight) * x{i})" for i in self.axes},
            **{
                name: f"sum(double(weight) * x{i} * x{j})"
                for (i, j), name in self.pairs.items()
            },
        }
        terms = (
            f"{1 + (i != j)} * {name} * (x{i} - m{i}) * (x{j} - m{j})"
            for (i, j), name in self.pairs.items()
        )
        self.distance = f"greatest({' + '.join(terms)}, 0D)"

    def estimate(self, moments: DataFrame, share: float = 1.0) -> DataFrame:
        """Compute a group's mean, precision matrix and ``log_det`` from the moments of its central ``share``."""
        size = len(self.axes)
        # Truncating a normal distribution shrinks its covariance by a known factor, so correct for it.
        consistency_factor = (
            share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
            if share < 1
            else 1.0
        )
        covariance = {
            name: f"{consistency_factor}D * ({name} / n - m{i} / n * m{j} / n) + {GRID_RESOLUTION**2 * (i == j)}"
            for (i, j), name in self.pairs.items()
        }
        df = with_sql_columns(
            moments,
            {
                **covariance,
                **{f"m{i}": f"m{i} / n" for i in self.axes},
                "log_det": "0D",
            },
        )
        for pivot in self.axes:
            df = with_sql_columns(df, self._sweep(pivot))
        return with_sql_columns(df, {name: f"-{name}" for name in self.pairs.values()})

    def _sweep(self, k: int) -> dict[str, str]:
        """Return SQL for one symmetric Gauss-Jordan step. Sweeping every pivot yields the negated inverse."""
        pivot_row = [self.pairs[min(i, k), max(i, k)] for i in self.axes]
        updates = {
            name: f"{name} - {pivot_row[i]} * {pivot_row[j]} / {pivot_row[k]}"
            for (i, j), name in self.pairs.items()
        }
        updates |= {name: f"{name} / {pivot_row[k]}" for name in pivot_row}
        return updates | {
            pivot_row[k]: f"-1 / {pivot_row[k]}",
            "log_det": f"log_det + ln({pivot_row[k]})",
        }


def _compute_initial_estimates(
    points: DataFrame, space: _FeatureSpace, min_rows: int
) -> DataFrame:
    """Return two initial estimates per group: the classical one, and a spherical one at the coordinate-wise median."""
    medians = {f"median{i}": f"percentile(x{i}, 0.5, weight)" for i in space.axes}
    group_stats = aggregate(points, ["cohort"], space.moments | medians).filter(
        f"n >= {min_rows} OR cohort.pooled"
    )
    spherical_params = {f"m{i}": f"median{i}" for i in space.axes}
    spherical_params |= {
        name: sql_literal((i == j) / GRID_RESOLUTION**2)
        for (i, j), name in space.pairs.items()
    }
    estimates = space.estimate(group_stats).selectExpr(
        "*", "explode(array(false, true)) AS from_median"
    )
    param_exprs = (
        f"if(from_median, {spherical_params[name]}, {name}) AS {name}"
        for name in space.parameters
    )
    return estimates.selectExpr(
        "cohort", "from_median", *param_exprs, "double('Infinity') AS log_det"
    )


def _run_concentration_step(joined_df: DataFrame, space: _FeatureSpace) -> DataFrame:
    """Refit on the half of each group closest to its current estimate. The boundary bin gets a fractional weight."""
    group_keys = ["cohort", "from_median"]
    bin_sql = f"floor(log2(1 + {space.distance}) * {DISTANCE_BINS})"
    bins = aggregate(
        with_sql_columns(joined_df, {"shell": bin_sql}),
        [*group_keys, "shell"],
        space.moments | {"before": "max(log_det)"},
    )
    subset_size_sql = f"floor((sum(n) OVER (PARTITION BY cohort, from_median) + {len(space.axes) + 1}) / 2)"
    preceding_count_sql = (
        "(sum(n) OVER (PARTITION BY cohort, from_median ORDER BY shell) - n)"
    )
    weighted_bins = with_sql_columns(
        bins,
        {
            "share": f"least(greatest(({subset_size_sql} - {preceding_count_sql}) / n, 0D), 1D)"
        },
    )
    weighted_sums = {name: f"sum(share * {name})" for name in space.moments}
    return space.estimate(
        aggregate(weighted_bins, group_keys, weighted_sums | {"before": "max(before)"}),
        share=0.5,
    )


def _fit_robust_estimates(
    points: DataFrame, space: _FeatureSpace, min_rows: int
) -> DataFrame:
    estimates = settle(_compute_initial_estimates(points, space, min_rows))
    size_bytes = estimates.selectExpr(
        f"coalesce(sum({row_size_sql(estimates)}), 0)"
    ).first()[0]
    for _ in range(MAX_STEPS):
        estimates = settle(
            _run_concentration_step(
                lookup_join(points, estimates, ["cohort"], "inner", size_bytes), space
            ),
            estimates,
        )
        if estimates.filter(f"before - log_det > {TOLERANCE}").isEmpty():
            break
    best_params_sql = (
        f"min_by(struct({', '.join(space.parameters)}), struct(log_det, from_median))"
    )
    best_estimates = aggregate(estimates, ["cohort"], {"best": best_params_sql}).select(
        "cohort", "best.*"
    )
    threshold = chi_square_quantile(REWEIGHTED_SHARE, len(space.axes))
    inliers = lookup_join(
        points, best_estimates, ["cohort"], "inner", size_bytes
    ).filter(f"{space.distance} <= {threshold}D")
    reweighted_estimates = space.estimate(
        aggregate(inliers, ["cohort"], space.moments), REWEIGHTED_SHARE
    )
    return settle(
        reweighted_estimates.select("cohort", *space.parameters), estimates, points
    )


def with_robust_distance(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    fit_condition: str = "true",
    min_rows: int = 50,
) -> DataFrame:
    """Add each row's squared Mahalanobis ``distance`` from its group's estimate. ``df`` is scanned twice.

    ``features`` are SQL expressions that must evaluate to finite, non-null numbers. ``fit_condition`` is a SQL
    predicate that selects the rows used for fitting. Null is treated as a distinct group value. Groups with fewer
    than ``min_rows`` matching rows fall back to the pooled estimate; if no rows match at all, the distance is null.
    """
    space = _FeatureSpace(len(features))
    group_sql = f"struct({', '.join(map(quote_identifier, group_cols)) or 0})"
    coordinates = [
        f"bigint(round(({feature}) * {GRID_RESOLUTION})) AS x{i}"
        for i, feature in enumerate(features)
    ]
    group_key = f"struct(false AS pooled, {group_sql} AS key)"
    pooled_key = f"struct(true AS pooled, if(false, {group_sql}, NULL) AS key)"
    fit_df = df.filter(fit_condition).selectExpr(
        f"explode(array({group_key}, {pooled_key})) AS cohort", *coordinates
    )
    estimates = _fit_robust_estimates(
        settle(aggregate(fit_df, fit_df.columns, {"weight": "count(*)"})),
        space,
        min_rows,
    )

    pooled_estimate = estimates.filter("cohort.pooled").first()
    if pooled_estimate is None:
        return with_sql_columns(df, {"distance": "double(NULL)"})
    # The row hash lets the join salt a skewed group even if all of its points are identical.
    keyed_df = df.drop("distance").selectExpr(
        "struct(*) AS row", "hash(*) AS salt", f"{group_key} AS cohort", *coordinates
    )
    keyed_df = lookup_join(keyed_df, estimates, ["cohort"]).fillna(
        {name: pooled_estimate[name] for name in space.parameters}
    )
    return keyed_df.selectExpr("row.*", f"{space.distance} AS distance")
