"""A piecewise linear trend with weekly and yearly seasonality (Taylor and Letham, 2018), for one series."""

from __future__ import annotations

import numpy as np

MAX_CHANGEPOINTS = 25
# Changepoints are limited to this leading fraction of the history, leaving enough data to fit the final slope.
CHANGEPOINT_RANGE = 0.8
# Scale of the Laplace prior on slope changes, relative to the series' maximum absolute value.
CHANGEPOINT_PRIOR_SCALE = 0.05
WEEK, WEEKLY_HARMONICS = 7, 3
YEAR, YEARLY_HARMONICS = 365.25, 10
REWEIGHTING_ITERATIONS = 20


def _build_fourier_terms(
    days: np.ndarray, period: float, n_harmonics: int
) -> np.ndarray:
    angles = 2 * np.pi / period * np.outer(days % period, np.arange(1, n_harmonics + 1))
    return np.hstack([np.sin(angles), np.cos(angles)])


def fit_seasonal_components(values: np.ndarray, horizon: int) -> dict[str, np.ndarray]:
    """Fit daily values and return ``trend``, ``weekly`` and ``yearly`` for the history plus ``horizon`` days."""
    n_days = len(values)
    if n_days < 2:
        raise ValueError(f"a trend needs at least 2 days, got {n_days}")
    days = np.arange(n_days + horizon)
    last_changepoint = max(0, int(CHANGEPOINT_RANGE * n_days) - 1)
    slope_starts = np.unique(
        np.linspace(0, last_changepoint, MAX_CHANGEPOINTS + 1).round()
    )
    terms = {
        "trend": np.c_[
            np.ones(len(days)),
            np.maximum(days[:, None] - slope_starts, 0) / (n_days - 1),
        ],
        "weekly": _build_fourier_terms(days, WEEK, WEEKLY_HARMONICS),
        "yearly": _build_fourier_terms(
            days, YEAR, YEARLY_HARMONICS if n_days >= int(YEAR) else 0
        ),
    }
    design = np.hstack(list(terms.values()))[:n_days]
    gram = design.T @ design
    moments = design.T @ values
    changepoint_slice = slice(2, 1 + len(slope_starts))
    prior_scale = CHANGEPOINT_PRIOR_SCALE * (np.abs(values).max() or 1.0)

    # Slope and weekly seasonality are mostly noise in short series, so apply shrinkage that decays with series length.
    penalty = np.r_[0.0, np.full(len(gram) - 1, 1e-6 + np.exp(-n_days / WEEK))]
    # Ridge regression, iteratively reweighted by each slope change, converges to the MAP estimate under the Laplace prior.
    for _ in range(REWEIGHTING_ITERATIONS):
        weights = np.linalg.solve(gram + np.diag(penalty), moments)
        noise_variance = np.mean((values - design @ weights) ** 2)
        penalty[changepoint_slice] = 1e-6 + noise_variance / (
            prior_scale * (np.abs(weights[changepoint_slice]) + 1e-6 * prior_scale)
        )

    boundaries = np.cumsum([term.shape[1] for term in terms.values()])
    return {
        name: terms[name] @ term_weights
        for name, term_weights in zip(terms, np.split(weights, boundaries))
    }
