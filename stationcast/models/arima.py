"""ARIMA without a constant, fitted to one series by conditional least squares."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Keep roots strictly inside the unit circle, so that forecasts and residuals can't diverge.
MAX_ROOT_MODULUS = 0.995
MAX_ITERATIONS = 60


class Arima(NamedTuple):
    values: np.ndarray
    differences: int
    ar: np.ndarray
    ma: np.ndarray

    def forecast(self, steps: int) -> np.ndarray:
        """Return point forecasts for the next ``steps`` periods."""
        differenced = np.diff(self.values, self.differences)
        residuals = list(_compute_residuals(differenced, self.ar, self.ma))
        differenced = list(differenced)
        for _ in range(steps):
            terms = [
                *zip(self.ar, reversed(differenced)),
                *zip(self.ma, reversed(residuals)),
            ]
            differenced.append(sum(coefficient * value for coefficient, value in terms))
            residuals.append(0.0)
        predictions = np.array(differenced[-steps:], dtype=float)
        for order in reversed(range(self.differences)):
            predictions = np.diff(self.values, order)[-1] + np.cumsum(predictions)
        return predictions


def _invert_ma(series: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply the inverse MA filter by convolving the series with the powers of each MA root."""
    length = series.shape[-1]
    fft_size = 2 << length.bit_length()
    for root in np.roots([1.0, *ma]):
        powers = np.cumprod(np.r_[1, np.full(length - 1, root)])
        series = np.fft.ifft(
            np.fft.fft(series, fft_size) * np.fft.fft(powers, fft_size)
        )[..., :length]
    return series.real


def _compute_residuals(
    differenced: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> np.ndarray:
    return _invert_ma(np.convolve(differenced, np.r_[1.0, -ar])[: len(differenced)], ma)


def _is_stable(coefficients: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots([1.0, *coefficients])) < MAX_ROOT_MODULUS))


def fit_arima(values: np.ndarray, order: tuple[int, int, int]) -> Arima:
    """Minimize the squared one-step errors with damped Gauss-Newton steps, starting from a random walk."""
    p, d, q = order
    differenced = np.diff(values, d)
    if len(differenced) <= p + q:
        raise ValueError(
            f"ARIMA{order} needs more than {p + d + q} days, got {len(values)}"
        )

    coefficients = np.zeros(p + q)
    residuals = differenced
    damping = 0.1
    for _ in range(MAX_ITERATIONS if p + q and differenced.any() else 0):
        sse = residuals @ residuals
        filtered = zip(
            _invert_ma(np.array([differenced, residuals]), coefficients[p:]), (p, q)
        )
        jacobian = np.array(
            [
                np.r_[np.zeros(lag), row[:-lag]]
                for row, max_lag in filtered
                for lag in range(1, max_lag + 1)
            ]
        )
        candidate = coefficients + np.linalg.solve(
            jacobian @ jacobian.T + damping * sse * np.eye(p + q), jacobian @ residuals
        )
        is_stable = _is_stable(-candidate[:p]) and _is_stable(candidate[p:])
        candidate_residuals = (
            _compute_residuals(differenced, candidate[:p], candidate[p:])
            if is_stable
            else residuals
        )
        improvement = 1 - candidate_residuals @ candidate_residuals / sse
        if improvement > 0:
            coefficients = candidate
            residuals = candidate_residuals
        damping *= 0.2 if improvement > 0 else 10
        if 0 < improvement < 1e-6 or damping > 1e4:
            break
    return Arima(values, d, coefficients[:p], coefficients[p:])
