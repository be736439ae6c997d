"""The arithmetic of one ARIMA candidate: fit it to one series, and follow its path.

Coefficients minimize the squared one-step errors, with zeros before the first
year. They are found through partial autocorrelations between -1 and 1, so
every model is stationary and invertible.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

#: Critical value of the KPSS level test at 5 %.
KPSS_5PCT = 0.463


def differences_needed(y: np.ndarray) -> int:
    """How often to difference a series, 0 to 2 times, until the KPSS test sees no moving level."""
    for d in range(2):
        off = y - y.mean()
        if len(y) < 3 or not off.any():
            return d
        lags = int(3 * math.sqrt(len(y)) / 13)
        spread = off @ off + 2 * sum((1 - lag / (lags + 1)) * (off[lag:] @ off[:-lag]) for lag in range(1, lags + 1))
        if (np.cumsum(off) ** 2).sum() <= KPSS_5PCT * len(y) * max(spread, 0):
            return d
        y = np.diff(y)
    return 2


def coefficients(free: np.ndarray) -> np.ndarray:
    """Coefficients of stationary polynomials; each column of free numbers gives one of them."""
    out = free[:0]
    for partial in np.tanh(free):
        out = np.vstack([out - partial * out[::-1], partial])
    return out


def errors(x: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """The one-step errors of ARMA models, from the first value on; each column is a series with its own model."""
    found = x.copy()
    for i, a in enumerate(ar, 1):
        found[i:] -= a * x[:-i]
    for t in range(1, len(x) if len(ma) else 0):
        found[t] -= (ma[:t] * found[max(0, t - len(ma)) : t][::-1]).sum(axis=0)
    return found


def fit(y: list[float], p: int, d: int, q: int, constant: bool) -> dict:
    """Fit ARIMA(p, d, q), with a mean of the differenced series if ``constant``.

    Returns the coefficients, the variance, and what forecasts start from: the
    last value at each level of differencing, and the last values and errors.
    """
    levels = [np.array(y, float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    w = levels[-1]
    scale = float(w.std()) or 1.0

    def parts(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return coefficients(z[:p]), -coefficients(z[p : p + q]), z[-1] if constant else np.zeros(z.shape[1])

    def off(z: np.ndarray) -> np.ndarray:
        ar, ma, mean = parts(z)
        return errors(w[:, None] / scale - mean, ar, ma)

    # Least squares by Levenberg and Marquardt, with all slopes of a step at once
    z = np.array([0.1] * p + [0.0] * q + [w.mean() / scale] * constant)[:, None]
    ones, damping = np.eye(len(z)), 0.01
    now = off(z)[:, 0]
    for _ in range(30 if len(z) else 0):
        slope = (off(z + 1e-6 * ones) - now[:, None]) * 1e6
        step = np.linalg.solve(slope.T @ slope + damping * ones, -slope.T @ now)
        new = off(z + step[:, None])[:, 0]
        gain = now @ now - new @ new
        if gain > 0:
            z, now, damping = z + step[:, None], new, damping / 10
        else:
            damping *= 10
        if abs(gain) <= 1e-8 * (now @ now) or damping > 1e6:
            break
    ar, ma, mean = (part[..., 0].tolist() for part in parts(z))
    return {
        "ar": ar, "ma": ma, "constant": mean * scale, "variance": float(now @ now) / len(w) * scale**2,
        "tail": [float(level[-1]) for level in levels[:-1]],
        "recent": (w - mean * scale)[::-1][:p].tolist(), "shocks": (now * scale)[::-1][:q].tolist(),
    }


def path(steps: int, ar, ma, constant: float, tail, recent, shocks) -> list[float]:
    """The expected values of the next steps."""
    recent, shocks, values = list(recent), list(shocks), []
    for _ in range(steps):
        value = sum(a * b for a, b in zip(ar, recent)) + sum(a * b for a, b in zip(ma, shocks))
        recent, shocks = [value, *recent], [0.0, *shocks]
        values.append(value + constant)
    for last in reversed(tail):
        values = list(accumulate(values, initial=last))[1:]
    return values


def spread(steps: int, ar, ma, d: int, variance: float) -> list[float]:
    """Standard errors of the next steps: each year's shock goes on along the path that it starts."""
    responses = [1.0, *path(steps - 1, ar, ma, 0.0, [1.0] * d, [1.0], [1.0])]
    return [math.sqrt(variance * x) for x in accumulate(r * r for r in responses)]
