"""Fit a GARCH(1,1) model per stock and forecast conditional volatility.

The conditional variance is omega + alpha * (previous return)^2 + beta * (previous variance). Omega is set by variance
targeting, using the stock's mean squared return. Alpha and beta are maximum a posteriori (MAP) estimates under a
Gaussian likelihood and a weak prior centred on typical values for daily equity returns. Estimates for short histories
shrink towards the prior, while the likelihood dominates for long ones. See Bollerslev, "Generalized Autoregressive
Conditional Heteroskedasticity" (1986).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.analytics.trends import split_factors
from candlehouse.functions.measures import prev_close
from candlehouse.layouts import FACT_KEY
from candlehouse.operators.histories import map_histories, stock_history_window

# Search over the logits of the persistence (alpha + beta) and of alpha's share of it, so every candidate is stationary.
# A coarse grid locates the region of the optimum, then a local search refines it with decreasing step sizes.
_COARSE_GRID = np.array(
    [(persistence, share) for persistence in range(-2, 6) for share in range(-5, 3, 2)],
    float,
)
_NEIGHBOUR_OFFSETS = np.array(
    [(persistence, share) for persistence in (0, -1, 1) for share in (0, -1, 1)], float
)
_STEP_SIZES = (1.0, 0.5, 0.5, 0.25, 0.25, 0.1, 0.05)
# Mean and standard deviation of the normal prior in logit space, centred at roughly alpha = 0.09 and beta = 0.83.
_USUAL, _USUAL_SPREAD = np.array([2.5, -2.2]), 1.5

_FIT_SCHEMA = (
    "stock_id bigint, last_date_id int, observations bigint, variance double, "
    "alpha double, beta double, likelihood_gain double, next_ratio double"
)


def forecast_conditional_volatility(
    facts: DataFrame, horizon_days: int = 10
) -> DataFrame:
    """Fit each stock's split-adjusted log returns and forecast `horizon_days` trading days past its last return.

    Volatilities are standard deviations in percent for the next day, the last day of the horizon, the cumulative
    return over the horizon, and the long-run daily return. `likelihood_gain` is the log-likelihood improvement over
    a constant-variance model. Stocks with no returns get null estimates.
    """
    log_return = 100 * F.ln(
        F.expr("close_price * split_factor") / prev_close(stock_history_window())
    )
    returns = (
        split_factors(facts).select(*FACT_KEY, log_return.alias("return_pct")).dropna()
    )
    fits = map_histories(returns, _fit_stocks, _FIT_SCHEMA).withColumn(
        "persistence", F.expr("alpha + beta")
    )
    daily_variance_sql = "variance * (1 + (next_ratio - 1) * pow(persistence, day - 1))"
    variance_path_sql = (
        f"transform(sequence(1, {horizon_days}), day -> {daily_variance_sql})"
    )
    stocks = facts.select("stock_id").distinct().join(fits, "stock_id", "left")
    return stocks.withColumn("path", F.expr(variance_path_sql)).selectExpr(
        "stock_id",
        "last_date_id",
        "coalesce(observations, 0) AS observations",
        "variance * (1 - persistence) AS omega",
        "alpha",
        "beta",
        "likelihood_gain",
        "sqrt(path[0]) AS next_day_volatility_pct",
        "sqrt(element_at(path, -1)) AS last_day_volatility_pct",
        "sqrt(aggregate(path, 0D, (total, day) -> total + day)) AS horizon_volatility_pct",
        "sqrt(variance) AS long_run_volatility_pct",
        f"{horizon_days} AS horizon_days",
    )


def _fit_stocks(returns: pd.DataFrame) -> pd.DataFrame:
    """Fit all stocks in a batch at once. `next_ratio` is the next-day variance divided by the long-run `variance`."""
    daily = returns.assign(
        shock=returns["return_pct"] ** 2, step=returns.groupby("stock_id").cumcount()
    )
    fits = daily.groupby("stock_id").agg(
        last_date_id=("date_id", "max"),
        observations=("shock", "size"),
        variance=("shock", "mean"),
    )
    fits = fits.sort_values("observations", ascending=False, kind="stable")
    by_step = daily.join(
        fits[["variance"]].assign(rank=range(len(fits))), on="stock_id"
    ).sort_values(["step", "rank"])
    # A constant price gives 0 / 0. Each shock equals the variance in that case, so normalise it to 1.
    shocks = (by_step["shock"] / by_step["variance"]).fillna(1).to_numpy()[:, None]
    step_starts = np.flatnonzero(np.diff(by_step["step"])) + 1
    fits[["alpha", "beta", "likelihood_gain", "next_ratio"]] = _grid_search(
        np.split(shocks, step_starts)
    )
    return fits.reset_index()


def _grid_search(shocks: list[np.ndarray]) -> np.ndarray:
    """Return the `_evaluate_candidates` row with the highest posterior for each stock."""
    stock_indices = np.arange(len(shocks[0]))
    centres = np.zeros((len(stock_indices), 2))
    for offsets in (_COARSE_GRID, *(step * _NEIGHBOUR_OFFSETS for step in _STEP_SIZES)):
        candidates = centres[:, None] + offsets
        results = _evaluate_candidates(shocks, candidates)
        log_prior = -(((candidates - _USUAL) / _USUAL_SPREAD) ** 2).sum(axis=-1) / 2
        best_indices = (results[..., 2] + log_prior).argmax(axis=1)
        centres = candidates[stock_indices, best_indices]
    return results[stock_indices, best_indices]


def _evaluate_candidates(
    shocks: list[np.ndarray], candidates: np.ndarray
) -> np.ndarray:
    """Compute alpha, beta, log-likelihood gain and next-day variance ratio for each stock and candidate.

    `shocks[t]` holds the t-th squared return, divided by the variance, for each stock that has one. Stocks are sorted
    by descending history length, so those form a prefix and one pass over time covers all stocks and candidates.
    """
    persistence, share = np.moveaxis(1 / (1 + np.exp(-candidates)), -1, 0)
    omega = 1 - persistence
    alpha = persistence * share
    beta = persistence * (1 - share)
    ratio = np.ones_like(alpha)
    gain = np.zeros_like(alpha)
    for shock in shocks:
        active = slice(len(shock))
        gain[active] += shock - shock / ratio[active] - np.log(ratio[active])
        ratio[active] = (
            omega[active] + alpha[active] * shock + beta[active] * ratio[active]
        )
    return np.stack([alpha, beta, gain / 2, ratio], axis=-1)
