"""URL filtering with explicit allow/block rules, falling back to a classifier trained on the rule-matched URLs.

One character-level model is trained on allowed URLs and another on blocked ones. The difference of their per-symbol
log-likelihoods is calibrated to a probability by Platt scaling on held-out URLs.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.batches import map_texts, broadcast_with_code, sanitize_text
from candlehouse.llm.markov import MIN_SHARE, ORDER, MarkovModel, train_markov_model

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_FOLDS = 5
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """A verdict for a lowercase host and its subdomains, applied when the URL path starts with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """The two character-level models and the Platt scaling coefficients for their log-likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, spark: SparkSession) -> Column:
        """Return the log-likelihood ratio (rejected vs. accepted) of the `url` column, in nats per symbol."""
        broadcast_model = broadcast_with_code(spark, self)

        def compute_log_ratio(urls: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                model.rejected.mean_log_likelihood(urls)
                - model.accepted.mean_log_likelihood(urls)
            )

        return map_texts(compute_log_ratio, "url", "double")

    def block_probability(self, spark: SparkSession) -> Column:
        """Return the calibrated block probability for the `url` column."""
        return 1 / (1 + F.exp(-self.slope * self.log_ratio(spark) - self.intercept))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Assign a `verdict` to every `url`, adding the `apply_rules` columns and `block_probability`.

    Rules take precedence. An unmatched URL is blocked only if its probability is strictly above 0.5.
    If `model` is omitted, one is trained on all rule-matched URLs. A null URL is treated as empty.
    All rows, including duplicates, are returned with their other columns; columns with conflicting names are replaced.
    """
    labelled = apply_rules(pages, rules)
    model = model or train_url_model(labelled)
    scored = labelled.withColumn(
        "block_probability", model.block_probability(pages.sparkSession)
    )
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, and the matching `rule` and its `verdict` (both null if no rule matches).

    The longest match takes precedence, and block rules win ties. The host runs from the first `://` to a `/`, `?` or
    `#` and is ASCII-lowercased. The path runs from there to a `?` or `#`. Both are empty if the URL has no `://`.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    dotted_host = F.concat(F.lit("."), "host")
    conditions = [
        dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: list[str]) -> Column:
        return F.coalesce(*map(F.when, conditions, values), F.lit(None).cast("string"))

    names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed.withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def train_url_model(
    labelled: DataFrame, order: int = ORDER, min_share: float = MIN_SHARE
) -> UrlModel:
    """Train on rows with a `url` and a `verdict`; rows without a verdict are ignored.

    Distinct URLs are split 80/20 into training and calibration sets. If the calibration set does not include both
    verdicts, the model cannot be calibrated and every URL gets probability 0.5.
    """
    labelled = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    is_calibration = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0
    training_sets = (
        labelled.filter(~is_calibration & (F.col("verdict") == verdict))
        for verdict in (ALLOW, BLOCK)
    )
    model = UrlModel(
        *(train_markov_model(df, "url", order, min_share) for df in training_sets)
    )
    # Smoothed likelihoods have a lower bound, so rounding the ratios to two decimals bounds the histogram size.
    log_ratio = F.round(model.log_ratio(labelled.sparkSession), 2).alias("ratio")
    scored = labelled.filter(is_calibration).select(
        log_ratio, (F.col("verdict") == BLOCK).alias("blocked")
    )
    histogram = scored.groupBy("ratio", "blocked").count().toArrow()
    slope, intercept = _fit_logistic(
        *(column.to_numpy() for column in histogram.columns)
    )
    return model._replace(slope=slope, intercept=intercept)


def _fit_logistic(
    log_ratios: np.ndarray, is_blocked: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the slope finite for separable classes."""
    num_blocked = counts[is_blocked].sum()
    num_allowed = counts[~is_blocked].sum()
    if not num_blocked or not num_allowed:
        return [0.0, 0.0]
    targets = np.where(
        is_blocked, (num_blocked + 1) / (num_blocked + 2), 1 / (num_allowed + 2)
    )
    inputs = np.column_stack([log_ratios, np.ones(len(log_ratios))])

    def log_loss(coefficients: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, inputs @ coefficients) - targets * (inputs @ coefficients)
        )

    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = inputs.T * (
            counts * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (probabilities - targets)))
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return coefficients.tolist()
