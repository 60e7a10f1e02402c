"""Test the models on held-out dates, on simulated series with known ground truth, and against exact linear algebra."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlehouse import layouts
from candlehouse.models import (
    anomalies,
    daily_range,
    direction,
    garch,
    market_factor,
    sectors,
    segments,
)
from candlehouse.models.artifacts import METRICS
from candlehouse.queries.catalog import read_sql_text
from candlehouse.queries.learning import FIRST_TEST_DATE_ID
from candlehouse.sources.table import read_table
from tests.support import (
    make_archived_bar,
    make_df,
    make_stock_history,
    make_response,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def sample_facts(spark, sample_dir):
    return read_table(spark, sample_dir, layouts.FACTS)


def read_metrics(spark, artifacts_dir):
    return {
        row.metric: (row.model, row.baseline)
        for row in read_table(spark, str(artifacts_dir), METRICS).collect()
    }


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_range_forecast_beats_previous_range_baseline(spark, sample_facts, tmp_path):
    predictions = daily_range.forecast_daily_range(
        sample_facts, FIRST_TEST_DATE_ID, str(tmp_path)
    ).toPandas()
    errors = [
        (predictions[name] - predictions["range_pct"]).abs().mean()
        for name in ("forecast_pct", "previous_range_pct")
    ]
    assert predictions["forecast_pct"].between(0, 100).all()
    assert errors[0] <= 0.95 * errors[1]
    assert read_metrics(spark, tmp_path)["mean_absolute_error"] == pytest.approx(errors)


def test_bullish_day_log_loss_and_auc_are_no_worse_than_baselines_within_tolerance(
    spark, sample_facts, tmp_path
):
    predictions = direction.predict_bullish_day(
        sample_facts, FIRST_TEST_DATE_ID, str(tmp_path)
    ).toPandas()
    probabilities = predictions["probability"]
    labels = predictions["is_bullish_day"]
    metrics = read_metrics(spark, tmp_path)
    (loss, baseline_loss), (auc, baseline_auc) = (
        metrics["log_loss"],
        metrics["area_under_roc"],
    )
    assert probabilities.between(0, 1, inclusive="neither").all()
    assert loss == pytest.approx(
        -np.log(probabilities.where(labels, 1 - probabilities)).mean()
    )
    assert auc == pytest.approx(area_under_roc(probabilities, labels), abs=1e-3)
    assert loss <= 1.01 * baseline_loss
    assert auc >= baseline_auc - 0.02


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (daily_range.forecast_daily_range, "forecast_pct"),
        (direction.predict_bullish_day, "probability"),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_data(
    spark, awkward_dir, tmp_path, model, output
):
    def collect_predictions(facts_df, run_name):
        predictions_df = model(
            facts_df, FIRST_TEST_DATE_ID, str(tmp_path / run_name)
        ).where("date_id <= 20250210")
        return [
            row[-1]
            for row in collect_sorted_tuples(
                predictions_df, "stock_id", "date_id", output
            )
        ]

    facts_df = read_table(spark, awkward_dir, layouts.FACTS)
    perturbed_df = facts_df.withColumn(
        "open_price", F.expr("open_price * if(date_id >= 20250210, 0.7, 1)")
    )
    assert collect_predictions(perturbed_df, "shaken") == pytest.approx(
        collect_predictions(facts_df, "plain")
    )


@pytest.mark.parametrize("first_test_date_id", [20240101, 20240105])
def test_forecasts_handle_empty_or_single_class_training_data(
    spark, tmp_path, first_test_date_id
):
    bullish_facts = [
        {**fact, "open_price": 9, "high_price": 11, "low_price": 8}
        for fact in make_stock_history(1, [10] * 8)
    ]
    facts_df = make_df(spark, layouts.FACTS, bullish_facts)
    direction_forecasts = direction.predict_bullish_day(
        facts_df, first_test_date_id, str(tmp_path / "direction")
    ).toPandas()
    range_forecasts = daily_range.forecast_daily_range(
        facts_df, first_test_date_id, str(tmp_path / "range")
    ).toPandas()
    assert (
        len(direction_forecasts)
        and direction_forecasts["probability"].between(0, 1, inclusive="neither").all()
    )
    assert list(range_forecasts["forecast_pct"]) == pytest.approx(
        list(range_forecasts["range_pct"])
    )


def test_segments_are_compact_and_centroids_are_written(spark, sample_facts, tmp_path):
    stocks = segments.segment_stocks(sample_facts, str(tmp_path)).toPandas()
    features = stocks.drop(columns=["stock_id", "segment"])
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(stocks["segment"]).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == stocks["segment"]).mean() >= 0.95
    assert (
        distances[stocks.index, stocks["segment"]].sum()
        <= 0.6 * (scaled**2).to_numpy().sum()
    )
    saved_centroids_df = read_table(spark, str(tmp_path), segments.SEGMENT_CENTRES)
    assert collect_sorted_tuples(saved_centroids_df, "segment", "stocks") == list(
        stocks.groupby("segment").size().items()
    )


def test_constant_features_do_not_affect_segmentation(spark, tmp_path):
    histories = [
        make_stock_history(stock_id, [10.0 ** (stock_id % 5)] * (20 + stock_id))
        for stock_id in range(30)
    ]
    close = F.col("close_price")
    overrides = {
        "open_price": close,
        "high_price": close * 1.1,
        "low_price": close,
        "trade_volume": F.lit(777),
    }
    facts_df = make_df(
        spark, layouts.FACTS, [fact for history in histories for fact in history]
    ).withColumns(overrides)
    segmented_df = segments.segment_stocks(facts_df, str(tmp_path))
    pairs = collect_sorted_tuples(
        segmented_df.selectExpr("segment", "stock_id % 5").distinct()
    )
    assert [segment for segment, _ in pairs] == [0, 1, 2, 3, 4]


def test_sector_classifier_uses_full_descriptions(spark, tmp_path):
    # Synthetic descriptions whose only predictive word follows a long run of filler text.
    sector_keywords = {"FOOD": "bread", "ENERGY": "pétrole", "TECH": "chips"}
    expected_sectors = {
        f"S{index}": list(sector_keywords)[index % 3] for index in range(120)
    }
    bodies = [
        {
            "Symbol": symbol,
            "Sector": "None" if index % 10 == 0 else f" {sector.lower()} ",
            "Description": "It has customers. " * 700 + sector_keywords[sector],
        }
        for index, (symbol, sector) in enumerate(expected_sectors.items())
    ]
    bodies += [
        {"Symbol": "S1", "Sector": "LATER", "Description": "x"},
        {"Symbol": "MUTE", "Description": ""},
        "{",
        [],
    ]
    overviews_df = make_df(
        spark,
        layouts.OVERVIEW_RESPONSES,
        [make_response(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    predictions_df = sectors.predict_sectors(overviews_df, str(tmp_path))
    assert (
        dict(collect_sorted_tuples(predictions_df, "symbol", "predicted_sector"))
        == expected_sectors
    )
    assert collect_sorted_tuples(predictions_df.select("usage").distinct()) == [
        ("test",),
        ("train",),
        ("unlabelled",),
    ]
    assert read_metrics(spark, tmp_path)["accuracy"][0] == 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_factor_loadings_match_full_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    returns = run_sql(read_sql_text("positive_returns"), data_dir).to_pandas()
    returns_by_day = returns.pivot(
        index="date_id", columns="stock_id", values="return_pct"
    )
    matrix = returns_by_day.dropna(axis=1, thresh=60).clip(-10, 10)
    _, singular_values, singular_vectors = np.linalg.svd(
        (matrix - matrix.mean()).fillna(0)
    )
    facts_df = read_table(spark, data_dir, layouts.FACTS)
    actual = (
        market_factor.compute_market_factor_loadings(facts_df)
        .orderBy("stock_id")
        .toPandas()
    )
    assert (
        dict(zip(actual["stock_id"], actual["observations"]))
        == matrix.count().to_dict()
    )
    assert (
        np.linalg.norm(
            actual["loading"] - singular_vectors[0] * np.sign(singular_vectors[0].sum())
        )
        < 1e-3
    )
    assert actual["explained_share"].unique() == pytest.approx(
        [singular_values[0] ** 2 / (singular_values**2).sum()]
    )


def test_factor_loadings_are_null_for_zero_variance_returns(spark):
    facts_df = make_df(
        spark,
        layouts.FACTS,
        make_stock_history(1, [5.0] * 70)
        + make_stock_history(2, [2.0**day for day in range(70)]),
    )
    assert collect_sorted_tuples(
        market_factor.compute_market_factor_loadings(facts_df)
    ) == [(1, 69, None, None), (2, 69, None, None)]


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(0, 1, 600), np.r_[np.zeros(599), 1], np.r_[np.full(599, 0.9999), 1]],
)
def test_leading_eigenpair_converges_regardless_of_spectral_gap(spectrum):
    eigenvalue, eigenvector = market_factor.compute_leading_eigenpair(
        lambda block: spectrum[:, None] * block, guess=np.zeros(600)
    )
    assert eigenvalue == pytest.approx(1)
    assert np.linalg.norm(eigenvector[:-1]) < 1e-3


def test_garch_recovers_simulated_parameters_despite_stock_split(spark):
    rng, variance, closes = random.Random(2), 1.0, [100.0]
    for day in range(4000):
        log_return_pct = rng.gauss(0, math.sqrt(variance))
        variance = 0.05 + 0.10 * log_return_pct**2 + 0.85 * variance
        closes.append(
            closes[-1] * math.exp(log_return_pct / 100) / (4 if day == 2000 else 1)
        )
    facts = (
        make_stock_history(1, closes, date(2011, 1, 1))
        + make_stock_history(2, [5.0] * 50)
        + make_stock_history(3, [5.0, 5.1, None, 4.9])
    )
    facts += (
        make_stock_history(4, closes[:300])
        + make_stock_history(5, [5.0])
        + make_stock_history(6, [None])
    )
    facts_df = make_df(spark, layouts.FACTS, facts).withColumn(
        "open_price", F.col("close_price")
    )
    simulated, flat, short, _, *without_returns = (
        garch.forecast_conditional_volatility(facts_df).orderBy("stock_id").collect()
    )

    assert (simulated.alpha, simulated.beta) == (
        pytest.approx(0.10, abs=0.03),
        pytest.approx(0.85, abs=0.04),
    )
    assert simulated.next_day_volatility_pct == pytest.approx(
        math.sqrt(variance), rel=0.1
    )
    ten_day_variance = sum(1 + (variance - 1) * 0.95**day for day in range(10))
    assert simulated.horizon_volatility_pct**2 == pytest.approx(
        ten_day_variance, rel=0.15
    )
    assert flat.horizon_volatility_pct == 0
    assert (short.observations, short.alpha, short.beta) == pytest.approx(
        (2, flat.alpha, flat.beta), abs=0.02
    )
    assert [
        (row.observations, row.horizon_volatility_pct) for row in without_returns
    ] == [(0, None), (0, None)]


def test_review_queue_ranks_injected_anomalies_and_excludes_stock_split(
    spark, tmp_path
):
    rng, bars, close = random.Random(4), [], 100.0
    for day, trade_date in enumerate(pd.bdate_range("2024-01-01", periods=200).date):
        open_price = close / (2 if day == 100 else 1)
        close = open_price * (1 + rng.gauss(0, 0.01))
        overrides = {"open_price": open_price, "trade_volume": rng.randrange(800, 1200)}
        overrides.update(
            high_price=max(open_price, close) * 1.004,
            low_price=min(open_price, close) * 0.996,
        )
        bars.append({**make_archived_bar(day, trade_date, close), **overrides})
    bars[20]["high_price"] = None
    bars[50].update({column: bars[50][column] * 10 for column in layouts.PRICE_COLUMNS})
    bars.append({**bars[150], "bar_id": 999, "trade_volume": 50_000})
    bars.append({**bars[150], "bar_id": 1000})
    bars += [
        {**bar, "bar_id": 2000 + bar["bar_id"], "symbol": "UNKNOWN"}
        for bar in bars[60:99]
    ]
    bars[-9]["trade_volume"] = 9000
    bars += [
        {**bars[0], "bar_id": 3000, "symbol": None},
        {**bars[0], "bar_id": 3001, "trade_date": None},
    ]
    companies_df = make_df(spark, layouts.COMPANIES, [{"stock_id": 1, "symbol": "AAA"}])
    review_queue_df = anomalies.detect_anomalous_bars(
        make_df(spark, layouts.BAR_ARCHIVE, bars + bars), companies_df, str(tmp_path)
    )
    assert collect_sorted_tuples(
        review_queue_df, "review_rank", "bar_id", "stock_id", "reason"
    ) == [
        (1, 20, 1, "missing_value"),
        (2, 50, 1, "price_level"),
        (3, 999, 1, "volume"),
        (4, 2090, None, "volume"),
    ]
    quarantine_df = read_table(spark, str(tmp_path), layouts.REJECTED_ARCHIVE_BARS)
    assert collect_sorted_tuples(quarantine_df, "bar_id", "reason") == [
        (3000, "no_symbol"),
        (3001, "no_date"),
    ]
