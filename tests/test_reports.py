"""Tests for reports with no exact SQL equivalent: sketch accuracy against exact results, and the constraint audit."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from candlehouse import layouts
from candlehouse.analytics import archive_checks, constraints, risk
from candlehouse.functions.dates import build_calendar
from candlehouse.queries import dashboards, quality
from candlehouse.queries.catalog import read_sql_text
from tests.support import (
    make_df,
    make_stock_history,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_return_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""SELECT sector, date_id // 10000 AS year, list(return_pct ORDER BY return_pct) AS returns
                FROM ({read_sql_text("positive_returns")}) JOIN warehouse_profile_data USING (stock_id) GROUP BY ALL"""
    returns_by_group = {
        (row["sector"], row["year"]): row["returns"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    for sector, year, observations, *estimates in dashboards.approx_return_quantiles(
        spark, data_dir
    ).collect():
        returns = returns_by_group.pop((sector, year))
        assert observations == len(returns)
        for quantile, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), estimates, strict=True
        ):
            ranks = range(
                bisect_left(returns, estimate) + 1, bisect_right(returns, estimate) + 1
            )
            assert any(
                abs(rank - quantile * observations) <= observations / 1000 + 1
                for rank in ranks
            )
    assert not returns_by_group


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_coverage_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
               FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
                     FROM daily_bars WHERE symbol IS NOT NULL AND trade_date IS NOT NULL)
               GROUP BY period ORDER BY period"""
    expected = [
        (
            period,
            row_count,
            pytest.approx(symbols, rel=0.05, abs=2),
            pytest.approx(symbol_days, rel=0.05, abs=2),
        )
        for period, row_count, symbols, symbol_days in (
            row.values() for row in run_sql(exact_sql, data_dir).to_pylist()
        )
    ]
    assert (
        collect_sorted_tuples(quality.approx_archive_coverage(spark, data_dir))
        == expected
    )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = """CASE WHEN id >= 200000 THEN NULL WHEN id % 1000 < 300 THEN 'FLOOD' WHEN id % 1000 < 320 THEN ''
                     WHEN id % 1000 < 329 THEN 'RARE' ELSE string(id) END AS symbol"""
    frequent_df = archive_checks.frequent_symbols(
        spark.range(250_000, numPartitions=7).selectExpr(symbol_expr)
    )
    assert collect_sorted_tuples(frequent_df) == [
        ("", pytest.approx(4_000, abs=1_000), 200_000),
        ("FLOOD", pytest.approx(60_000, abs=1_000), 200_000),
    ]


def test_constant_returns_have_zero_volatility(spark):
    facts_df = make_df(
        spark,
        layouts.FACTS,
        make_stock_history(1, [1e6, *(2.0**day for day in range(70))]),
    )
    latest = risk.rolling_volatility(facts_df).orderBy(F.desc("date_id")).first()
    assert (latest.volatility_20, latest.volatility_60) == (0, 0)


def test_audit_reports_exactly_the_injected_violations(spark):
    company = {"stock_id": 1, "symbol": "AAA", "name": "n" * 255}
    fact = {"stock_price_id": 1, "stock_id": 1, "date_id": 20250101}
    audit_df = constraints.audit_constraints(
        payloads=make_df(
            spark,
            layouts.PAYLOADS,
            [{"id": 1, "data_hash": "a"}, {"id": 2, "data_hash": "a"}],
        ),
        staged_companies=make_df(
            spark, layouts.COMPANIES, [company, {"stock_id": 2, "sector": "s" * 101}]
        ),
        landing=make_df(
            spark,
            layouts.LANDING,
            [fact, {**fact, "stock_price_id": 2}, {"stock_id": 2}, {"stock_id": 2}],
        ),
        companies=make_df(spark, layouts.COMPANIES, [company]),
        facts=make_df(
            spark, layouts.FACTS, [fact, {**fact, "stock_id": 2, "date_id": 20250230}]
        ),
        calendar=build_calendar(spark),
    )
    assert collect_sorted_tuples(audit_df.filter("violations > 0")) == [
        ("dim_profile_data", "max_length", "sector", 1),
        ("dim_profile_data", "not_null", "symbol", 1),
        ("fact_stock_prices_daily", "foreign_key", "date_id", 1),
        ("fact_stock_prices_daily", "foreign_key", "stock_id", 1),
        ("fact_stock_prices_daily", "unique", "stock_price_id", 1),
        ("landing_stock_prices", "not_null", "date_id", 2),
        ("landing_stock_prices", "not_null", "stock_price_id", 2),
        ("landing_stock_prices", "unique", "stock_id,date_id", 1),
        ("staging_stock_data", "unique", "data_hash", 1),
    ]


@pytest.mark.parametrize(
    "query",
    [
        dashboards.average_true_range,
        dashboards.bullish_bearish_streaks,
        dashboards.exponential_trend,
        dashboards.filled_daily_closes,
        dashboards.max_drawdown,
        dashboards.moving_average_crossovers,
        dashboards.rolling_volatility,
        dashboards.split_adjusted_closes,
        dashboards.trailing_returns,
        dashboards.value_at_risk,
        dashboards.volume_spikes,
        dashboards.weekly_candles,
        dashboards.yearly_highs_and_lows,
    ],
)
def test_per_stock_reports_shuffle_once_and_prune_columns(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "stock_price_id" not in plan


def test_sql_view_computes_measures_missing_from_export(spark, awkward_dir):
    assert "Window" not in get_physical_plan(dashboards.star_view(spark, awkward_dir))
    assert spark.sql(
        "SELECT count(is_bullish_day) = count(*) AND count(moving_avg) > 0 FROM star_view"
    ).first()[0]
