"""Market-wide reports: breadth, sector indices, turnover, seasonality and beta."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.analytics.star import with_company_attributes
from candlehouse.functions import measures
from candlehouse.functions.dates import broadcast_calendar, date_from_id
from candlehouse.layouts import OHLCV_COLUMNS
from candlehouse.operators.histories import compute_close_to_close_returns


def market_breadth(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged stocks per exchange and day, and add the advance-decline line."""
    returns = with_company_attributes(
        compute_close_to_close_returns(facts), companies, "exchange"
    )
    daily_counts = returns.groupBy("exchange", "date_id").agg(
        F.expr("count_if(close_price > prev_close) AS advancers"),
        F.expr("count_if(close_price < prev_close) AS decliners"),
        F.expr("count_if(close_price = prev_close) AS unchanged"),
    )
    cumulative_window = Window.partitionBy("exchange").orderBy("date_id")
    return daily_counts.withColumn(
        "advance_decline_line",
        F.expr("sum(advancers - decliners)").over(cumulative_window),
    )


def sector_index(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute an equal-weighted price index per sector by compounding the mean daily return from a base of 100."""
    returns = with_company_attributes(
        compute_close_to_close_returns(facts), companies, "sector"
    )
    daily_growth = returns.groupBy("sector", "date_id").agg(
        F.count("*").alias("stocks"), F.expr("avg(close_price / prev_close) AS growth")
    )
    cumulative_window = Window.partitionBy("sector").orderBy("date_id")
    return daily_growth.withColumn(
        "index_level", 100 * F.product("growth").over(cumulative_window)
    )


def turnover_rollup(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up yearly traded value by exchange, sector and industry. `depth` is the number of grouped attributes."""
    attributes = ["exchange", "sector", "industry"]
    valid_bars = facts.filter(" AND ".join(f"{name} > 0" for name in OHLCV_COLUMNS))
    # Pre-aggregate to one row per stock and year so that no rollup level needs a distinct count of stocks.
    stock_years = valid_bars.groupBy(
        "stock_id", F.expr("int(date_id div 10000) AS year")
    ).agg(
        F.sum("trade_volume").alias("volume"),
        F.sum(measures.approximate_vwap() * F.col("trade_volume")).alias("value"),
    )
    levels = [["year", *attributes[:depth]] for depth in range(len(attributes) + 1)]
    grouped = with_company_attributes(stock_years, companies, *attributes).groupingSets(
        levels, "year", *attributes
    )
    totals = grouped.agg(
        (len(attributes) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("stocks"),
        F.sum("volume").alias("total_volume"),
        F.sum("value").alias("turnover"),
    )
    share_sql = "try_divide(turnover, max(if(depth = 0, turnover, NULL)) OVER (PARTITION BY year)) AS share_of_year"
    return totals.selectExpr(
        "year", "depth", *attributes, "stocks", "total_volume", "turnover", share_sql
    )


def calendar_seasonality(facts: DataFrame) -> DataFrame:
    """Aggregate trading metrics by month, by weekday, by both and overall. A null month or weekday marks a total."""
    metrics = {
        "bullish_share": measures.is_bullish().cast("double"),
        "mean_change_pct": measures.price_change_pct(),
        "mean_range_pct": measures.range_pct(),
        "mean_volume": F.col("trade_volume").cast("double"),
    }
    daily = facts.groupBy("date_id").agg(
        F.count("*").alias("bars"),
        *(F.sum(metric).alias(f"{name}_sum") for name, metric in metrics.items()),
        *(F.count(metric).alias(f"{name}_count") for name, metric in metrics.items()),
    )
    aggregates = [
        F.expr("coalesce(sum(bars), 0) AS bars"),
        *(
            F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
            for name in metrics
        ),
    ]
    enriched = daily.withColumns(
        {"month": F.month(date_from_id()), "day_of_week": F.weekday(date_from_id()) + 1}
    )
    grouped = enriched.groupingSets(
        [["month", "day_of_week"], ["month"], ["day_of_week"]], "month", "day_of_week"
    )
    return grouped.agg(*aggregates).unionByName(
        daily.agg(*aggregates), allowMissingColumns=True
    )


def market_beta(facts: DataFrame, min_observations: int = 30) -> DataFrame:
    """Regress each stock's daily returns on the equal-weighted market return to get beta, alpha and correlation."""
    returns = compute_close_to_close_returns(facts)
    market_returns = returns.groupBy("date_id").agg(F.avg("return_pct").alias("market"))
    joined = returns.join(broadcast_calendar(market_returns), "date_id")
    moments = joined.groupBy("stock_id").agg(
        F.count("*").alias("observations"),
        F.avg("return_pct").alias("stock_mean"),
        F.avg("market").alias("market_mean"),
        F.covar_samp("return_pct", "market").alias("covariance"),
        # Floating-point error can give a constant series a non-zero variance, so compare its min and max instead.
        F.expr(
            "if(min(return_pct) < max(return_pct), var_samp(return_pct), NULL) AS stock_variance"
        ),
        F.expr(
            "if(min(market) < max(market), var_samp(market), NULL) AS market_variance"
        ),
    )
    eligible = moments.filter(f"observations >= {min_observations}")
    return eligible.withColumn(
        "beta", F.try_divide("covariance", "market_variance")
    ).selectExpr(
        "stock_id",
        "observations",
        "beta",
        "stock_mean - beta * market_mean AS alpha",
        "try_divide(covariance, sqrt(stock_variance * market_variance)) AS correlation",
    )
