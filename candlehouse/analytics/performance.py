"""Stock performance reports: returns over various horizons, rankings and cohort comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlehouse.analytics.star import with_company_attributes
from candlehouse.functions.dates import day_number, date_from_id
from candlehouse.functions.measures import (
    daily_return,
    is_bearish,
    is_bullish,
    percent_change,
)
from candlehouse.functions.text import read_date
from candlehouse.layouts import FACT_KEY
from candlehouse.operators.histories import (
    compute_close_to_close_returns,
    first_non_null,
    last_non_null,
    select_positive_closes,
    stock_history_window,
)
from candlehouse.operators.ordering import number_within_group, rank_within_group

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def stock_performance(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each stock's total and mean daily return, day counts and rank by total return within its sector."""
    returns = facts.withColumn("daily_return", daily_return(stock_history_window()))
    stock_stats = returns.groupBy("stock_id").agg(
        F.count("*").alias("trading_days"),
        _overall_return().alias("total_return_pct"),
        F.avg("daily_return").alias("mean_daily_return"),
        F.count_if(is_bullish()).alias("bullish_days"),
        F.count_if(is_bearish()).alias("bearish_days"),
    )
    enriched = with_company_attributes(stock_stats, companies, "symbol", "sector")
    ranked = rank_within_group(
        enriched, ["sector"], "total_return_pct", "stock_id", into="rank"
    )
    return ranked.selectExpr(
        "symbol",
        "sector",
        *stock_stats.drop("stock_id").columns,
        "int(rank) AS sector_rank",
    )


def top_movers(facts: DataFrame, companies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark keeps only `top_n` rows per day and side in each task."""
    returns = compute_close_to_close_returns(facts).filter("return_pct != 0")
    with_side = returns.withColumn(
        "side", F.expr("if(return_pct > 0, 'gainer', 'loser')")
    )
    rank_window = Window.partitionBy("date_id", "side").orderBy(
        F.abs("return_pct").desc(), "stock_id"
    )
    top_ranked = with_side.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    enriched = with_company_attributes(top_ranked, companies, "symbol")
    return enriched.select(
        "date_id", "side", "place", "stock_id", "symbol", "close_price", "return_pct"
    )


def trailing_returns(
    facts: DataFrame, horizons: tuple[int, ...] = (7, 30, 91, 365)
) -> DataFrame:
    """Compute the trailing return per horizon, from the latest close at least that many calendar days earlier."""
    window = Window.partitionBy("stock_id").orderBy("day")

    def return_over(days: int) -> Column:
        base_close = F.last("close_price").over(
            window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return percent_change("close_price", base_close).alias(f"return_{days}d")

    return (
        select_positive_closes(facts)
        .withColumn("day", day_number())
        .select(*FACT_KEY, *map(return_over, horizons))
    )


def monthly_return_matrix(facts: DataFrame) -> DataFrame:
    """Pivot month-over-month returns to one row per stock and year. A return is null if either month is missing."""
    returns = _month_end_closes(facts).withColumn(
        "change", percent_change("close", _close_at_month_offset(-1))
    )
    return returns.groupBy("stock_id", F.year("month_start").alias("year")).agg(
        *(
            F.expr(
                f"max(change) FILTER (WHERE month(month_start) = {month_number}) AS return_{month_name}"
            )
            for month_number, month_name in enumerate(_MONTHS, start=1)
        )
    )


def momentum_quintiles(facts: DataFrame, formation_months: int = 3) -> DataFrame:
    """Bucket each month's stocks into quintiles by past return, and compute each quintile's mean next-month return."""
    returns = _month_end_closes(facts).select(
        "stock_id",
        "month_start",
        percent_change("close", _close_at_month_offset(-formation_months)).alias(
            "past_return"
        ),
        percent_change(_close_at_month_offset(1), "close").alias("next_return"),
    )
    ranked = number_within_group(
        returns.dropna(), ["month_start"], ["past_return", "stock_id"]
    )
    return ranked.groupBy(
        "month_start", F.expr("int(5 * (position - 1) div group_size + 1) AS quintile")
    ).agg(
        F.count("*").alias("stocks"),
        F.avg("past_return").alias("mean_past_return"),
        F.avg("next_return").alias("mean_next_return"),
    )


def ipo_cohorts(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute survival counts and exact median return by IPO year. Missing or invalid IPO dates form one cohort."""
    returns = (
        select_positive_closes(facts)
        .groupBy("stock_id")
        .agg(_overall_return().alias("return_pct"))
    )
    company_returns = companies.join(returns, "stock_id", "left").select(
        "stock_id",
        "is_active",
        "return_pct",
        F.year(read_date(F.col("ipo_date"))).alias("ipo_year"),
        F.isnotnull("return_pct").alias("is_priced"),
    )
    # Spark's median buffers a whole group in one task's memory, so average the middle rows of a distributed sort.
    ranked = number_within_group(
        company_returns, ["ipo_year", "is_priced"], ["return_pct", "stock_id"]
    )
    is_median_row = "2 * position BETWEEN group_size AND group_size + 2"
    return ranked.groupBy("ipo_year").agg(
        F.count("*").alias("companies"),
        F.count_if("is_active").alias("active"),
        F.count_if("is_priced").alias("priced"),
        F.expr(f"avg(return_pct) FILTER (WHERE {is_median_row}) AS median_return_pct"),
    )


def _overall_return() -> Column:
    return percent_change(last_non_null("close_price"), first_non_null("close_price"))


def _month_end_closes(facts: DataFrame) -> DataFrame:
    by_month = select_positive_closes(facts).groupBy(
        "stock_id", F.trunc(date_from_id(), "month").alias("month_start")
    )
    closes = by_month.agg(F.max_by("close_price", "date_id").alias("close"))
    return closes.withColumn(
        "month_number", F.expr("12 * year(month_start) + month(month_start)")
    )


def _close_at_month_offset(offset: int) -> Column:
    """Return the stock's month-end close exactly `offset` calendar months later, or earlier if negative."""
    return F.first("close").over(
        Window.partitionBy("stock_id")
        .orderBy("month_number")
        .rangeBetween(offset, offset)
    )
