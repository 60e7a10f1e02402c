"""Pre- and post-load checks: landing table readiness and validity, and warehouse completeness and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.checks import first_violated_rule
from candlehouse.functions.dates import broadcast_calendar, date_from_id
from candlehouse.functions.json_text import is_json
from candlehouse.functions.text import read_date
from candlehouse.layouts import OHLCV_COLUMNS, COMPANY_ATTRIBUTES, FACT_KEY
from candlehouse.operators.histories import stock_history_window
from candlehouse.plans.series import outline_series


def landing_readiness(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row with the landing row count, a readiness flag and the number of keys not yet in `facts`."""
    key_counts = landing.groupBy(*FACT_KEY).count()
    joined = key_counts.join(
        facts.selectExpr(*FACT_KEY, "true AS loaded"), list(FACT_KEY), "left"
    )
    return joined.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "count(*) > 0 AS ready",
        "count(stock_id, date_id) FILTER (WHERE loaded IS NULL) AS unloaded_keys",
    )


def duplicate_keys(landing: DataFrame) -> DataFrame:
    """Find duplicate landing keys, with their row count, distinct version count and the ID a load would keep."""
    by_version = landing.dropna(subset=FACT_KEY).groupBy(*FACT_KEY, *OHLCV_COLUMNS)
    version_counts = by_version.agg(
        F.count("*").alias("copies"), F.min("stock_price_id").alias("kept_id")
    )
    key_counts = version_counts.groupBy(*FACT_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("kept_id").alias("kept_id"),
    )
    return key_counts.filter("copies > 1")


def reconcile(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Count, per stock, the days on which landing and warehouse bars match, differ or exist on one side only."""
    ohlcv = F.struct(*OHLCV_COLUMNS)
    keyed = landing.dropna(subset=FACT_KEY)
    deduplicated = keyed.groupBy(*FACT_KEY).agg(
        F.min_by(ohlcv, "stock_price_id").alias("offered")
    )
    joined = deduplicated.join(
        facts.select(*FACT_KEY, ohlcv.alias("stored")), list(FACT_KEY), "full"
    )
    return joined.groupBy("stock_id").agg(
        F.expr("count_if(offered = stored) AS matching"),
        F.expr("count_if(offered != stored) AS differing"),
        F.expr("count_if(stored IS NULL) AS landing_only"),
        F.expr("count_if(offered IS NULL) AS fact_only"),
    )


def dimension_drift(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Find symbols that differ between the staging and warehouse dimensions, and classify each mismatch."""

    def alias_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "symbol",
            F.expr(f"stock_id AS {name}_id"),
            F.struct(*COMPANY_ATTRIBUTES).alias(name),
        )

    drift = first_violated_rule(
        {
            "staging_only": F.isnull("warehouse_id"),
            "warehouse_only": F.isnull("staging_id"),
            "other_key": F.expr("staging_id != warehouse_id"),
            "other_attributes": F.expr("staging != warehouse"),
        }
    )
    joined = alias_columns(staged, "staging").join(
        alias_columns(published, "warehouse"), "symbol", "full"
    )
    return joined.select(
        "symbol", "staging_id", "warehouse_id", drift.alias("drift")
    ).filter("drift IS NOT NULL")


def missing_trading_days(facts: DataFrame) -> DataFrame:
    """Find each stock's ranges of missing trading days. A trading day is a date with a fact row for any stock."""
    all_days = facts.agg(F.sort_array(F.collect_set("date_id")).alias("days"))
    trading_days = all_days.selectExpr(
        "days", "posexplode(days) AS (day_index, date_id)"
    ).selectExpr(
        "date_id",
        "day_index",
        "get(days, day_index - 1) AS day_before",
        "get(days, day_index + 1) AS day_after",
    )
    window = stock_history_window()
    gaps = facts.join(broadcast_calendar(trading_days), "date_id").select(
        "stock_id",
        F.lag("day_after").over(window).alias("from_date_id"),
        F.col("day_before").alias("to_date_id"),
        (F.col("day_index") - F.lag("day_index").over(window) - 1).alias(
            "missing_days"
        ),
    )
    return gaps.filter("missing_days > 0")


def symbol_freshness(
    companies: DataFrame, series_responses: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute, per company, how many days the latest loaded fact lags the provider's latest bar."""
    body = F.col("raw_json")
    outlines = outline_series(
        series_responses.withColumn("raw_json", F.when(is_json(body), body))
    )
    valid_dates = F.filter(
        F.transform("entry_names", read_date),
        lambda day: day <= F.to_date("fetched_at"),
    )
    available = outlines.groupBy(F.col("request_symbol").alias("symbol")).agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.array_max(valid_dates)).alias("newest_offered"),
    )
    loaded = (
        facts.groupBy("stock_id")
        .agg(F.max("date_id").alias("date_id"))
        .withColumn("newest_loaded", date_from_id())
    )
    joined = companies.join(available, "symbol", "left").join(
        loaded, "stock_id", "left"
    )
    return joined.selectExpr(
        "stock_id",
        "symbol",
        "last_fetched_at",
        "newest_offered",
        "newest_loaded",
        "datediff(newest_offered, newest_loaded) AS days_behind",
    )
