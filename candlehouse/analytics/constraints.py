"""Audits of the integrity constraints that a relational database would enforce but Parquet does not.

Each check returns one row per constraint, with the `rule`, the `columns` it covers and its number of `violations`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse import layouts
from candlehouse.layouts import FACT_KEY, LENGTH_LIMITS


def audit_constraints(
    payloads: DataFrame,
    staged_companies: DataFrame,
    landing: DataFrame,
    companies: DataFrame,
    facts: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Check all staging and warehouse constraints, labelling each result with its `table_name`."""
    checks = {
        layouts.PAYLOADS.name: _payload_checks(payloads),
        layouts.STAGED_COMPANIES.name: _company_checks(staged_companies),
        layouts.LANDING.name: _price_checks(landing, staged_companies, calendar),
        layouts.COMPANIES.name: _company_checks(companies),
        layouts.FACTS.name: _price_checks(facts, companies, calendar),
    }
    results = (
        check.select(F.lit(table).alias("table_name"), "*")
        for table in checks
        for check in checks[table]
    )
    return reduce(lambda left, right: left.unionByName(right), results)


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate rows beyond the first for each key. Keys that contain a null are ignored."""
    key_counts = df.dropna(subset=key).groupBy(*key).count()
    return key_counts.selectExpr(
        "'unique' AS rule",
        f"'{','.join(key)}' AS columns",
        "coalesce(sum(count - 1), 0) AS violations",
    )


def check_values(
    df: DataFrame, required: Sequence[str], max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Count nulls in `required` columns and strings that exceed `max_lengths`, per column and in a single scan."""
    rules = [("not_null", name, f"{name} IS NULL") for name in required]
    rules += [
        ("max_length", name, f"length({name}) > {limit}")
        for name, limit in (max_lengths or {}).items()
    ]
    violation_counts = (
        F.expr(
            f"struct('{rule}' AS rule, '{name}' AS columns, count_if({predicate}) AS violations)"
        )
        for rule, name, predicate in rules
    )
    return df.agg(F.array(*violation_counts).alias("counts")).select(F.inline("counts"))


def check_foreign_key(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count rows whose non-null `key` is missing from `dimension`. Aggregates before joining to avoid key skew."""
    orphans = (
        df.dropna(subset=key).groupBy(key).count().join(dimension, key, "left_anti")
    )
    return orphans.selectExpr(
        "'foreign_key' AS rule",
        f"'{key}' AS columns",
        "coalesce(sum(count), 0) AS violations",
    )


def _payload_checks(payloads: DataFrame) -> list[DataFrame]:
    return [
        check_values(payloads, ["id"]),
        check_unique(payloads, ["id"]),
        check_unique(payloads, ["data_hash"]),
    ]


def _company_checks(companies: DataFrame) -> list[DataFrame]:
    keys = ("stock_id", "symbol")
    return [
        check_values(companies, keys, LENGTH_LIMITS),
        *(check_unique(companies, [key]) for key in keys),
    ]


def _price_checks(
    prices: DataFrame, companies: DataFrame, calendar: DataFrame
) -> list[DataFrame]:
    return [
        check_values(prices, ["stock_price_id", *FACT_KEY]),
        check_unique(prices, ["stock_price_id"]),
        check_unique(prices, FACT_KEY),
        check_foreign_key(prices, companies, "stock_id"),
        check_foreign_key(prices, calendar, "date_id"),
    ]
