"""Tests for staging profiles and payloads. All companies and deliberately malformed response bodies are synthetic."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from candlehouse import layouts
from candlehouse.plans.profiles import stage_profiles, upsert_profiles
from candlehouse.plans.screening import screen_overviews
from candlehouse.queries.ingestion import stage_price_payloads
from candlehouse.queries.streams import stream_stage_payloads
from candlehouse.sources.table import read_table
from tests.support import SERIES_KEY, make_df, make_response, collect_sorted_tuples


def make_responses_df(spark, *rows):
    return make_df(spark, layouts.SERIES_RESPONSES, rows)


def content_hash(document):
    return hashlib.sha256(json.dumps(document).encode()).hexdigest()


def get_expected_new_payloads(data_dir):
    """Map each content hash not yet in staging to its lowest response ID and parsed document."""
    staged_hashes = set(
        pq.read_table(f"{data_dir}/staging_stock_data.parquet")["data_hash"].to_pylist()
    )
    payloads_by_hash = {}
    for row in (
        pq.read_table(f"{data_dir}/series_responses.parquet")
        .sort_by("response_id")
        .to_pylist()
    ):
        try:
            document = json.loads(row["raw_json"] or "")
        except ValueError:
            continue
        payloads_by_hash.setdefault(
            content_hash(document), (row["response_id"], document)
        )
    return {
        digest: payload
        for digest, payload in payloads_by_hash.items()
        if digest not in staged_hashes
    }


def test_profiles_are_staged_once_and_failures_are_quarantined(
    spark, staging, warehouse
):
    warehouse.companies.create(
        make_df(spark, layouts.COMPANIES, [{"stock_id": 40, "symbol": "OLD"}])
    )
    overviews_df = make_responses_df(
        spark,
        make_response(1, {"Symbol": "AAA", "Sector": "FIRST"}),
        make_response(2, {"Symbol": "AAA", "Sector": "SECOND"}),
        make_response(3, {"Symbol": "BBB"}, symbol="BBB"),
        make_response(4, {"Symbol": "CCC", "Industry": "i" * 51}, symbol="CCC"),
        make_response(5, {"Symbol": "DDD"}, symbol="DDD", status=503),
        *2 * [make_response(6, {}, symbol="EEE")],
    )
    listings_df = make_responses_df(
        spark,
        make_response(1, [{}]),
        make_response(2, [], symbol="BBB"),
        make_response(3, "[{", symbol="CCC"),
    )
    for _ in range(2):
        stage_profiles(overviews_df, listings_df, staging, copies=[warehouse.companies])
        companies_df = staging.companies.read()
        assert collect_sorted_tuples(
            companies_df, "stock_id", "symbol", "sector", "is_active"
        ) == [(41, "AAA", "FIRST", None)]
        assert collect_sorted_tuples(
            staging.rejected_responses.read(), "feed", "response_id", "reason"
        ) == [
            ("listing", 2, "no_listing"),
            ("listing", 3, "not_json"),
            ("overview", 3, "unpaired"),
            ("overview", 4, "too_long"),
            ("overview", 5, "bad_status"),
            ("overview", 6, "no_symbol"),
        ]


def test_profile_upsert_is_idempotent(spark, staging):
    staging.companies.create(
        make_df(
            spark,
            layouts.COMPANIES,
            [{"stock_id": 7, "symbol": "AAA", "sector": "OLD"}],
        )
    )
    overviews_df = make_responses_df(
        spark,
        make_response(1, {"Symbol": "AAA"}),
        make_response(2, {"Symbol": "BBB"}, symbol="BBB"),
    )
    listings_df = make_responses_df(
        spark, make_response(1, [{}]), make_response(2, [{}], symbol="BBB")
    )
    assert collect_sorted_tuples(
        upsert_profiles(overviews_df, listings_df, staging.companies)
    ) == [("AAA", "updated"), ("BBB", "inserted")]
    after_first_upsert = collect_sorted_tuples(staging.companies.read())
    assert upsert_profiles(overviews_df, listings_df, staging.companies).isEmpty()
    assert collect_sorted_tuples(staging.companies.read()) == after_first_upsert
    assert collect_sorted_tuples(staging.companies.read(), "stock_id", "sector") == [
        (7, None),
        (8, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_staged_hashes_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    staged = (
        stage_price_payloads(spark, data_dir)
        .filter("response_id IS NOT NULL")
        .orderBy("id")
        .collect()
    )
    expected = [
        (digest, payload[0])
        for digest, payload in get_expected_new_payloads(data_dir).items()
    ]
    assert [(row.data_hash, row.response_id) for row in staged] == expected


def test_streamed_payloads_match_brute_force_reference(spark, awkward_dir):
    def get_symbol_and_bar_count(document):
        fields = document if isinstance(document, dict) else {}
        return fields.get("Meta Data", {}).get("2. Symbol"), len(
            fields.get(SERIES_KEY, {})
        )

    expected = [
        (digest, *get_symbol_and_bar_count(payload[1]))
        for digest, payload in get_expected_new_payloads(awkward_dir).items()
    ]
    assert collect_sorted_tuples(stream_stage_payloads(spark, awkward_dir)) == sorted(
        expected
    )


def test_overview_with_very_large_json_field_is_accepted(spark):
    body = f'{{"Description": "{"x" * 21_000_000}", "Shares": {"7" * 1200}, "Symbol": "AAA"}}'
    assert collect_sorted_tuples(
        screen_overviews(make_responses_df(spark, make_response(1, body))),
        "symbol",
        "reason",
    ) == [("AAA", None)]
