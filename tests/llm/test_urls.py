"""Test URL rules and character models against reference implementations and held-out data. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlehouse.llm.markov import ESCAPE_WEIGHT, train_markov_model
from candlehouse.llm.queries import URL_RULES, url_verdicts
from candlehouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import collect_multiset, make_documents_df

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http:///en/",
        "x://net/es/://com/",
        "http://com",
        "http://com/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/",
        "http://www.example.com/EN/",
        "http://a.www.example.com/en/a?b#c",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com?/en/",
        "http://example.com#/en/",
        "http://example.com:80/en/",
    ),
    *(
        "http://ÉXAMPLE.net/fr/é\n",
        "http://internet/es/",
        "http://example.com/en/" + "long/" * 60_000,
        "http://com/",
    ),
]


def make_pages_df(spark, urls):
    pages_df = make_documents_df(spark, list(enumerate(urls)), "page_id")
    return pages_df.withColumnsRenamed(
        {"text": "url", "key": "host", "row": "verdict", "node": "ratio"}
    )


def rule_by_brute_force(url):
    authority, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = authority.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def assert_verdicts_follow_rules(classified_df, urls):
    rows = classified_df.orderBy("page_id").collect()
    actual = [(row.host, row.path, row.rule, row.rule and row.verdict) for row in rows]
    assert actual == list(map(rule_by_brute_force, urls))
    assert all(
        row.verdict == (BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in rows
        if row.rule is None
    )


def test_edge_case_url_parsing_and_verdicts_match_brute_force(spark):
    assert_verdicts_follow_rules(
        classify_urls(make_pages_df(spark, EDGE_CASE_URLS), URL_RULES), EDGE_CASE_URLS
    )


def test_sample_page_verdicts_match_brute_force(spark, sample_dir):
    urls = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    assert_verdicts_follow_rules(url_verdicts(spark, sample_dir), urls)


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert collect_multiset(
        apply_rules(make_pages_df(spark, ["http://a.test/ab"]), rules), "verdict"
    ) == {(BLOCK,): 1}


@pytest.mark.parametrize("min_share", [0, 0.05])
def test_character_model_matches_witten_bell_smoothing_over_frequent_ngrams(
    spark, min_share
):
    train_texts = ["abracadabra", "cabaret", "barbara", "", "é"]
    order = 3

    def iter_ngrams(text):
        symbols = [*[None] * order, *text.encode(), None]
        for pos in range(order, len(symbols)):
            yield [
                (tuple(symbols[pos - length : pos]), symbols[pos])
                for length in range(order + 1)
            ]

    ngram_counts = defaultdict(Counter)
    for context, symbol in (
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    ):
        ngram_counts[context][symbol] += 1

    def estimate_probability(ngrams):
        estimate = 1 / 257
        for context, symbol in ngrams:
            counts = ngram_counts[context]
            frequent_counts = Counter(
                {
                    key: count
                    for key, count in counts.items()
                    if count >= min_share * ngram_counts[()].total()
                }
            )
            weight = max(counts.total() + ESCAPE_WEIGHT * len(counts), 1)
            estimate = (
                frequent_counts[symbol] / weight
                + (1 - frequent_counts.total() / weight) * estimate
            )
        return estimate

    texts = ["abra", "", "barbaric", "éz"]
    expected = [
        sum(math.log(estimate_probability(ngrams)) for ngrams in iter_ngrams(text))
        / (len(text.encode()) + 1)
        for text in texts
    ]
    model = train_markov_model(
        make_pages_df(spark, train_texts), "url", order, min_share
    )
    assert model.mean_log_likelihood(pa.array(texts)) == pytest.approx(expected)


def test_classifies_held_out_urls_with_calibrated_probabilities(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["news", "science", "recipes"],
        BLOCK: ["casino", "pills", "jackpot"],
    }

    def make_example():
        clean_verdict = rng.choice([ALLOW, ALLOW, BLOCK])
        site, page = rng.choices(topics[clean_verdict], k=2)
        noisy_verdict = rng.choice([clean_verdict] * 8 + [ALLOW, BLOCK])
        return (
            f"https://{site}{rng.randrange(99)}.test/{page}/{rng.randrange(9999)}",
            noisy_verdict,
            clean_verdict,
        )

    train_df, test_df = (
        spark.createDataFrame(
            [make_example() for _ in range(size)],
            "url string, verdict string, looks string",
        )
        for size in (6000, 1000)
    )
    predictions = classify_urls(
        test_df.withColumnRenamed("verdict", "truth"), [], train_url_model(train_df)
    ).toPandas()
    assert (predictions["verdict"] == predictions["looks"]).mean() > 0.97
    # With 10% of labels flipped, the true probabilities have a mean squared error (Brier score) of 0.09.
    errors = predictions["block_probability"] - (predictions["truth"] == BLOCK)
    assert (errors.mean(), (errors**2).mean()) == pytest.approx((0, 0.09), abs=0.03)


def test_unmatched_urls_are_allowed_when_training_data_has_one_class(spark):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.net/es/", "http://a.org/"]), URL_RULES
    )
    assert collect_multiset(classified_df, "verdict", "block_probability") == {
        (BLOCK, 0.5): 1,
        (ALLOW, 0.5): 1,
    }
