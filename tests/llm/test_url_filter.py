"""Test URL filter rules and the n-gram classifier. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from cargorisk.llm import url_filter
from cargorisk.llm.queries import URL_RULES
from cargorisk.llm.url_filter import ALLOW, BLOCK, NgramModelConfig, Rule
from tests.llm.corpus import to_multiset, table


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?a=/b#c",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("x://net/?next=http://example.org/fr/", "net", "/", "net/", BLOCK),
        ("https://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", ALLOW),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK),
        ("https://example.com/de", "example.com", "/de", None, None),
        ("http://example.net#/en/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("http://internet/", "internet", "/", None, None),
        ("example.net/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = url_filter.apply_rules(
        pages(spark, [(1, case[0]) for case in cases]), URL_RULES
    )
    assert to_multiset(result_df.drop("page_id")) == Counter(cases)


def test_log_likelihood_ratios_match_reference_ngram_models(spark):
    rng = random.Random(0)
    specs = [("abcé/", BLOCK), ("abd/", ALLOW)] * 15 + [("abcdX", None)] * 10
    rows = [
        (n, "".join(rng.choices(chars, k=n + 1)), verdict)
        for n, (chars, verdict) in enumerate(specs)
    ]

    def extract_ngrams(url):
        padded = b"\xfe" * 3 + url.lower().encode() + b"\xff"
        return [
            ([padded[i - k : i] for k in range(4)], padded[i])
            for i in range(3, len(padded))
        ]

    next_byte_counts = defaultdict(Counter)
    for _, url, verdict in rows:
        for contexts, byte in extract_ngrams(url):
            for context in contexts:
                next_byte_counts[verdict, context][byte] += 1

    def log_prob(verdict, contexts, byte):
        prob = 1 / 256
        for counts in (next_byte_counts[verdict, context] for context in contexts):
            if counts.total() >= 3:
                prob = (counts[byte] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    def score_url(url):
        log_ratios = [
            log_prob(BLOCK, *ngram) - log_prob(ALLOW, *ngram)
            for ngram in extract_ngrams(url)
        ]
        return sum(log_ratios) / len(log_ratios)

    urls_df = spark.createDataFrame(rows, "url_key int, url string, verdict string")
    scores_df = url_filter.log_likelihood_ratios(
        urls_df.dropna(), urls_df, NgramModelConfig(max_order=3)
    )
    expected = {key: score_url(url) for key, url, _ in rows}
    assert {row.url_key: row.score for row in scores_df.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    rng = random.Random(1)
    topics = {
        BLOCK: ["casino", "jackpot", "pills", "bonus"],
        ALLOW: ["science", "history", "maps"],
    }

    def make_url(host, verdict):
        return f"http://{host}/{'-'.join(rng.choices(topics[verdict], k=4))}/{rng.randrange(999)}"

    rules = [Rule(BLOCK, "a.test"), Rule(ALLOW, "b.test")]
    cases = [(make_url(rule.host, rule.verdict), rule.verdict) for rule in rules * 100]
    cases += [(make_url("c.test", verdict), verdict) for verdict in [ALLOW, BLOCK] * 20]
    cases += [(make_url("b.test", BLOCK), ALLOW), (None, ALLOW), ("", ALLOW), cases[-1]]
    cases += [("http://c.test/" + "casino-" * 50_000, BLOCK)]
    classified_df = url_filter.classify_urls(
        pages(spark, [(None, url) for url, _ in cases]), rules
    )
    assert to_multiset(classified_df, "url", "verdict") == Counter(cases)


def test_unmatched_urls_are_allowed_without_training_data(spark):
    classified_df = url_filter.classify_urls(
        pages(spark, [(1, "http://a.test/")] * 2), []
    )
    assert to_multiset(classified_df, "verdict", "block_probability") == {
        (ALLOW, 0.0): 2
    }
    assert url_filter.classify_urls(pages(spark, []), URL_RULES).isEmpty()
