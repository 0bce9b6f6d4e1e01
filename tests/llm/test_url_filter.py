import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from cartloom.llm import url_filter
from cartloom.llm.jobs import URL_RULES
from cartloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import uses_python_udf, table, with_clashing_columns, words
from tests.support import collect_sorted_rows, create_indexed_df, collect_column

# All URLs here are synthetic test data.
URL_RULE_CASES = {
    "https://A.Example.COM/de/x?y=/z#w": ("a.example.com", "/de/x", "com/", ALLOW),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", BLOCK),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://É.com:80/": ("É.com:80", "/", None, None),
    "example.com/en/": ("", "", None, None),
    None: ("", "", None, None),
}


def create_pages_df(spark, urls, ids=None):
    return table(
        spark,
        "pages",
        [(id_, url, None) for id_, url in zip(ids or range(len(urls)), urls)],
    )


def generate_url(seed, language, tld):
    return "http://{}.{zone}/{}/{}".format(*words(3, seed, language), zone=tld)


def reference_log_likelihood(counts, frequent_contexts, url):
    padded, total = "^^" + url + "$", 0
    for end in range(3, len(padded) + 1):
        probability = 1 / 256
        for ngram in (padded[end - length : end] for length in (1, 2, 3)):
            successor_counts = [
                n for other, n in counts.items() if other[:-1] == ngram[:-1]
            ]
            if successor_counts and ngram[:-1] in frequent_contexts:
                probability = (counts[ngram] + len(successor_counts) * probability) / (
                    sum(successor_counts) + len(successor_counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    verdicts_df = apply_rules(
        create_pages_df(spark, list(URL_RULE_CASES)), URL_RULES
    ).select("url", "host", "path", "rule", "verdict")
    assert {row.url: row[1:] for row in verdicts_df.collect()} == URL_RULE_CASES
    with pytest.raises(ValueError, match="maybe"):
        apply_rules(verdicts_df, [Rule("maybe", "com")])


def test_log_ratios_match_witten_bell_reference_when_ngrams_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_GRAMS", 12)
    urls = [generate_url(seed, ("ka", "ro")[seed % 2], "test") for seed in range(40)]
    train_df = create_indexed_df(spark, url=urls, verdict=[ALLOW, BLOCK] * 20)
    counts = {ALLOW: Counter(), BLOCK: Counter()}
    for row in train_df.collect():
        padded = "^^" + row.url + "$"
        counts[row.verdict].update(
            padded[end - n : end]
            for end in range(3, len(padded) + 1)
            for n in (1, 2, 3)
        )
    context_counts = Counter(
        ngram[:-1] for ngram in (counts[ALLOW] + counts[BLOCK]).elements()
    )
    frequent_contexts = {context for context, n in context_counts.items() if n >= 5}

    query_urls = [
        urls[0],
        generate_url(99, "ro", "test"),
        generate_url(98, "zw", "invalid"),
        "",
    ]
    scored_df = fit_url_model(train_df, max_context=2).score(
        create_indexed_df(spark, url=query_urls)
    )
    log_likelihoods = {
        url: [
            reference_log_likelihood(counts[verdict], frequent_contexts, url)
            for verdict in counts
        ]
        for url in query_urls
    }
    expected = {
        url: allowed - blocked for url, (allowed, blocked) in log_likelihoods.items()
    }
    assert {row.url: row.log_ratio for row in scored_df.collect()} == approx(
        expected
    ) and not uses_python_udf(scored_df)


def test_learns_host_seen_only_in_calibration_split(spark):
    candidates_df = create_indexed_df(
        spark, url=[f"http://qjqjqjqjqjqjqjqj.invalid/{page}" for page in range(60)]
    )
    calibration_urls = collect_column(
        candidates_df.filter(F.pmod(F.xxhash64("url"), F.lit(5)) == 0), "url"
    )
    urls = [generate_url(seed, ("ka", "zw")[seed % 2], "test") for seed in range(100)]
    model = fit_url_model(
        create_indexed_df(
            spark,
            url=urls + calibration_urls,
            verdict=[ALLOW, BLOCK] * 50 + [BLOCK] * len(calibration_urls),
        )
    )
    assert model.grams.filter("suffix = '//qjq'").select(ALLOW, BLOCK).collect() == [
        (0, len(calibration_urls))
    ]
    assert (
        model.score(create_indexed_df(spark, url=["http://qjqjqjqjqjqjqjqj.example/"]))
        .first()
        .allow_probability
        < 0.1
    )


def test_unmatched_urls_are_assigned_to_most_similar_class(spark):
    matched_urls = [
        generate_url(seed, *language_and_tld)
        for seed in range(150)
        for language_and_tld in (("ka", "test"), ("zw", "invalid"))
    ]
    unmatched_urls = [
        generate_url(seed, language, "example")
        for seed in range(200, 230)
        for language in ("ka", "zw")
    ]
    edge_case_urls = [None, "", matched_urls[0], "http://ka.example/" + "ka" * 20_000]
    pages_df = with_clashing_columns(
        create_pages_df(
            spark,
            unmatched_urls + matched_urls + edge_case_urls,
            [*range(360), -2, -1, None, -3],
        )
    )
    classified_rows = collect_sorted_rows(
        classify_urls(pages_df, [Rule(ALLOW, "test"), Rule(BLOCK, "invalid")])
    )
    assert [row[4] for row in classified_rows] == [
        ALLOW,
        BLOCK,
        BLOCK,
        *[ALLOW, BLOCK] * 180,
        ALLOW,
    ]
    assert all(abs(row[6] - (row[4] == ALLOW)) < 0.2 for row in classified_rows[63:363])


@pytest.mark.parametrize(
    "urls", [[], ["http://a.example.com/", "http://b.example.org/"]]
)
def test_scores_are_neutral_with_fewer_than_two_classes(spark, urls):
    assert [
        row[4:]
        for row in collect_sorted_rows(
            classify_urls(create_pages_df(spark, urls), URL_RULES)
        )
    ] == [(ALLOW, 0, 0.5)] * len(urls)
