"""Tests for URL filtering with rules and character-level language models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import PAGE_SCHEMA, table, with_conflicting_columns
from tillflow.llm.queries import URL_RULES, url_verdicts
from tillflow.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, filter_urls

TOPICS = {
    ALLOW: ["news", "science", "library", "recipes", "shop"],
    BLOCK: ["casino", "pills", "bets", "xxx", "shop"],
}


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    verdicts = rng.choices([ALLOW, BLOCK], [2, 1], k=count)
    topic_pairs = (rng.choices(TOPICS[verdict], k=2) for verdict in verdicts)
    return [
        (f"https://{host_topic}{rng.randrange(999)}.example/{path_topic}", verdict)
        for (host_topic, path_topic), verdict in zip(topic_pairs, verdicts)
    ]


def log_likelihood(url, training_urls, order, min_count):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    total_log_probability = 0
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in (
            counts_by_context[context[start:]] for start in range(order, -1, -1)
        ):
            if counts.total() >= min_count:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total_log_probability += math.log(probability)
    return total_log_probability / (len(url) + 1)


@pytest.fixture(scope="module")
def training():
    return generate_labelled_urls(0, 1500)


@pytest.fixture(scope="module")
def model(spark, training):
    return UrlModel.fit(
        spark.createDataFrame(training, "url string, verdict string"),
        order=3,
        min_context_count=3,
    )


def test_log_likelihood_ratios_match_brute_force(spark, model, training):
    urls = ["", "é\U0001f9f8", "https://casino1.example/news", training[0][0]]
    blocked_urls, allowed_urls = (
        {url for url, verdict in training if verdict == label}
        for label in (BLOCK, ALLOW)
    )
    expected = {
        url: log_likelihood(url, blocked_urls, 3, 3)
        - log_likelihood(url, allowed_urls, 3, 3)
        for url in urls
    }
    scored_df = model.score(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert dict(collect_sorted_rows(scored_df, "url", "log_ratio")) == pytest.approx(
        expected, abs=1e-8
    )


def test_model_is_accurate_and_calibrated_on_holdout_urls(spark, model):
    holdout = generate_labelled_urls(1, 600)
    pages_df = table(
        spark, PAGE_SCHEMA, [(page_id, url) for page_id, (url, _) in enumerate(holdout)]
    )
    predictions = collect_sorted_rows(
        filter_urls(pages_df, [], model), "page_id", "verdict", "block_probability"
    )
    assert sum(
        verdict == holdout[page_id][1] for page_id, verdict, _ in predictions
    ) > 0.95 * len(holdout)
    assert sum(row[2] for row in predictions) == pytest.approx(
        sum(verdict == BLOCK for _, verdict in holdout), rel=0.1
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("x://com/de/\nhttp://a.org/", "com", "/de/\nhttp://a.org/", "com/de/", BLOCK),
        (
            "http://É.com/fr/" + "a" * 100_000,
            "É.com",
            "/fr/" + "a" * 100_000,
            "com/fr/",
            ALLOW,
        ),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        *[(None, "", "", None, None)] * 2,
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(
            table(spark, PAGE_SCHEMA, [(None, url) for url, *_ in cases])
        ),
        URL_RULES,
    )
    rule_matches_df = verdicts_df.selectExpr(
        "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(rule_matches_df, [case[1:] for case in cases])
    assert set(collect_sorted_rows(verdicts_df, "verdict")) == {(ALLOW,), (BLOCK,)}


@pytest.mark.parametrize(
    "urls",
    [[], ["http://a.net/", "http://b.org/"]],
    ids=["no pages", "no blocked page"],
)
def test_allows_all_urls_without_blocked_training_examples(spark, urls):
    verdicts_df = filter_urls(
        table(spark, PAGE_SCHEMA, list(enumerate(urls))), URL_RULES
    )
    assert collect_sorted_rows(verdicts_df, "verdict", "block_probability") == [
        (ALLOW, 0.5)
    ] * len(urls)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(table(spark, PAGE_SCHEMA, []), [UrlRule("deny", "org", "/")])


def test_query_trains_model_from_rules_without_python_udfs(spark, sample, stage_plans):
    predictions = url_verdicts(spark, sample).collect()
    agrees_with_rule = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in predictions
        if row.rule
    ]
    assert len(predictions) == spark.read.parquet(
        f"{sample}/pages.parquet"
    ).count() and sum(agrees_with_rule) > 0.9 * len(agrees_with_rule)
    assert {row.verdict for row in predictions if not row.rule} == {ALLOW, BLOCK}
    assert stage_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in stage_plans
    )
