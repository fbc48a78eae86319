"""Tests for document quality rules and host-level filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.host_quality import (
    fit_beta_prior,
    evaluate_document_quality,
    filter_by_quality,
)
from tillflow.llm.queries import quality_verdicts

SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GOOD = " ".join(generate_words(0, 30))
BAD = "too short"


def brute_force_signals(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b ", "b\n", "\n", " \n", "é#\t", "<\U0001f9f8>\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(200)]
    boundary_texts = [
        " ".join(
            generate_words(1, 5) + generate_words(2, n_unique) + generate_words(1, 5)
        )
        for n_unique in (39, 40)
    ]
    long_text = " ".join(generate_words(3, 150_000) + generate_words(3, 7))
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *boundary_texts,
                "a " * 6,
                long_text,
                "a " * 100_000,
            ]
        ),
        *[(None, GOOD)] * 2,
    ]
    quality_df = evaluate_document_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        quality_df.select(*SIGNAL_COLUMNS), [brute_force_signals(*row) for row in rows]
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    hosts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "n long, failures long")
    ) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[(10, 3)], [(10, 0), (20, 0)], [(1, 1), (1, 0)], [(100, 10), (100, 11)]]
)
def test_beta_prior_has_max_strength_without_overdispersion(spark, hosts):
    assert (
        fit_beta_prior(spark.createDataFrame(hosts, "n long, failures long")).strength
        == 1000
    )


def test_drops_only_hosts_with_many_failures(spark):
    host_counts = {
        "farm": (20, 40),
        "tiny": (1, 2),
        None: (1, 9),
        **{f"fine{i}": (38, 2) for i in range(20)},
    }
    rows = [
        (1, text, "en", host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    rows += [
        (2, GOOD + " ###" * 10, "en", "fine0"),
        (3, " ".join(generate_words(1, 200)) + "\nmenu" * 4, "en", "fine0"),
    ]
    filtered_df = filter_by_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [row for row in rows if row[1] == GOOD and row[3] != "farm"]
    assert_same_rows(filtered_df, with_conflicting_columns(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).isEmpty()


def test_query_agrees_with_labels_and_uses_no_python_udfs(spark, sample, stage_plans):
    result = quality_verdicts(spark, sample).toArrow()
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    assert collect_sorted_rows(result, *SIGNAL_COLUMNS) == sorted(
        brute_force_signals(*row) for row in texts
    )
    labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    outcomes = collect_sorted_rows(result, "doc_id", "base_failed", "kept")
    labeled_outcomes = [
        (labels.get(doc_id), is_kept)
        for doc_id, failed, is_kept in outcomes
        if not failed
    ]
    assert (1, False) not in labeled_outcomes and (0, False) in labeled_outcomes
    assert stage_plans and not any(
        "Python" in plan or "Arrow" in plan for plan in stage_plans
    )
