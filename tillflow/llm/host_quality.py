"""Rule-based quality filtering for documents and their hosts.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so a small host is
not rejected for a few bad documents, while a large host with many is. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import with_pushdown_barrier
from tillflow.llm.runtime import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5
# Bounds on the prior's effective sample size in documents, regardless of the variance between hosts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    """Maximum percentage of words covered by a repeated 5-gram."""
    max_symbol_percent: int = 25
    """Maximum number of symbols per 100 words."""
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and effective sample size in documents."""

    mean: float
    strength: float


def evaluate_document_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `compute_text_signals` counts, and document and host quality flags for each row.

    `base_failed` flags text that is too short or too repetitive, and `rule_failed` flags text that fails any rule.
    `host_failure_rate` is the host's smoothed `rule_failed` rate, and `host_rejected` flags a rate above the threshold.
    A document is `kept` if it passes all rules and its host is not rejected.

    Null or empty text has no words and fails. A document with a null host has a null rate and is evaluated on its own.
    Duplicate rows are counted and returned individually, regardless of id. Other columns are ignored.
    """
    return _evaluate_quality(docs, F.col("doc_id"), host_col, rules).withColumnRenamed(
        "row", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `evaluate_document_quality` marks as `kept`."""
    return (
        _evaluate_quality(docs, F.struct("*"), host_col, rules)
        .where("kept")
        .select("row.*")
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed over the full text, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words covered by a repeated 5-gram) and `n_lines` (non-blank lines).
    """
    text = F.coalesce(text, F.lit(""))

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_signals(words, lines)),
    )


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to each host's `failures` out of `n` documents using the method of moments.

    The expected sampling variance is subtracted first (Kleinman, "Proportions with extraneous variance", 1973).
    If there is no overdispersion, or only one host, the prior has the maximum strength.
    """
    n = F.col("n").cast("double")
    failures = F.col("failures").cast("double")
    agg_exprs = (
        F.count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(failures),
        F.sum(failures * failures / n),
    )
    host_count, total_docs, squared_sizes, total_failures, squared_failures = (
        host_stats.agg(*agg_exprs).first()
    )
    if not host_count:
        return BetaPrior(0.0, _STRONGEST_PRIOR)
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    excess = squared_failures - total_docs * mean**2 - variance * (host_count - 1)
    max_excess = variance * (total_docs - squared_sizes / total_docs - (host_count - 1))
    if excess <= 0 or max_excess <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    return BetaPrior(
        mean, min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    )


def _evaluate_quality(
    docs: DataFrame, passthrough_col: Column, host_col: str, rules: QualityRules
) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    base_failed = (F.col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_duplicate_line_percent, "n_lines")
    )
    signals_col = with_pushdown_barrier(compute_text_signals(F.col("text"))).alias(
        "signals"
    )
    signals = docs.select(
        passthrough_col.alias("row"), F.col(host_col).alias("host"), signals_col
    ).select("row", "host", "signals.*")
    doc_quality = store(
        signals.withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
    )

    by_host = doc_quality.where(F.col("host").isNotNull()).groupBy("host")
    host_stats = store(
        by_host.agg(
            F.count("*").alias("n"), F.count_if("rule_failed").alias("failures")
        )
    )
    prior = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("n") + prior.strength
    )
    # Both sides are materialized, so Spark broadcasts the host table only if small and otherwise splits skewed hosts.
    joined = doc_quality.join(
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
        "host",
        "left",
    ).drop("host")
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return joined.withColumns(
        {"host_rejected": host_rejected, "kept": ~F.col("rule_failed") & ~host_rejected}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["text"] == F.get(ngrams, index - 1)["text"]) | (
                ngram["text"] == F.get(ngrams, index + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        span_lengths = F.transform(
            positions,
            lambda start, index: F.least(
                F.get(positions, index + 1) - start, F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    all_distinct = (
        F.size(F.array_distinct(hashes)) == F.size(words) - _REPEAT_NGRAM_SIZE + 1
    )
    return F.when(all_distinct, 0).otherwise(
        _let(_let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
