"""URL filtering with allow/block rules, falling back to character-level language models when no rule matches.

Uses only built-in Spark expressions. The models are count tables that grow with the number of labelled URLs,
so they are joined rather than collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import with_pushdown_barrier
from tillflow.llm.runtime import store
from tillflow.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_CLASSES = (ALLOW, BLOCK)
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4
# Log-likelihoods are summed in fixed point at this resolution, so results do not depend on summation order.
_RESOLUTION = 1e-9


class UrlRule(NamedTuple):
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and the model scores.

    The longest matching rule applies, with block taking precedence on ties. Unmatched URLs are blocked if their
    `block_probability` exceeds `block_threshold`. If `model` is omitted, one is fitted on all URLs that match a rule.

    A null URL is treated as empty, and a URL without `://` has an empty host and path. Duplicate rows are preserved
    regardless of their ids, and empty input produces empty output. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    labelled = store(
        parsed.withColumn("ruling", _match_rule(rules)).select(
            *parsed.columns, "ruling.*"
        )
    )
    scores = store((model or UrlModel.fit(labelled)).score(labelled))
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    classified = labelled.join(scores, "url").withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked URLs, with logistic calibration of their log-likelihood ratio."""

    chains: MarkovModelPair
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, order: int = 5, min_context_count: int = 2
    ) -> UrlModel:
        """Learn from each distinct `url` whose `verdict` is allow or block.

        The curve is fitted to the ratios of a fifth of the URLs under models that have not seen them; the final models
        then count all. If the held-out URLs lack a class or are not told apart, every probability is one half.
        """
        valid = labelled.where(F.col("verdict").isin(*_CLASSES))
        examples = store(
            valid.select(
                F.coalesce("url", F.lit("")).alias("url"), "verdict"
            ).distinct()
        )
        examples = examples.withColumn(
            "held_out", F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
        )
        class_counts = (
            F.count_if(F.col("verdict") == label).alias(label) for label in _CLASSES
        )
        ngram_counts = store(
            _explode_ngrams(examples, order)
            .groupBy("gram", "held_out")
            .agg(*class_counts)
        )

        held_out = examples.where("held_out")
        calibration_models = MarkovModelPair.of(
            ngram_counts.where("NOT held_out"), order, min_context_count
        )
        coefficients = _calibrate(
            calibration_models.log_ratios(held_out).join(held_out, "url")
        )
        return cls(
            MarkovModelPair.of(ngram_counts, order, min_context_count), *coefficients
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the `log_ratio` and `block_probability` for each distinct `url`."""
        log_odds = self.slope * F.col("log_ratio") + self.intercept
        return self.chains.log_ratios(urls).withColumn(
            "block_probability", 1 / (1 + F.exp(-log_odds))
        )


@dataclass(frozen=True)
class MarkovModelPair:
    """Two variable-order character models, smoothed by Witten-Bell interpolation.

    Each character is predicted from the longest context (up to `order` characters) seen at least
    `min_context_count` times in the class, interpolated with the predictions from all shorter contexts.
    """

    followers: DataFrame
    contexts: DataFrame
    order: int
    min_context_count: int

    @classmethod
    def of(
        cls, ngram_counts: DataFrame, order: int, min_context_count: int
    ) -> MarkovModelPair:
        """Build both models by rolling up each class's highest-order n-gram counts to all shorter contexts."""
        by_transition = _explode_contexts(ngram_counts, order).groupBy(
            "context", "character"
        )
        counts = store(
            by_transition.agg(*(F.sum(label).alias(label) for label in _CLASSES))
        )
        totals = [F.sum(label).alias(f"{label}_total") for label in _CLASSES]
        distinct_counts = [
            F.count_if(F.col(label) > 0).alias(f"{label}_variety") for label in _CLASSES
        ]
        return cls(
            counts,
            store(counts.groupBy("context").agg(*totals, *distinct_counts)),
            order,
            min_context_count,
        )

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return each distinct `url` with `log_ratio`, its per-character log-likelihood ratio of block to allow."""
        distinct_urls = urls.select(
            F.coalesce("url", F.lit("")).alias("url")
        ).distinct()
        indexed_urls = store(
            distinct_urls.withColumn("number", F.monotonically_increasing_id())
        )
        ngrams = _explode_ngrams(indexed_urls, self.order)
        # Materializing the ratios makes this a plain join, so Spark can split partitions skewed by common n-grams. The
        # merge hint prevents broadcasting the n-grams, whose size Spark would estimate from that of the URLs.
        ratios = store(self._gram_ratios(ngrams.select("gram").distinct())).hint(
            "merge"
        )
        mean_ratio = (F.sum("ratio") * _RESOLUTION / F.count("*")).alias("log_ratio")
        url_ratios = ngrams.join(ratios, "gram").groupBy("number").agg(mean_ratio)
        return url_ratios.join(indexed_urls, "number").select("url", "log_ratio")

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        context_counts = (
            _explode_contexts(ngrams, self.order)
            .join(self.contexts, "context", "left")
            .join(self.followers, ["context", "character"], "left")
        )
        count_columns = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_variety")
        ]
        sorted_steps = F.sort_array(
            F.collect_list(F.struct(F.length("context"), *count_columns))
        ).alias("steps")
        log_ratio = F.log(self._probability(BLOCK)) - F.log(self._probability(ALLOW))
        fixed_point_ratio = F.rint(log_ratio / _RESOLUTION).cast("long").alias("ratio")
        return (
            context_counts.groupBy("gram")
            .agg(sorted_steps)
            .select("gram", fixed_point_ratio)
        )

    def _probability(self, label: str) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            count = F.coalesce(step[label], F.lit(0))
            total = step[f"{label}_total"]
            distinct = step[f"{label}_variety"]
            interpolated = (count + distinct * lower_order_prob) / (total + distinct)
            return F.when(
                total >= max(self.min_context_count, 1), interpolated
            ).otherwise(lower_order_prob)

        return F.aggregate("steps", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the best match on the `host` and `path` columns, or null if none."""
    if invalid_verdicts := {rule.verdict for rule in rules}.difference(_CLASSES):
        raise ValueError(f"a rule must allow or block, got {sorted(invalid_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Replace `url` with one `gram` row per character and end marker, including the preceding `order` characters."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    # The exploded output is much larger than the input, so repartition first to distribute the work.
    repartitioned = urls.repartition(get_shuffle_partitions(urls.sparkSession), "url")
    with_characters = repartitioned.withColumn(
        "characters", with_pushdown_barrier(F.split(padded, ""))
    )
    starts = F.sequence(F.lit(1), F.size("characters") - order)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws("", F.slice("characters", start, order + 1))
    )
    return with_characters.withColumn("gram", F.explode(ngrams)).drop(
        "url", "characters"
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per `context` of its last `character`, for lengths 0 through `order`."""
    contexts = F.array(
        *(
            F.substring("gram", order + 1 - length, length)
            for length in range(order + 1)
        )
    )
    return ngrams.withColumn("character", F.substring("gram", order + 1, 1)).withColumn(
        "context", F.explode(contexts)
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the block log-odds, assuming Gaussian ratios per class with a pooled variance."""
    moments = scored.groupBy("verdict").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    stats = {verdict: values for verdict, *values in moments.collect()}
    if len(stats) < len(_CLASSES) or stats[BLOCK][1] <= stats[ALLOW][1]:
        return 0.0, 0.0
    (n_allow, allow_mean, allow_variance), (n_block, block_mean, block_variance) = (
        stats[ALLOW],
        stats[BLOCK],
    )
    pooled_variance = max(
        (n_allow * allow_variance + n_block * block_variance) / (n_allow + n_block),
        _MIN_VARIANCE,
    )
    slope = (block_mean - allow_mean) / pooled_variance
    return slope, math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2
