"""Rule-based URL filtering, with an n-gram classifier for URLs that match no rule.

Two byte-level Markov models are trained, one on allowed URLs and one on blocked URLs. They are
variable-order, since a context is used only if it occurs often enough, and are smoothed with
Witten-Bell interpolation. A URL's score is its per-byte log-likelihood ratio. A logistic curve,
fitted on a holdout set of rule-matched URLs, converts the score to a block probability.

The models are stored as DataFrames, so they can be any size. A null or empty URL has no score and
is allowed. All unmatched URLs are also allowed if the holdout set is missing either class. URLs are
deduplicated for training, but every input row gets a result regardless of its id. Empty input
produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.llm.documents import lower_ascii, materialize, text_or_empty
from cargorisk.llm.logistic import Calibration

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HOLDOUT_FOLDS = 5
_MAX_BROADCAST_ROWS = 500_000

# Scores are logs of double-precision ratios, so rounding leaves under 300,000 distinct values.
_SCORE_DECIMALS = 2


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class NgramModelConfig:
    """Settings for the n-gram URL classifier.

    Contexts are up to ``max_order`` bytes long and must occur at least ``min_count`` times. A URL
    that matches no rule is blocked if its block probability is at least ``threshold``.
    """

    max_order: int = 4
    min_count: int = 3
    threshold: float = 0.5


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the longest matching rule to each URL.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The host follows the
    first ``://``, with A-Z lower-cased. Without that separator, host and path are empty. Block
    rules win ties on length. The rules are inlined into the query plan, which works for hundreds
    of rules but not for a blocklist of millions.
    """
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )
    return (
        pages.select(
            "page_id",
            "url",
            lower_ascii(
                F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 1)
            ).alias("host"),
            F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn("chosen", matched_rule)
        .select("page_id", "url", "host", "path", "chosen.*")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    config: NgramModelConfig = NgramModelConfig(),
) -> DataFrame:
    """Run ``apply_rules``, then classify the unmatched URLs so that every row has a verdict.

    Rows that match no rule also get a ``score`` and a ``block_probability``.
    """
    rule_results = materialize(
        apply_rules(pages, rules).withColumn("url_key", F.expr("unhex(md5(url))"))
    )
    urls = materialize(
        rule_results.filter("url <> ''").select("url_key", "url", "verdict").distinct()
    )
    is_training = F.expr(
        f"verdict IS NOT NULL AND pmod(xxhash64(url), {_HOLDOUT_FOLDS}) > 0"
    )
    scores = materialize(
        log_likelihood_ratios(
            urls.filter(is_training), urls.filter(~is_training), config
        )
    )

    calibration = _fit_calibration(scores.filter("verdict IS NOT NULL"))
    probability = 1 / (
        1 + F.exp(-(calibration.intercept + calibration.slopes[0] * F.col("score")))
    )
    unmatched_scores = scores.filter("verdict IS NULL").select(
        "url_key", "score", probability.alias("block_probability")
    )
    prediction = F.when(
        F.col("block_probability") >= config.threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        rule_results.join(unmatched_scores, "url_key", "left")
        .withColumn("verdict", F.coalesce("verdict", prediction))
        .drop("url_key")
    )


def log_likelihood_ratios(
    examples: DataFrame, urls: DataFrame, config: NgramModelConfig
) -> DataFrame:
    """Score ``urls`` with n-gram models trained on ``examples``.

    Both inputs need ``url``, ``verdict`` and a short ``url_key`` that is unique per row. Returns
    ``url_key``, ``verdict`` and ``score``; a positive score favours the blocked-URL model.
    """
    ngrams = _byte_ngrams(urls, config.max_order)
    ratios = _broadcast_if_small(
        materialize(
            _ngram_log_ratios(ngrams, _count_contexts(examples, config), config)
        )
    )
    # Sum in fixed point (integer millionths) so the result does not depend on row order.
    mean = F.expr("sum(bigint(rint(log_ratio * 1e6))) / count(*) / 1e6 AS score")
    return ngrams.join(ratios, "gram").groupBy("url_key", "verdict").agg(mean)


def _byte_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each URL into n-grams of ``order + 1`` bytes, one per byte and one for its end.

    The bytes FE and FF are safe as start and end padding because they never occur in UTF-8.
    """
    padded = f"concat(X'{'FE' * order}', binary(lower(url)), X'FF') AS padded"
    return (
        urls.selectExpr("url_key", "verdict", padded)
        .withColumn("first", F.expr(f"explode(sequence(1, length(padded) - {order}))"))
        .selectExpr("url_key", "verdict", f"substr(padded, first, {order + 1}) AS gram")
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    contexts = F.array(
        *(F.substring("gram", order + 1 - n, n) for n in range(order + 1))
    )
    last_byte = F.expr("hex(substr(gram, -1)) AS next")
    return ngrams.select("*", last_byte, F.explode(contexts).alias("context"))


def _count_contexts(examples: DataFrame, config: NgramModelConfig) -> DataFrame:
    """Count occurrences (``total``) and next bytes (``followers``) per ``verdict`` and ``context``."""
    ngram_counts = (
        _byte_ngrams(examples, config.max_order).groupBy("verdict", "gram").count()
    )
    return materialize(
        _explode_contexts(ngram_counts, config.max_order)
        .groupBy("verdict", "context", "next")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "total", F.sum("count").over(Window.partitionBy("verdict", "context"))
        )
        .filter(F.col("total") >= config.min_count)
        .groupBy("verdict", "context", "total")
        .agg(F.expr("map_from_entries(collect_list(struct(next, count))) AS followers"))
    )


def _ngram_log_ratios(
    ngrams: DataFrame, contexts: DataFrame, config: NgramModelConfig
) -> DataFrame:
    """Compute the block-to-allow log-probability ratio of each distinct n-gram's last byte."""

    def probability_sql(verdict: str) -> str:
        interpolate = "(shorter, step) -> (step.seen + step.kinds * shorter) / (step.total + step.kinds)"
        return f"aggregate(filter(steps, step -> step.verdict = '{verdict}'), 1D / 256, {interpolate})"

    context_stats = """struct(length(context), verdict, total, array_size(map_keys(followers)) AS kinds,
        coalesce(try_element_at(followers, next), 0) AS seen)"""
    return (
        _explode_contexts(ngrams.select("gram").distinct(), config.max_order)
        .join(contexts, "context", "left")
        .groupBy("gram")
        .agg(F.expr(f"sort_array(collect_list({context_stats})) AS steps"))
        .selectExpr(
            "gram",
            f"ln({probability_sql(BLOCK)}) - ln({probability_sql(ALLOW)}) AS log_ratio",
        )
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def _fit_calibration(holdout_scores: DataFrame) -> Calibration:
    is_blocked = F.col("verdict") == BLOCK
    score = F.round("score", _SCORE_DECIMALS)
    bins = holdout_scores.groupBy(score.alias("score"), is_blocked.alias("blocked"))
    histogram = (
        bins.count()
        .toArrow()
        .sort_by([("score", "ascending"), ("blocked", "ascending")])
    )
    scores, labels, counts = (column.to_numpy() for column in histogram.columns)
    return Calibration.fit(scores[:, None], labels, counts)
