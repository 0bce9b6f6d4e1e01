"""Rule-based URL filtering in native Spark SQL, falling back to a character language model likelihood ratio."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.frames import most_frequent
from cartloom.llm.words import ascii_lower
from cartloom.sources.store import materialize

ALLOW, BLOCK = "allow", "block"

# Unicode noncharacters used as start and end sentinels for each URL.
_START, _END = chr(0xFDD0), chr(0xFDD1)
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MAX_BROADCAST_GRAMS = 200_000


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Character-level variable-order Markov models of allowed and blocked URLs, with calibration parameters.

    `grams` holds the n-gram counts. `contexts` holds each context's total count and number of distinct successors.
    """

    grams: DataFrame
    contexts: DataFrame
    max_context: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return the per-character `log_ratio` and the `allow_probability` per distinct `url`. Null counts as empty."""
        distinct = urls.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
        distinct = materialize(
            distinct.withColumn("url_id", F.monotonically_increasing_id())
        )
        ngrams = distinct.select(
            "url_id", F.explode(_extract_ngrams("url", self.max_context)).alias("gram")
        )
        ratios = materialize(
            self._with_log_ratios(ngrams.groupBy("gram").agg(F.count("*").alias("n")))
        )

        # Broadcast the frequent n-grams, which are bounded in number and length, so only the rare ones are shuffled.
        frequent = F.broadcast(most_frequent(ratios, _MAX_BROADCAST_GRAMS))
        rare = ngrams.join(frequent, "gram", "left_anti").join(ratios, "gram")
        log_ratio = F.avg("log_ratio").cast("double").alias("log_ratio")
        means = (
            ngrams.join(frequent, "gram")
            .unionByName(rare)
            .groupBy("url_id")
            .agg(log_ratio)
        )
        probability = 1 / (1 + F.exp(-self.slope * F.col("log_ratio") - self.intercept))
        return distinct.join(means, "url_id").select(
            "url", "log_ratio", probability.alias("allow_probability")
        )

    def _with_log_ratios(self, ngram_counts: DataFrame) -> DataFrame:
        """Add ln(P_allow / P_block) of each n-gram's last character, Witten-Bell interpolated over known contexts."""
        levels = (
            ngram_counts.withColumn("suffix", F.explode(_suffixes("gram")))
            .withColumn("context", _context("suffix"))
            .join(self.contexts, "context", "left")
            .join(self.grams, "suffix", "left")
        )
        stat_cols = [
            f"{verdict}{suffix}"
            for verdict in (ALLOW, BLOCK)
            for suffix in ("", "_total", "_successors")
        ]
        level = F.struct(
            F.length("context").alias("length"),
            *[F.zeroifnull(name).alias(name) for name in stat_cols],
        )

        def estimate_probability(verdict: str) -> Column:
            def interpolate(acc: Column, level: Column) -> Column:
                total = level[f"{verdict}_total"]
                successors = level[f"{verdict}_successors"]
                return F.coalesce(
                    F.try_divide(level[verdict] + successors * acc, total + successors),
                    acc,
                )

            return F.aggregate(
                "levels", F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate
            )

        # Cast to decimal so that sums do not depend on row order.
        log_ratio = F.log(
            estimate_probability(ALLOW) / estimate_probability(BLOCK)
        ).cast("decimal(14, 10)")
        grouped = levels.groupBy("gram", "n").agg(
            F.sort_array(F.collect_list(level)).alias("levels")
        )
        return grouped.select("gram", "n", log_ratio.alias("log_ratio"))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, **model_settings
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `allow_probability` for each input row.

    The longest matching rule sets the verdict. Matched URLs are the training data for `fit_url_model`, and an unmatched
    URL is allowed if its calibrated probability is at least `threshold`. If either class has no training examples,
    that probability is 0.5. Null URLs and URLs without a host cannot be fetched and are blocked.
    """
    labelled = apply_rules(
        pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")), rules
    )
    scores = materialize(fit_url_model(labelled, **model_settings).score(labelled))
    model_verdict = F.when(
        (F.col("host") != "") & (F.col("allow_probability") >= threshold), ALLOW
    ).otherwise(BLOCK)
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    scored = labelled.join(scores, "url")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "log_ratio", "allow_probability"
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the `rule` and `verdict` of the longest matching rule, or null.

    The host follows the first `://` and is lower-cased; the path ends before `?` or `#`. Without `://` both are empty.
    Ties in rule length are broken by the longer host, then in favour of blocking.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, but got {sorted(unknown)}.")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path})

    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        outcome = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(is_match, outcome)
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def fit_url_model(
    examples: DataFrame, max_context: int = 4, min_context_count: int = 5
) -> UrlModel:
    """Fit a model on the distinct (`url`, `verdict`) pairs, dropping rows where either is null.

    Contexts of up to `max_context` characters are pruned if seen fewer than `min_context_count` times, which makes the
    order variable. Platt scaling is fitted on a 20% holdout, scored by a preliminary model trained on the other 80%.
    The final model is trained on all URLs.
    """
    examples = materialize(examples.select("url", "verdict").dropna().distinct())
    if examples.select("verdict").distinct().count() < 2:
        examples = examples.limit(0)
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0

    training_filters = {"final": F.lit(True), "draft": ~F.col("calibrates")}
    count_exprs = {
        f"{version}_{verdict}": F.count_if(is_training & (F.col("verdict") == verdict))
        for version, is_training in training_filters.items()
        for verdict in (ALLOW, BLOCK)
    }
    counts = materialize(
        examples.withColumn("calibrates", is_holdout)
        .select(
            "verdict",
            "calibrates",
            F.explode(_extract_ngrams("url", max_context)).alias("gram"),
        )
        .groupBy("gram")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn("suffix", F.explode(_suffixes("gram")))
        .groupBy("suffix")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )

    def build_model(version: str) -> UrlModel:
        ngrams = counts.select(
            "suffix",
            *[
                F.col(f"{version}_{verdict}").alias(verdict)
                for verdict in (ALLOW, BLOCK)
            ],
        )
        contexts = ngrams.groupBy(_context("suffix").alias("context")).agg(
            *[F.sum(verdict).alias(f"{verdict}_total") for verdict in (ALLOW, BLOCK)],
            *[
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_successors")
                for verdict in (ALLOW, BLOCK)
            ],
        )
        meets_min_count = (
            F.col(f"{ALLOW}_total") + F.col(f"{BLOCK}_total") >= min_context_count
        )
        return UrlModel(
            ngrams, materialize(contexts.filter(meets_min_count)), max_context
        )

    # Smoothing bounds the per-character ratio, so the collected histogram has a bounded number of bins.
    holdout = examples.filter(is_holdout)
    draft_model = build_model("draft")
    bins = (
        holdout.join(draft_model.score(holdout), "url")
        .groupBy(F.round("log_ratio", 2), "verdict")
        .count()
        .collect()
    )
    slope, intercept = _fit_platt_scaling(
        sorted((ratio, verdict == ALLOW, n) for ratio, verdict, n in bins)
    )
    return build_model("final")._replace(slope=slope, intercept=intercept)


def _extract_ngrams(url: str, max_context: int) -> Column:
    """Return one n-gram for each URL character and the end sentinel, with `max_context` characters of left context."""
    padded = F.concat(F.lit(_START * max_context), ascii_lower(url), F.lit(_END))
    # Each match consumes one character and captures the n-gram in a lookahead, so the cost is linear in URL length.
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."), 1)


def _suffixes(gram: str) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(gram)), lambda length: F.right(gram, length)
    )


def _context(gram: str) -> Column:
    return F.left(gram, F.length(gram) - 1)


def _fit_platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit a slope and intercept to (ratio, allowed, count) bins using Newton's method on Platt's smoothed targets."""
    n_allowed, n_blocked = (
        sum(n for _, allowed, n in bins if allowed == label) for label in (True, False)
    )
    if not n_allowed or not n_blocked:
        return 1.0, 0.0
    targets = {True: (n_allowed + 1) / (n_allowed + 2), False: 1 / (n_blocked + 2)}
    slope = intercept = 0.0
    for _ in range(100):
        grad = grad_x = hess_x = 0.0
        hess = hess_xx = 1e-3
        for ratio, allowed, n in bins:
            probability = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            residual = n * (probability - targets[allowed])
            variance = n * probability * (1 - probability)
            grad = grad + residual
            grad_x = grad_x + residual * ratio
            hess = hess + variance
            hess_x = hess_x + variance * ratio
            hess_xx = hess_xx + variance * ratio**2
        determinant = hess * hess_xx - hess_x**2
        slope -= (hess * grad_x - hess_x * grad) / determinant
        intercept -= (hess_xx * grad - hess_x * grad_x) / determinant
    return slope, intercept
