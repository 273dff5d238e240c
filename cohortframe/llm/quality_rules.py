"""Quality filters with thresholds calibrated to bound the false rejection rate in every stratum.

The candidate threshold levels are fixed before any labels are seen, so all labelled documents serve as a holdout set.
For each level, an exact binomial test checks the null hypothesis that it rejects more than the tolerated fraction of
a stratum's good documents. The levels are nested, so each stratum uses fixed-sequence testing, and the error probability
is split equally across strata (Learn then Test, Angelopoulos et al. 2021). Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.expressions import with_optimizer_barrier, let
from cohortframe.llm.documents import (
    WORD_PATTERN,
    null_safe_group_key,
    join_groups,
    one_based_range,
    words,
)
from cohortframe.scaling.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
N_THRESHOLD_LEVELS = 40

_BISECTION_STEPS = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when the ratio of two signals exceeds a threshold between ``lenient`` and ``strict``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the threshold for a level from 1 to ``N_THRESHOLD_LEVELS``. Thresholds are geometrically spaced."""
        step = (self.strict / self.lenient) ** (1 / (N_THRESHOLD_LEVELS - 1))
        return F.get(
            F.lit([self.lenient * step**i for i in range(N_THRESHOLD_LEVELS)]),
            level - 1,
        )

    def rejects(self, level: Column) -> Column:
        return F.col(self.numerator) > self.cutoff(level) * F.col(self.denominator)


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.5, 0.005),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.15),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 40.0, 8.0),
    QualityRule("short_words", "n_words", "word_chars", 0.9, 0.33),
)


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed`` for each row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any 8-word window that occurs more than once in the text. Regardless of
    labels, a text fails the base rules if it has fewer than 20 words or over 30% repeated words. All counts are 0 for
    null and empty texts.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = (
        docs.select(
            "doc_id",
            F.col(stratum).cast("string").alias("stratum"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).select(
            "*",
            with_optimizer_barrier(
                F.struct(words(text).alias("words"), lines.alias("lines"))
            ).alias("parts"),
        )
        # Strip the most common characters first; none of them belong to the character classes counted below.
        .select(
            "*",
            with_optimizer_barrier(
                F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "")
            ).alias("unusual"),
        )
    )
    tokens = F.col("parts.words")
    lines = F.col("parts.lines")
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count("unusual", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
    }
    counts_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in counts.items())
    )
    signals = tokenized.select("doc_id", "stratum", F.inline(F.array(counts_struct)))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated windows. A hash check rules out most texts; the rest use exact string comparison."""
    starts = one_based_range(F.size(tokens) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_windows, index + offset)["text"] for offset in (-1, 1)
            )
            return (prev_text == window["text"]) | (next_text == window["text"])

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                start - F.get(repeated_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_window)), find_repeated_starts),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact_count
    )


def binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, for ``k < n`` and ``0 < p < 1``."""

    def build_state(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + F.log((n - i + 1) / i * p / (1 - p))
        return build_state(
            log_term,
            F.greatest(log_term, acc["total"])
            + F.log1p(F.exp(-F.abs(log_term - acc["total"]))),
        )

    log_prob_zero = n * F.log1p(-p)
    return F.aggregate(
        one_based_range(k.cast("int")),
        build_state(log_prob_zero, log_prob_zero),
        add_term,
        lambda acc: F.exp(acc["total"]),
    )


def binomial_upper_bound(k: Column, n: Column, error: Column) -> Column:
    """Return the Clopper-Pearson upper bound: the rate ``p`` at which ``binomial_cdf(k, n, p)`` equals ``error``."""

    def bisect(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(0.5, step)
        return F.when(binomial_cdf(k, n, midpoint) <= error, midpoint).otherwise(bound)

    return F.aggregate(one_based_range(F.lit(_BISECTION_STEPS)), F.lit(1.0), bisect)


def calibrate_thresholds(
    signals: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error: float = 0.1,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the selected threshold level (``rung``) and ``cutoffs`` for each stratum that has a certified level.

    With probability ``1 - error``, simultaneously across strata, the thresholds reject at most a fraction ``risk`` of
    the good documents that pass the base rules. This assumes the labelled documents are a random sample of them.
    The certified level with the fewest holdout errors is selected, with ties going to the most lenient. ``risk_bound``
    is its exact upper confidence bound. ``labels`` has ``doc_id`` and ``quality``; a document is good if any of its
    labels is 1.
    """
    doc_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    first_rejecting_level = F.array_min(
        F.filter(
            one_based_range(F.lit(N_THRESHOLD_LEVELS)),
            lambda level: F.size(_find_violated_rules(rules, level)) > 0,
        )
    )
    holdout = (
        signals.where(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .select(
            "doc_id",
            "stratum",
            (F.col("quality") == 1).alias("is_good"),
            first_rejecting_level.alias("first"),
        )
        .distinct()
    )
    holdout_counts = holdout.groupBy("stratum", "is_good", "first").count()
    is_good = F.col("is_good")
    is_rejected = F.col("first") <= F.col("rung")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    level_stats = materialize(
        holdout_counts.withColumn(
            "rung", F.explode(one_based_range(F.lit(N_THRESHOLD_LEVELS)))
        )
        .groupBy("stratum", "rung")
        .agg(
            count_where(is_good).alias("n_good"),
            count_where(is_good & is_rejected).alias("n_good_rejected"),
            count_where(~is_good & is_rejected).alias("n_bad_rejected"),
        )
    )
    error_per_stratum = F.lit(error / max(1, level_stats.count() // N_THRESHOLD_LEVELS))
    k, n = F.col("n_good_rejected"), F.col("n_good")
    # At or above the expected count the CDF is at least 0.5, so skip computing it.
    certified = level_stats.where(
        F.when(k < risk * n, binomial_cdf(k, n, F.lit(risk)) <= error_per_stratum)
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        k - F.col("n_bad_rejected"), "rung"
    )
    best_levels = (
        certified.withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .drop("place")
    )
    cutoffs = F.struct(*(rule.cutoff(F.col("rung")).alias(rule.name) for rule in rules))
    return best_levels.withColumns(
        {
            "risk_bound": binomial_upper_bound(k, n, error_per_stratum),
            "cutoffs": cutoffs,
        }
    )


def _find_violated_rules(rules: Sequence[QualityRule], level: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(rule.rejects(level), rule.name) for rule in rules))
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.1,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the output of ``compute_quality_signals`` with ``kept``, ``broken_rules`` and the stratum's ``risk_bound``.

    Null is treated as its own stratum. A stratum with too few labels to certify any level uses only the base rules
    and has a null ``risk_bound``. Duplicate rows and rows with a null ID each get their own result; duplicates count
    once in the holdout set. A ratio equal to its threshold passes. Texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    signals = materialize(compute_quality_signals(docs, stratum))
    join_key = null_safe_group_key(F.col("stratum"))
    thresholds = materialize(
        calibrate_thresholds(signals, labels, risk, error, rules).select(
            join_key.alias("key"), "rung", "risk_bound"
        )
    )
    violations = _find_violated_rules(rules, F.col("rung"))
    return join_groups(signals, thresholds, join_key).select(
        *signals.columns,
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
        "risk_bound",
    )
