import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortframe.llm import quality_rules
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
    generate_words,
    split_words,
    table,
)

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def binomial_cdf(k, n, p):
    return sum(
        math.exp(math.log(math.comb(n, i)) + i * math.log(p) + (n - i) * math.log1p(-p))
        for i in range(k + 1)
    )


def generate_text_with_symbols(rng, n_symbols):
    """Generate 50 words of synthetic text, deliberately corrupted with `n_symbols` symbols."""
    return " ".join(
        word + "#" * (n_symbols // 50 + (i < n_symbols % 50))
        for i, word in enumerate(generate_words(rng, 50))
    )


def test_signals_match_brute_force(spark):
    rng = Random(3)
    tokens = ["a", "b", "a", "b", "é#", "\n", "\r\n", " \n"]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(150)]
    boundary_text = " ".join([*"abcdefghi", *map(str, range(42)), *"abcdefghi"])
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        boundary_text,
        boundary_text.replace(" 7 ", " "),
        "same line\n" * 100_000,
    ]
    actual = collect_sorted_by_id(
        quality_rules.compute_quality_signals(documents(spark, texts))
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in actual] == list(
        map(brute_force, texts)
    )
    assert [row["base_failed"] for row in actual[-3:]] == [False, True, True]


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = table(
        spark,
        [(0, 10), (3, 200), (40, 1000), (950, 20_000)],
        {"k": pa.int64(), "n": pa.int64()},
    )
    k, n = F.col("k"), F.col("n")
    result = cases.select(
        k,
        n,
        quality_rules.binomial_cdf(k, n, F.lit(0.05)),
        quality_rules.binomial_upper_bound(k, n, F.lit(0.01)),
    )
    for k, n, cdf, upper_bound in result.collect():
        assert cdf == pytest.approx(binomial_cdf(k, n, 0.05), rel=1e-8)
        assert (
            binomial_cdf(k, n, upper_bound)
            <= 0.01
            < binomial_cdf(k, n, upper_bound - 1e-8)
        )


def test_thresholds_satisfy_risk_bound_when_classes_overlap(spark):
    rng = Random(4)
    # Good code has as many symbols as bad prose, so no single threshold works for both strata.
    symbol_ranges = {
        ("prose", 1): (0, 12),
        ("prose", 0): (6, 40),
        ("code", 1): (10, 50),
        ("code", 0): (35, 120),
    }
    categories = [category for category in symbol_ranges for _ in range(1000)]
    rows = [
        (
            doc_id,
            generate_text_with_symbols(rng, rng.randint(*symbol_ranges[category])),
            category[0],
        )
        for doc_id, category in enumerate(categories)
    ]
    labels = table(
        spark,
        [
            (doc_id, category[1])
            for doc_id, category in enumerate(categories)
            if doc_id % 2
        ],
        LABELS_SCHEMA,
    )
    actual = collect_sorted_by_id(
        quality_rules.apply_quality_rules(
            table(spark, rows, DOCUMENTS_SCHEMA), labels, risk=0.05, error=0.02
        )
    )
    rejected_counts = Counter(
        categories[row["doc_id"]] for row in actual[::2] if not row["kept"]
    )
    assert rejected_counts["prose", 1] <= 25 and rejected_counts["code", 1] <= 25
    assert rejected_counts["prose", 0] > 350 and rejected_counts["code", 0] > 350
    assert all(
        row["risk_bound"] <= 0.05 and row["kept"] != bool(row["broken_rules"])
        for row in actual
    )


def test_selected_threshold_levels_match_exhaustive_search(spark):
    rng = Random(7)
    symbol_ranges = {
        ("prose", 1): (0, 12),
        ("prose", 0): (6, 40),
        ("code", 1): (10, 50),
        ("code", 0): (20, 60),
    }
    categories = [category for category in symbol_ranges for _ in range(200)]
    rows = [
        (
            doc_id,
            generate_text_with_symbols(rng, rng.randint(*symbol_ranges[category])),
            category[0],
        )
        for doc_id, category in enumerate(categories)
    ]
    signals = quality_rules.compute_quality_signals(
        table(spark, rows, DOCUMENTS_SCHEMA)
    )
    holdout = [
        (category, row)
        for category, row in zip(categories, collect_sorted_by_id(signals))
        if not row["base_failed"]
    ]

    def is_rejected(row, level):
        strictness = (level - 1) / (quality_rules.N_THRESHOLD_LEVELS - 1)
        thresholds = {
            rule: rule.lenient ** (1 - strictness) * rule.strict**strictness
            for rule in quality_rules.RULES
        }
        return any(
            row[rule.numerator] > threshold * row[rule.denominator]
            for rule, threshold in thresholds.items()
        )

    def iter_certified_levels(stratum):
        n_good = sum(category == (stratum, 1) for category, _ in holdout)
        for level in range(1, quality_rules.N_THRESHOLD_LEVELS + 1):
            rejected_counts = Counter(
                category[1]
                for category, row in holdout
                if category[0] == stratum and is_rejected(row, level)
            )
            if binomial_cdf(rejected_counts[1], n_good, 0.05) <= 0.1 / 2:
                yield rejected_counts[1] - rejected_counts[0], level

    labels = table(
        spark,
        [(doc_id, category[1]) for doc_id, category in enumerate(categories)],
        LABELS_SCHEMA,
    )
    selected_levels = dict(
        quality_rules.calibrate_thresholds(signals, labels)
        .select("stratum", "rung")
        .collect()
    )
    assert selected_levels == {
        stratum: min(iter_certified_levels(stratum))[1] for stratum in ("prose", "code")
    }
    assert 1 < selected_levels["code"] < selected_levels["prose"]


def test_more_strata_require_more_labels_per_stratum(spark):
    # Zero false rejections in 50 labels certifies a 5% risk at significance level 0.1, but not at 0.05.
    rng = Random(5)
    rows = [
        (doc_id, generate_text(rng, 40), None if doc_id < 50 else "other")
        for doc_id in range(120)
    ]
    signals = quality_rules.compute_quality_signals(
        table(spark, rows + rows[:50], DOCUMENTS_SCHEMA)
    )

    def get_certified_strata(n_labelled):
        labels = table(
            spark,
            [(doc_id, 1) for doc_id in range(n_labelled)]
            + [(0, 0), (None, 1), (119, None)],
            LABELS_SCHEMA,
        )
        return {
            row["stratum"]: (row["n_good"], row["rung"])
            for row in quality_rules.calibrate_thresholds(signals, labels).collect()
        }

    assert get_certified_strata(50) == {None: (50, 1)}
    assert get_certified_strata(120) == {"other": (70, 1)}


def test_applies_only_base_rules_without_labels(spark):
    labels = table(spark, [], LABELS_SCHEMA)
    actual = quality_rules.apply_quality_rules(
        make_edge_case_id_docs(spark, generate_text_with_symbols(Random(6), 400)),
        labels,
    ).collect()
    assert Counter(
        (row["doc_id"], row["kept"], row["risk_bound"]) for row in actual
    ) == {
        (None, True, None): 1,
        (1, True, None): 2,
        (2, True, None): 1,
        (2, False, None): 1,
    }
    assert quality_rules.apply_quality_rules(documents(spark, []), labels).count() == 0
