"""Tests for toxicity scoring. All texts, including the insults, are synthetic."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortframe.llm.toxic_lexicon import Term
from cohortframe.llm.toxicity import (
    CONTEXT_CUES,
    PRIORS,
    WINDOW_WORDS,
    fit_weights,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_words,
    table,
    add_colliding_columns,
)
from tests.llm.test_levenshtein import distance

INSULTS = ["blockhead", "nitwit", "dullard", "hohlköpfig", "oaf"]
LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


@pytest.fixture(scope="module")
def untrained(spark):
    return train_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA), map(str.upper, INSULTS)
    )


def scores(spark, model, texts):
    return [
        row["score"]
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    ]


def test_misspelled_terms_score_high_and_quoted_terms_score_low(spark, untrained):
    toxic_texts = [
        "You BLOCKHEAD!",
        "what a bl0ckh3ad",
        "such a n*twit",
        "*dullard*",
        "du bist…hohlkoepfig😀",
        "nitwitt",
    ]
    benign_texts = [
        'She said "blockhead" and was asked to leave.',
        "The word “nitwit” dates from the 1920s.",
        "Er schrieb „hohlköpfig“.",
        "> what a dullard\nPlease stay polite.",
        "a loaf of bread and an oat",
        "the blockchain",
    ]
    assert (
        min(scores(spark, untrained, toxic_texts)) > 0.8
        and max(scores(spark, untrained, benign_texts)) < 0.5
    )


def test_obfuscated_terms_match_with_zero_edits_and_original_spans(spark, untrained):
    obfuscated_to_term = {
        "niiiitwiiiit": "nitwit",
        "OAAAAF": "oaf",
        "n\u200bi\u200dt\u00adw\u2060it": "nitwit",
        "ＤＵＬＬＡＲＤ": "dullard",
        "𝐨𝐚𝐟": "oaf",
        "ⓞⓐⓕ": "oaf",
        "hohlko\u0308p\ufb01g": "hohlköpfig",
    }
    texts = [
        f"ünd «x» {word}!" for word in [*obfuscated_to_term, "l\u00adoaf", "looooaf"]
    ]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, texts), untrained))
    expected = [
        [(8, 8 + len(word), term, 0)] for word, term in obfuscated_to_term.items()
    ]
    assert [[match[:4] for match in row["matches"]] for row in rows] == [
        *expected,
        [],
        [],
    ]


def test_quote_detection_handles_long_spans_and_ignores_inch_marks_and_apostrophes(
    spark, untrained
):
    filler = "and so on " * 20_000
    quoted = [
        f'"{filler} nitwit"',
        f"«nitwit {filler}»",
        "'you're a nitwit'",
        "‘he’s a nitwit, isn’t he’",
    ]
    unquoted = [
        f'"{filler}" nitwit "x"',
        '"" nitwit "x"',
        'a 5" nail, nitwit, no 6" one',
        "it's a nitwit's idea",
    ]
    unquoted += ["“" * 200_000 + " nitwit", "'" + "it's " * 50_000 + "nitwit"]
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, quoted + unquoted), untrained)
    )
    assert [row["matches"][0]["is_quoted"] for row in rows] == [True] * len(quoted) + [
        False
    ] * len(unquoted)


def reference_matches(text, model):
    """Yield each match and its abuse probability by brute force. Only straight double quotes count as quoting."""
    words = [
        (match.span(), match[0].lower().strip("*"))
        for match in re.finditer(r"(?:[^\W_]|[@$*])+", text or "")
    ]
    exact_terms = {word for _, word in words} & set(INSULTS)
    for index, ((start, end), word) in enumerate(words):
        candidates = [
            (distance(word, term), term)
            for term in INSULTS
            if distance(word, term) <= Term(term).edits
        ]
        if candidates:
            edits, term = min(candidates)
            window = {
                neighbor
                for _, neighbor in words[
                    max(index - WINDOW_WORDS, 0) : index + WINDOW_WORDS + 1
                ]
            }
            is_quoted = any(
                match.start() <= start < match.end()
                for match in re.finditer('"[^"\n]{1,400}"', text)
            )
            features = {
                "constant": 1,
                "strength": 1,
                "edits": edits,
                "quoted": is_quoted,
            }
            features |= {
                "other_terms": math.log1p(len(exact_terms - {word})),
                "length": math.log(len(words) / 100),
            }
            features |= {
                name: bool(window & set(cues)) for name, cues in CONTEXT_CUES.items()
            }
            log_odds = sum(
                weight * features.get(name, 0)
                for name, weight in zip(PRIORS, model.weights)
            )
            yield start, end, term, edits, is_quoted, pytest.approx(
                1 / (1 + math.exp(-log_odds))
            )


def test_matches_and_scores_equal_brute_force(spark, untrained):
    rng = Random(1)
    cues = ["said", "not", "you", "é", '"', '"', "\n", "—"]
    tokens = [
        *INSULTS,
        "blokhed",
        "Nitwits",
        "dul1ard",
        "oak",
        *cues,
        *generate_words(rng, 20),
    ]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(80)] + [
        None,
        "",
        "oaf",
    ]
    model = type(untrained)(untrained.lexicon, np.linspace(-1, 0.7, len(PRIORS)), 0.05)
    for text, row in zip(
        texts,
        collect_sorted_by_id(score_toxicity(documents(spark, texts), model)),
        strict=True,
    ):
        assert list(map(tuple, row["matches"])) == list(
            reference_matches(text, model)
        ), text
        non_toxic_prob = math.exp(-0.05) * math.prod(
            1 - match["abuse"] for match in row["matches"]
        )
        assert row["score"] == pytest.approx(1 - non_toxic_prob)


def generate_labelled_corpus(rng, n_texts, misspell=False):
    """Return texts and labels: 20% are toxic, 20% quote an insult, and 20% have a benign word one edit from an insult."""
    texts = []
    for i in range(n_texts):
        words = generate_words(rng, rng.randint(10, 120))
        insult = rng.choice(INSULTS[:4])
        if misspell:
            position = rng.randrange(len(insult))
            insult = (
                insult[:position]
                + rng.choice(["", "1", "*" + insult[position]])
                + insult[position + 1 :]
            )
        words.insert(
            rng.randrange(len(words)),
            [insult, f'said "{insult}"', "mullard", "", ""][i % 5],
        )
        texts.append(" ".join(words))
    return texts, [int(i % 5 == 0) for i in range(n_texts)]


@pytest.fixture(scope="module")
def training(spark):
    texts, toxic = generate_labelled_corpus(Random(2), 1500)
    # Downsample quoted insults so that they are rarer than toxic texts in the training set.
    label_rows = [
        (doc_id, label)
        for doc_id, label in enumerate(toxic)
        if doc_id % 5 != 1 or doc_id < 300
    ]
    docs = add_colliding_columns(documents(spark, texts))
    labels = table(spark, [*label_rows, (None, 1), (2, None), (0, 0)], LABELS_SCHEMA)
    return docs, labels, train_toxicity_model(docs, labels, most_documents=1200)


@pytest.mark.parametrize("misspell", [False, True])
def test_held_out_accuracy_with_a_learned_lexicon(spark, training, misspell):
    texts, toxic = generate_labelled_corpus(Random(3), 500, misspell)
    predicted = np.array(scores(spark, training[2], texts)) >= 0.5
    assert (
        predicted[np.array(toxic) == 1].mean() >= 0.95
        and predicted[np.array(toxic) == 0].mean() <= 0.02
    )


def test_model_is_invariant_to_partitioning_and_unmatched_labels(spark, training):
    docs, labels, model = training
    unmatched_labels = spark.range(10_000, 60_000).selectExpr("id", "1")
    retrained = train_toxicity_model(
        docs.repartition(7), labels.union(unmatched_labels), most_documents=1200
    )
    assert (
        retrained.lexicon.terms == model.lexicon.terms
        and retrained.weights == pytest.approx(model.weights)
    )


def test_fit_weights_recovers_true_weights():
    rng = np.random.default_rng(4)
    true_weights = np.array([mean for mean, _ in PRIORS.values()]) / 4
    features = rng.normal(size=(30_000, len(PRIORS)))
    doc_indices = rng.integers(0, 20_000, len(features))
    counts = rng.integers(1, 3, len(features))
    hazards = 0.03 + np.bincount(
        doc_indices, counts * np.logaddexp(0, features @ true_weights), 20_000
    )
    weights, base_hazard = fit_weights(
        features, doc_indices, counts, rng.random(20_000) > np.exp(-hazards)
    )
    assert weights == pytest.approx(
        true_weights, abs=0.1
    ) and base_hazard == pytest.approx(0.03, abs=0.01)


def test_handles_edge_case_rows_and_very_long_text(spark, untrained):
    long_text = "ünd so " * 700_000 + "you nitwit"
    *edge_case_rows, long_text_row = collect_sorted_by_id(
        score_toxicity(
            documents(spark, [*EDGE_CASE_TEXTS, "x" * 100_000, long_text]), untrained
        )
    )
    assert {(row["score"] < 0.05, len(row["matches"])) for row in edge_case_rows} == {
        (True, 0)
    }
    assert (
        long_text_row["score"] > 0.9
        and long_text[long_text_row["matches"][0]["start"] :] == "nitwit"
    )
    rows = collect_sorted_by_id(
        score_toxicity(make_edge_case_id_docs(spark, "you oaf"), untrained).where(
            "score > 0.5"
        )
    )
    assert [row["doc_id"] for row in rows] == [1, 1, 2, None]
    assert score_toxicity(documents(spark, []), untrained).collect() == []


def test_warns_and_flags_nothing_without_terms_or_toxic_labels(spark, caplog):
    docs = documents(spark, ["you oaf", None])
    model = train_toxicity_model(docs, table(spark, [(0, 0), (1, 0)], LABELS_SCHEMA))
    assert (
        "no word marks" in caplog.text
        and score_toxicity(docs, model).where("score > 0.05").isEmpty()
    )
