from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest

from cohortframe.llm.crf import FEATURE_BITS
from cohortframe.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_words,
    table,
    add_colliding_columns,
)

# Synthetic languages. They share the syllable "a", so some words are valid in all of them.
SYLLABLES = {
    "north": "a sk ør ång vik str".split(),
    "south": "a ción ez illo ño que".split(),
    "east": "a ов ск ий жи на".split(),
}


def generate_language_text(rng, lang, n_words):
    return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(14)
    langs = ["north"] * 600 + ["south"] * 60 + ["east"] * 20
    rows = [
        (doc_id, generate_language_text(rng, lang, 40), lang)
        for doc_id, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "no language", None),
        rows[0],
    ]
    return train_language_model(
        add_colliding_columns(table(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA)),
        most_documents=60,
    )


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    rng, langs = Random(15), list(SYLLABLES) * 40
    texts = [
        generate_language_text(rng, lang, 100_000 if i == 0 else 8).upper()
        for i, lang in enumerate(langs)
    ]
    predictions = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )
    assert model.languages == ["east", "north", "south"]
    assert [row["lang_pred"] for row in predictions] == langs
    assert all(0.7 < row["score"] <= 1 for row in predictions)


def reference_hash(*values):
    combined = 0
    for value in values:
        combined = (combined + value) * 0x9E3779B97F4A7C15 % 2**64
        combined ^= combined >> 32
    return combined


def brute_force_marginals(model, words):
    """Compute per-word language probabilities by scoring each feature and summing over all label paths."""
    vocabulary = model.lexicon.words.to_pylist()
    emissions = []
    for word in words:
        features = [
            affix
            for n in range(1, min(4, len(word)) + 1)
            for affix in ((0, word[:n]), (1, word[-n:]))
        ]
        features += [
            (2, word[start : start + n])
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        ]
        word_index = [*vocabulary, word].index(word)
        hashes = [
            reference_hash(feature_type, reference_hash(*map(ord, ngram)))
            for feature_type, ngram in features
        ]
        hashes += [
            reference_hash(256, word_index),
            reference_hash(257, [*model.lexicon.languages.tolist(), 0][word_index]),
        ]
        emissions.append(
            sum(
                model.chain.weights[:, value >> 64 - FEATURE_BITS].astype(float)
                for value in hashes
            )
        )
    totals = np.zeros_like(emissions)
    for labels in product(range(len(model.languages)), repeat=len(words)):
        transition_score = sum(
            model.chain.transitions[pair] for pair in pairwise(labels)
        )
        totals[range(len(words)), labels] += np.exp(
            transition_score
            + sum(scores[label] for scores, label in zip(emissions, labels))
        )
    return totals / totals.sum(axis=1, keepdims=True)


def test_predictions_match_brute_force_marginals(spark, model):
    rng = Random(3)
    syllables = [
        syllable for lang_syllables in SYLLABLES.values() for syllable in lang_syllables
    ]
    texts = [generate_words(rng, rng.randint(1, 5), syllables) for _ in range(40)]
    for words, row in zip(
        texts,
        collect_sorted_by_id(
            identify_languages(documents(spark, map(" ".join, texts)), model)
        ),
    ):
        probs = brute_force_marginals(model, words)
        mean_probs, label_runs = probs.mean(axis=0), groupby(probs.argmax(axis=1))
        assert row["lang_pred"] == model.languages[mean_probs.argmax()]
        assert row["score"] == pytest.approx(mean_probs.max(), abs=1e-4)
        assert [span["lang"] for span in row["spans"]] == [
            model.languages[label] for label, _ in label_runs
        ]


def test_detects_code_switching_and_resolves_ambiguous_words_from_context(spark, model):
    segments = [
        ("north", "skør a a a ångvik strør"),
        ("south", "quello a ñoción"),
        ("east", "живов a наский"),
    ]
    text = "😀 " + ", ".join(words for _, words in segments) + "."
    (prediction,) = identify_languages(documents(spark, [text]), model).collect()
    assert [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ] == segments
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(0.5, abs=0.06),
    )
    assert (model.chain.transitions.argmax(axis=1) == np.arange(3)).all()


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(spark, model):
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(spark, [*EDGE_CASE_TEXTS, "😀 — ٣"], n_partitions=8), model
        )
    )
    assert [row["lang_pred"] == "und" for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert {
        (row["score"], len(row["spans"]))
        for row in predictions
        if row["lang_pred"] == "und"
    } == {(0.0, 0)}
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            identify_languages(make_edge_case_id_docs(spark, "skør"), model)
        )
    ] == [1, 1, 2, 2, None]


def test_training_sample_covers_all_languages_despite_duplicates_and_long_texts(spark):
    rng = Random(16)
    examples = [
        (generate_language_text(rng, "north", 200), "north") for _ in range(100)
    ]
    examples += [
        (generate_language_text(rng, "south", 40), "south") for _ in range(100)
    ]
    examples += [(generate_language_text(rng, "east", 40), "east") for _ in range(10)]
    rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(examples + examples[-1:] * 5000)
    ]
    model = train_language_model(
        table(spark, rows, DOCUMENTS_SCHEMA), most_bytes=12_000
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(
                spark, [generate_language_text(rng, lang, 20) for lang in SYLLABLES]
            ),
            model,
        )
    )
    assert [row["lang_pred"] for row in predictions] == list(SYLLABLES)


def test_logs_languages_excluded_from_training_sample(spark, caplog):
    rng = Random(17)
    rows = [
        (1, generate_language_text(rng, "north", 40), "north"),
        (2, generate_language_text(rng, "east", 1000), "east"),
    ]
    assert train_language_model(
        table(spark, rows, DOCUMENTS_SCHEMA), most_bytes=1000
    ).languages == ["north"]
    assert "never be predicted: east" in caplog.text


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["some words"]), model).first()["lang_pred"]
        == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_distinguishes_hundreds_of_languages(spark):
    rows = [(i, f"{chr(0x4E00 + i) * 3} " * 6, f"l{i}") for i in range(250)]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    predictions = collect_sorted_by_id(
        identify_languages(docs_df, train_language_model(docs_df))
    )
    assert [row["lang_pred"] for row in predictions] == [lang for _, _, lang in rows]
