import math
from collections import Counter
from random import Random

import pytest

from cohortframe.llm import backoff, batches, routing
from cohortframe.llm.backoff import score_by_backoff
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def words_of(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    """Count n-grams up to the given order. The empty n-gram holds the total word count."""
    return Counter(
        words[end - n : end]
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_log_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def generate_corpus_texts(seed):
    rng = Random(seed)
    texts = [
        " ".join(
            rng.choices(
                ["the", "The", "cat", "sat", "on", generate_text(rng, 1)],
                k=rng.randrange(40),
            )
        )
        for _ in range(60)
    ]
    return [*texts, *texts[:3], *EDGE_CASE_TEXTS, "own own own own own"]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 400)
    monkeypatch.setattr(backoff, "PARTITION_NGRAMS", 100)
    texts = generate_corpus_texts(order)
    counts = count_ngrams(texts, order)
    actual = collect_sorted_by_id(
        score_by_backoff(documents(spark, texts), order=order)
    )
    expected = [
        brute_force_log_score(text, counts - count_ngrams([text], order), order)
        for text in texts
    ]
    assert [row["log_score"] for row in actual] == pytest.approx(expected)
    assert [row["perplexity"] is None for row in actual] == [
        not words_of(text) for text in texts
    ]
    assert (actual[-1]["n_words"], actual[-1]["n_unseen"]) == (5, 5)


def test_scores_match_brute_force_when_tasks_exceed_session_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(backoff, "PARTITION_NGRAMS", 150)
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr("cohortframe.llm.documents.GROUPS_PER_TASK", 1)
    texts = generate_corpus_texts(4)
    counts = count_ngrams(texts, 2)
    actual = collect_sorted_by_id(score_by_backoff(documents(spark, texts), order=2))
    expected = [
        brute_force_log_score(text, counts - count_ngrams([text], 2), 2)
        for text in texts
    ]
    assert [row["log_score"] for row in actual] == pytest.approx(expected)


def test_scores_texts_of_any_length_against_reference_corpus(spark):
    corpus = generate_corpus_texts(0)
    texts = [
        *generate_corpus_texts(1),
        "the cat sat " * 20_000 + generate_text(Random(2), 40_000),
    ]
    counts = count_ngrams(corpus, 3)
    actual = collect_sorted_by_id(
        score_by_backoff(documents(spark, texts), documents(spark, corpus))
    )
    assert [row["log_score"] for row in actual] == pytest.approx(
        [brute_force_log_score(text, counts, 3) for text in texts]
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    actual = collect_sorted_by_id(
        score_by_backoff(make_edge_case_id_docs(spark, "a b"))
    )
    assert [(row["doc_id"], row["perplexity"]) for row in actual] == [
        (1, pytest.approx(2**0.5)),
        (2, pytest.approx(2**0.5)),
    ]
    assert score_by_backoff(documents(spark, [])).count() == 0
