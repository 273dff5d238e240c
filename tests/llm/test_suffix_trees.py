from collections import defaultdict
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortframe.llm import batches, routing, suffix_trees
from cohortframe.llm.suffix_trees import SuffixBatch, remove_repeats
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


def brute_force_dedup(texts, width):
    seen_ngrams = set()
    for words in map(split_words, texts):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(width)
        }
        seen_ngrams.update(ngrams)
        yield len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def brute_force_repeats(texts, ids, width, depth):
    """Match each n-gram to its first occurrence and merge touching matches, skipping those below `depth` that extend left."""
    first_occurrences = {}
    for doc_id, words in zip(ids, map(split_words, texts)):
        covered = defaultdict(set)
        for start in range(len(words)):
            prev_word = words[start - 1] if start else doc_id
            for end in range(start + width, min(start + depth, len(words)) + 1):
                source_id, source_start, source_prev_word = (
                    first_occurrences.setdefault(
                        tuple(words[start:end]), (doc_id, start, prev_word)
                    )
                )
                if source_id < doc_id and (
                    prev_word != source_prev_word or end - start == depth
                ):
                    covered[source_id, source_start - start].update(range(start, end))
        yield sorted(
            (
                start,
                next(end for end in count(start) if end not in positions),
                source_id,
                start + offset,
            )
            for (source_id, offset), positions in covered.items()
            for start in positions
            if start - 1 not in positions
        )


def repeats(result):
    return [list(map(tuple, row["repeats"])) for row in collect_sorted_by_id(result)]


def outcome(result):
    return [
        (row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in collect_sorted_by_id(result)
    ]


def generate_overlapping_texts(seed):
    """Generate texts with edited excerpts of one passage, a shared line, internal repetition and exact duplicates."""
    rng = Random(seed)
    passage = generate_words(rng, 120)
    shared_line = generate_text(rng, 14)
    texts = []
    for _ in range(60):
        excerpt = passage[rng.randrange(100) :][: rng.randint(11, 60)]
        excerpt[rng.randrange(len(excerpt))] = rng.choice(("edit", "Edit"))
        texts.append(
            f"{generate_text(rng, rng.randrange(4))} {' '.join(excerpt)}\n{shared_line * (rng.random() < 0.5)}"
        )
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS,
        "x " * 13,
        "x " * 300,
        f"{generate_text(rng, 20)} " * 3,
    ]
    return rng.sample(texts, len(texts))


def test_maximal_nodes_match_brute_force_maximal_repeats():
    rng = Random(12)
    texts = [rng.choices("ab", k=25) for _ in range(6)]
    occurrences = {"doc_id": range(6), "start": [0] * 6, "copied": [-1] * 6}
    segments = pa.record_batch(
        occurrences | {"text": [" ".join(text) for text in texts]}
    )
    (suffixes,), actual = (
        SuffixBatch.of_stretches(segments, min_words=3, depth=26),
        set(),
    )
    for depth, leaves, sizes in suffixes.maximal_nodes(3):
        for node in np.split(leaves, np.cumsum(sizes))[:-1]:
            actual.add(
                (depth, frozenset(zip(suffixes.doc_ids[node], suffixes.starts[node])))
            )

    occurrences = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(25):
            for end in range(start + 3, 26):
                occurrences[tuple(text[start:end])].append(
                    (doc_id, start, [doc_id, *text][start], [*text, doc_id][end])
                )
    assert actual == {
        (len(repeat), frozenset(match[:2] for match in matches))
        for repeat, matches in occurrences.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
    }


@pytest.mark.parametrize(
    ("most", "width", "extra_depth"),
    [(250_000, 13, 3), (150, 13, 30), (8, 13, 0), (60, 2, 1)],
)
def test_dedup_matches_brute_force_across_group_size_limits(
    spark, monkeypatch, most, width, extra_depth
):
    monkeypatch.setattr(suffix_trees, "MOST_GROUP_SUFFIXES", most)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2000)
    original_subtree_spans = suffix_trees._subtree_spans

    def bounded_subtree_spans(blocks, route):
        if sum(blocks["n_suffixes"].to_pylist()) > most:
            raise MemoryError("a group is too large")
        return original_subtree_spans(blocks, route)

    monkeypatch.setattr(suffix_trees, "_subtree_spans", bounded_subtree_spans)
    texts = generate_overlapping_texts(most)
    ids = [(i - 30) * 2**56 for i in range(len(texts))]
    result = remove_repeats(
        table(spark, zip(ids, texts), DOCUMENTS_SCHEMA), width, extra_depth
    )
    assert outcome(result) == list(brute_force_dedup(texts, width))
    assert repeats(result) == list(
        brute_force_repeats(texts, ids, width, width + extra_depth)
    )


def test_long_repeat_is_reported_as_single_span_in_excerpts_and_duplicates(spark):
    words = [f"word{i}" for i in range(900)]
    excerpt_words = ["new", *words[100:700], "other", *words[:14]]
    texts = [words, excerpt_words, ["one", "more", *excerpt_words], words]
    assert repeats(remove_repeats(documents(spark, map(" ".join, texts)))) == [
        [],
        [(1, 601, 0, 100), (602, 616, 0, 0)],
        [(2, 18, 1, 0), (3, 603, 0, 100), (588, 618, 1, 586), (604, 618, 0, 0)],
        [(0, 900, 0, 0)],
    ]


def test_removes_repeat_tail_after_passage_too_frequent_for_one_subtree(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_trees, "MOST_GROUP_SUFFIXES", 40)
    passage = " ".join(f"word{i}" for i in range(13))
    # Each prefix appears twice so that the passage occurs in 60 distinct repeated segments.
    texts = [f"opening{i} {passage}" for i in range(60)] * 2
    tails = [" ".join([f"tail{i}"] * (1 + i % 3)) for i in range(9)]
    texts += [f"opening{i} {passage} {tail}" for i, tail in enumerate(tails * 2)]
    result = remove_repeats(documents(spark, texts))
    assert outcome(result) == list(brute_force_dedup(texts, 13))
    assert repeats(result) == list(brute_force_repeats(texts, count(), 13, 16))


def test_dedup_matches_brute_force_when_task_count_exceeds_session_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortframe.llm.repeat_sieve.BUCKET_TEXT_BYTES", 2000)
    monkeypatch.setattr("cohortframe.llm.documents.GROUPS_PER_TASK", 1)
    monkeypatch.setattr(suffix_trees, "MOST_GROUP_SUFFIXES", 450)
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    texts = generate_overlapping_texts(1)
    assert outcome(remove_repeats(documents(spark, texts))) == list(
        brute_force_dedup(texts, 13)
    )


def test_long_texts_are_scanned_without_truncation(spark):
    words = generate_words(Random(13), 150_000)
    texts = [
        " ".join(words[-13:]),
        " ".join(words),
        " ".join(["new", *words[5:90_000], "new", *words[:50]]),
    ]
    assert outcome(remove_repeats(documents(spark, texts))) == list(
        brute_force_dedup(texts, 13)
    )


def test_preserves_whitespace_and_handles_edge_case_ids_and_empty_input(spark):
    actual = collect_sorted_by_id(
        remove_repeats(documents(spark, ["b c d", "a\n\tb  c d\né", None]), min_words=3)
    )
    assert [(row["text"], list(map(tuple, row["removed"]))) for row in actual] == [
        ("b c d", []),
        ("a\n\t\né", [(1, 4)]),
        ("", []),
    ]
    assert outcome(
        remove_repeats(make_edge_case_id_docs(spark, "b c d"), min_words=3)
    ) == [(3, 0, ["b", "c", "d"]), (3, 3, [])]
    assert remove_repeats(documents(spark, [])).count() == 0
