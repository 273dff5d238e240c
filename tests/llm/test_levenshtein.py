"""Test the Levenshtein automata against the standard dynamic-programming edit distance."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortframe.llm import levenshtein
from cohortframe.llm.levenshtein import MAX_TERM_LENGTH, LexiconTrie


def distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def assert_equals_brute_force(terms, words):
    actual = LexiconTrie(list(terms), list(terms.values())).neighbours(
        pa.array(words, pa.string())
    )
    pairs = (
        (w, t, distance(word, term), terms[term])
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    )
    assert list(zip(*actual)) == [
        (w, t, edits) for w, t, edits, max_edits in pairs if edits <= max_edits
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab😀", min_size=3, max_size=8), st.integers(0, 2), max_size=12
    ),
    st.lists(st.text("ab😀\0é", max_size=10), max_size=30),
)
def test_random_lexicons_match_brute_force(terms, words):
    assert_equals_brute_force(terms, words)


def test_all_two_edit_variants_match_brute_force_in_small_batches(monkeypatch):
    monkeypatch.setattr(levenshtein, "_PAIRS_AT_ONCE", 500)

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + middle + tail[skip:]
            for head, tail in splits
            for middle, skip in (("x", 0), ("x", 1), ("", 1))
        }

    words = sorted(
        {
            second_edit
            for first_edit in generate_edits("blockhead")
            for second_edit in generate_edits(first_edit)
        }
    )
    assert_equals_brute_force(
        {"blockhead": 2, "blockade": 1, "block": 0, "b": 0},
        [*words, "b", "xxxblockhead"],
    )


def test_terms_and_words_at_and_above_max_term_length():
    term = ("abc" * 30)[:MAX_TERM_LENGTH]
    assert_equals_brute_force(
        {term: 2},
        [term, f"x{term}x", f"{term}xxx", term[2:], term * 2, term + "a" * 64],
    )
    with pytest.raises(ValueError):
        LexiconTrie([term + "a"], [0])
