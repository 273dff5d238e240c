"""Find the lexicon terms within a few edits of many words at once, inside tasks.

Each word has a Levenshtein automaton, held as one bit mask per number of edits (Wu and Manber 1992): bit i is set if
the letters read so far are that many edits from the word's first i letters. The automata read the lexicon's trie level
by level, and a pair of word and node is dropped as soon as no state is left.

Near the root, every node is within two edits of every word. But a match cannot spend all its edits in both halves of a
term (Mihov and Schulz 2004). So the trie is read forwards with one edit held back for the second half, and a trie of
the reversed terms is read backwards with no edit in that half. Between them they find every match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortframe.llm import batches

MAX_EDIT_DISTANCE = 2

# A word's states must fit 64 bits, and a word may be longer than its term by the edits.
MAX_TERM_LENGTH = 63 - MAX_EDIT_DISTANCE

_PAIRS_AT_ONCE = 2 << 20
_ONE = np.uint64(1)


class FuzzyMatches(NamedTuple):
    """Pairs of a word and a term, by their numbers, with the edit distance between them."""

    words: np.ndarray
    terms: np.ndarray
    distances: np.ndarray


class LexiconTrie:
    """Distinct terms, each with the number of insertions, deletions and substitutions of code points that it bears."""

    def __init__(self, terms: Sequence[str], edits: Sequence[int]) -> None:
        if not all(
            0 <= most <= MAX_EDIT_DISTANCE and most < len(term) <= MAX_TERM_LENGTH
            for term, most in zip(terms, edits)
        ):
            raise ValueError(
                f"a term has at most {MAX_TERM_LENGTH} letters, and fewer edits, {MAX_EDIT_DISTANCE} at most"
            )
        forwards, backwards = [], []
        for number, (term, most) in enumerate(zip(terms, edits)):
            n_last = len(term) // 2
            n_first = (len(term) + 1) // 2
            forwards.append(
                (number, term, [max(most - 1, 0)] * n_first + [most] * n_last)
            )
            if most:
                backwards.append((number, term[::-1], [0] * n_last + [most] * n_first))
        self._forwards = _Trie(forwards)
        self._backwards = _Trie(backwards)

    def neighbours(self, words: pa.Array) -> FuzzyMatches:
        """Every pair of a word and a term that is within that term's edits, in the order of their numbers."""
        found = [
            *self._forwards.neighbours(words),
            *self._backwards.neighbours(pc.utf8_reverse(words)),
        ]
        pairs = np.hstack([np.zeros((3, 0), np.int64), *map(np.stack, found)])
        return FuzzyMatches(
            *pairs[:, np.unique(pairs[0] << 32 | pairs[1], return_index=True)[1]]
        )


class _Trie:
    """A trie in flat arrays, from each term's number, its letters and the edits that may be spent up to each letter.

    Nodes are numbered level by level, so a node's children are a range.
    """

    def __init__(self, entries: Sequence[tuple[int, str, list[int]]]) -> None:
        prefixes = {
            "",
            *(
                term[: place + 1]
                for _, term, _ in entries
                for place in range(len(term))
            ),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self._alphabet, self._letters = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._children = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._widest_level = np.bincount(list(map(len, nodes))).max()
        self._term_at = np.full(len(nodes), -1)
        self._edits_of_term, self._edits_so_far = np.zeros((2, len(nodes)), np.int64)
        # Bit n says that a word of n letters could match a term below the node.
        self._lengths_below = np.zeros(len(nodes), np.uint64)
        for number, term, edits in entries:
            path = [nodes[term[:length]] for length in range(len(term) + 1)]
            self._term_at[path[-1]], self._edits_of_term[path[-1]] = number, edits[-1]
            self._edits_so_far[path] = np.maximum(self._edits_so_far[path], [0, *edits])
            self._lengths_below[path] |= np.uint64(
                ((2 << 2 * edits[-1]) - 1) << (len(term) - edits[-1])
            )

    def neighbours(self, words: pa.Array) -> Iterator[FuzzyMatches]:
        lengths = pc.utf8_length(words).to_numpy().astype(np.uint64)
        possible = np.flatnonzero(
            (lengths < 64)
            & ((self._lengths_below[0] >> (lengths % np.uint64(64))) & _ONE)
        )
        n_at_once = max(
            1, _PAIRS_AT_ONCE // max(self._widest_level, len(self._alphabet))
        )
        for start in range(0, len(possible), n_at_once):
            some = possible[start : start + n_at_once]
            yield from (
                pairs._replace(words=some[pairs.words])
                for pairs in self._intersect(words.take(some))
            )

    def _places_of_letters(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Per word and letter of the alphabet, a mask with bit i set if the word's i-th letter, from 1, is that one."""
        code_points = np.frombuffer(
            b"".join(batches.encode_utf8(words)).decode().encode("utf-32-le"), np.uint32
        )
        letters = np.searchsorted(self._alphabet, code_points) % len(self._alphabet)
        bits = _ONE << batches.concat_ranges(
            np.ones(len(words), np.int64), lengths
        ).astype(np.uint64)
        cells = batches.owners(batches.offsets(lengths)) * len(self._alphabet) + letters
        masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        np.add.at(masks.ravel(), cells, bits * (self._alphabet[letters] == code_points))
        return masks

    def _intersect(self, words: pa.Array) -> Iterator[FuzzyMatches]:
        lengths = pc.utf8_length(words).to_numpy()
        places = self._places_of_letters(words, lengths)
        accepting = _ONE << lengths.astype(np.uint64)
        word, node, in_word = (
            np.arange(len(words)),
            np.zeros(len(words), np.int64),
            accepting | (accepting - _ONE),
        )
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDIT_DISTANCE + 1)
        ]
        while len(word):
            n_children = self._children[node + 1] - self._children[node]
            pair, node = np.repeat(
                np.arange(len(word)), n_children
            ), batches.concat_ranges(self._children[node], n_children)
            fitting = np.flatnonzero(self._lengths_below[node] & accepting[word[pair]])
            pair, word, node = pair[fitting], word[pair[fitting]], node[fitting]
            states = _advance_automata(
                [masks[pair] for masks in states], places[word, self._letters[node]]
            )
            alive = np.flatnonzero(
                np.choose(self._edits_so_far[node], states) & in_word[word]
            )
            word, node, states = (
                word[alive],
                node[alive],
                [masks[alive] for masks in states],
            )

            ends = np.flatnonzero(self._term_at[node] >= 0)
            distances = sum(
                (masks[ends] & accepting[word[ends]]) == 0 for masks in states
            )
            is_near = distances <= self._edits_of_term[node[ends]]
            yield FuzzyMatches(
                word[ends[is_near]],
                self._term_at[node[ends[is_near]]],
                distances[is_near],
            )


def _advance_automata(states: list[np.ndarray], places: np.ndarray) -> list[np.ndarray]:
    """The automata after a letter that stands at these places of their words."""
    after = [(states[0] << _ONE) & places]
    for fewer_edits, same_edits in zip(states, states[1:]):
        edited = fewer_edits | after[-1]
        after.append(((same_edits << _ONE) & places) | edited | (edited << _ONE))
    return after
