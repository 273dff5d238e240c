"""Learn a lexicon of terms that indicate toxicity, along with harmless words that are spelled similarly."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.levenshtein import MAX_TERM_LENGTH, MAX_EDIT_DISTANCE, LexiconTrie
from cohortframe.scaling.scratch import materialize

N_FOLDS = 5
HARMLESS_WORDS_PER_TERM = 200

# Minimum term lengths for allowing one and two edits. Shorter terms would match too many harmless words.
EDIT_LENGTH_THRESHOLDS = (5, 8)

# Term selection thresholds: toxic document frequency, lift in the odds of toxicity, and log-likelihood ratio.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 5.0
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
# About one word in a million reaches this log-likelihood ratio by chance.
_STRONG_LOG_LIKELIHOOD_RATIO = 14.0

# Digits and a few symbols replace letters in obfuscated spellings, so they count as word characters.
_WORD_BYTES = batches.build_byte_mask(rb"[0-9A-Za-z@$*\x80-\xFF]")
# UTF-8 prefixes and byte lengths of Latin-1 symbols, general and CJK punctuation, and emoji.
_SYMBOL_LENGTH_BY_PREFIX = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}
# Final bytes of the invisible characters in those ranges (soft hyphen, zero-width characters), which don't split words.
_INVISIBLE_CHAR_BYTES = {b"\xc2": b"\xad", b"\xe2\x80": b"\x8b\x8c\x8d\x8e\x8f"}

# Invisible characters, combining accents, ligatures, and circled, full-width or mathematical letters.
_OBFUSCATION_CHAR_PATTERN = r"[\p{Cf}\x{300}-\x{36F}\x{24B6}-\x{24E9}\x{FB00}-\x{FB06}\x{FF10}-\x{FF5A}\x{1D400}-\x{1D7FF}]"
_OBFUSCATION_PREFILTER_PATTERN = "|".join(
    [_OBFUSCATION_CHAR_PATTERN, *(3 * letter for letter in ascii_lowercase)]
)


def normalize_spellings(words: pa.Array) -> pa.Array:
    """Lowercase words and undo obfuscations that a small edit distance would not cover.

    Removes invisible characters, converts styled letters to plain ones, and collapses runs of three or more of the
    same letter (a-z) to one. Leading and trailing asterisks are treated as emphasis and stripped.
    """

    def deobfuscate(word: str) -> str:
        visible = "".join(char for char in word if unicodedata.category(char) != "Cf")
        return re.sub(
            r"([a-z])\1{2,}+", r"\1", unicodedata.normalize("NFKC", visible).lower()
        )

    lowercased = pc.utf8_lower(words)
    maybe_obfuscated = pc.match_substring_regex(
        lowercased, _OBFUSCATION_PREFILTER_PATTERN
    )
    normalized = pa.array(
        map(deobfuscate, lowercased.filter(maybe_obfuscated).to_pylist()),
        lowercased.type,
    )
    return pc.utf8_trim(
        pc.replace_with_mask(lowercased, maybe_obfuscated, normalized), "*"
    )


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, dictionary-encoded as ``codes`` into the distinct ``spellings`` from ``normalize_spellings``."""

    words: TokenizedTexts
    spellings: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize on whitespace and punctuation. The texts must be valid UTF-8."""
        texts = batches.encode_utf8(texts)
        data = b"\n".join([*texts, b""])
        buffer = np.frombuffer(data, np.uint8).copy()
        for prefix, length in _SYMBOL_LENGTH_BY_PREFIX.items():
            starts = np.flatnonzero(buffer == prefix[0])
            starts = starts[buffer[starts + len(prefix) - 1] == prefix[-1]]
            starts = starts[
                ~np.isin(
                    buffer[starts + length - 1],
                    list(_INVISIBLE_CHAR_BYTES.get(prefix, b"")),
                )
            ]
            buffer[starts[:, None] + np.arange(length)] = ord(" ")
        tokenized = TokenizedTexts.of([buffer.tobytes()], _WORD_BYTES)
        words = replace(
            tokenized,
            data=data,
            text_starts=batches.offsets([len(text) + 1 for text in texts]),
        )
        vocabulary, codes = words.encoded()
        encoded = normalize_spellings(
            vocabulary.view(pa.large_string())
        ).dictionary_encode()
        return cls(words, encoded.dictionary, encoded.indices.to_numpy()[codes])


class Term(NamedTuple):
    """A lexicon term.

    ``evidence`` is the log-likelihood ratio that the word indicates toxicity. ``impurity`` is the fraction of texts
    containing the word that are clean.
    """

    word: str
    evidence: float = np.inf
    impurity: float = 0.0

    @property
    def strength(self) -> float:
        """Confidence in the term, rising from 0 towards 1 as the evidence grows."""
        return (1 + _STRONG_LOG_LIKELIHOOD_RATIO / self.evidence) ** -2

    @property
    def edits(self) -> int:
        """Maximum edit distance for a match. Terms that may have been selected by chance require an exact match."""
        return (
            sum(len(self.word) >= n for n in EDIT_LENGTH_THRESHOLDS)
            if self.evidence >= _STRONG_LOG_LIKELIHOOD_RATIO
            else 0
        )


class Lexicon:
    """Toxic terms, plus similarly spelled harmless words and their document frequencies in clean texts."""

    def __init__(
        self, terms: Iterable[Term], harmless_counts: Mapping[str, int]
    ) -> None:
        terms = list({term.word: term for term in sorted(terms)}.values())
        self.terms = [term.word for term in terms]
        self.trie = LexiconTrie(self.terms, [term.edits for term in terms])
        self.strengths, self.impurities = (
            np.array([(term.strength, term.impurity) for term in terms])
            .reshape(-1, 2)
            .T
        )
        self._harmless = pa.array(list(harmless_counts), pa.large_string())
        self._uses = np.array([*harmless_counts.values(), 0])
        neighbours = self.trie.neighbours(self._harmless)
        self.n_harmless_neighbours = np.bincount(
            neighbours.terms[neighbours.distances > 0], minlength=len(terms)
        )

    def harmless_uses(self, spellings: pa.Array) -> np.ndarray:
        """Return the number of clean texts containing each word, or 0 if the word is not similar to any term."""
        return self._uses[
            pc.index_in(spellings, self._harmless).fill_null(-1).to_numpy()
        ]


def learn_lexicon(
    sample: DataFrame, seed_words: Iterable[str], max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Learn a lexicon from a materialized sample with ``text``, ``toxic`` and ``fold`` columns.

    Returns the lexicon for the full sample and, for each fold, a lexicon learned with that fold held out.
    """
    seed_terms = list(
        map(
            Term,
            normalize_spellings(pa.array(list(seed_words), pa.string())).to_pylist(),
        )
    )
    doc_freqs = materialize(_count_document_frequencies(sample))
    toxic_counts = F.col("n_toxic")
    clean_counts = F.col("n_clean")
    toxic_rate = (
        doc_freqs.agg(
            (F.sum(toxic_counts[0]) + 1)
            / (F.sum(toxic_counts[0] + clean_counts[0]) + 2)
        ).first()[0]
        or 0.5
    )
    evidence = F.zip_with(
        toxic_counts,
        clean_counts,
        lambda n_toxic, n_clean: _log_likelihood_ratio(n_toxic, n_clean, toxic_rate),
    )
    candidates = (
        doc_freqs.where(
            (toxic_counts[0] >= _MIN_TOXIC_TEXTS)
            & (F.length("word") <= MAX_TERM_LENGTH)
        )
        .withColumn("evidence", evidence)
        .where(F.array_max("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.array_max("evidence").desc(), "word")
        .take((N_FOLDS + 1) * max_terms)
    )

    def select_terms(split: int) -> list[Term]:
        learned_terms = (
            Term(
                word,
                log_ratios[split],
                n_clean[split] / (n_toxic[split] + n_clean[split]),
            )
            for word, n_toxic, n_clean, log_ratios in candidates
            if log_ratios[split] >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        return (
            seed_terms
            + sorted(learned_terms, key=lambda term: (-term.evidence, term.word))[
                :max_terms
            ]
        )

    terms_by_split = [select_terms(split) for split in range(N_FOLDS + 1)]
    combined = Lexicon((term for terms in terms_by_split for term in terms), {})
    fuzzy_matches = _filter_fuzzy_matches(
        doc_freqs.where(clean_counts[0] > 0).select("word", "n_clean"), combined.trie
    )
    harmless = (
        fuzzy_matches.orderBy(clean_counts[0].desc(), "word")
        .limit(HARMLESS_WORDS_PER_TERM * len(combined.terms))
        .toArrow()
    )
    words = harmless["word"].to_pylist()
    counts = harmless["n_clean"].to_pylist()
    full_lexicon, *fold_lexicons = (
        Lexicon(terms, {word: n[split] for word, n in zip(words, counts) if n[split]})
        for split, terms in enumerate(terms_by_split)
    )
    return full_lexicon, fold_lexicons


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the toxic and clean texts that contain each ``word``.

    ``n_toxic`` and ``n_clean`` are arrays: the total count, followed by the count with each fold held out.
    """
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
    ]

    def count_words(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(incoming):
            tokens = Tokens.of(chunk["text"])
            word_row_keys = np.sort(
                tokens.codes.astype(np.int64) * len(chunk)
                + batches.owners(tokens.words.bounds)
            )
            codes, rows = np.divmod(
                word_row_keys[batches.run_offsets(word_row_keys)[:-1]], len(chunk)
            )
            col_indices = (
                chunk["toxic"].to_numpy(zero_copy_only=False) * N_FOLDS
                + chunk["fold"].to_numpy()
            )
            counts = np.bincount(
                codes * len(count_cols) + col_indices[rows],
                minlength=len(tokens.spellings) * len(count_cols),
            )
            columns = dict(
                zip(count_cols, counts.astype(np.int32).reshape(-1, len(count_cols)).T)
            )
            yield pa.record_batch(
                {"word": tokens.spellings.cast(pa.string()), **columns}
            )

    def sum_by_split(label: str) -> Column:
        fold_counts = [F.sum(f"{label}_{fold}") for fold in range(N_FOLDS)]
        return F.array(
            sum(fold_counts), *(sum(fold_counts) - held_out for held_out in fold_counts)
        ).alias(f"n_{label}")

    partial_counts = sample.mapInArrow(
        count_words, ", ".join(["word string", *(f"{name} int" for name in count_cols)])
    )
    can_match = F.length("word").between(1, MAX_TERM_LENGTH + MAX_EDIT_DISTANCE)
    return (
        partial_counts.where(can_match)
        .groupBy("word")
        .agg(sum_by_split("toxic"), sum_by_split("clean"))
    )


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, toxic_rate: float
) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against the rate over all words.

    Words that fail the document frequency or lift threshold get 0.
    """

    def class_contribution(n: Column, expected_rate: float) -> Column:
        return F.when(
            n > 0, n * F.log(n / (n_toxic + n_clean) / expected_rate)
        ).otherwise(0.0)

    is_candidate = (n_toxic >= _MIN_TOXIC_TEXTS) & (
        n_toxic / toxic_rate > _MIN_LIFT * n_clean / (1 - toxic_rate)
    )
    return F.when(
        is_candidate,
        class_contribution(n_toxic, toxic_rate)
        + class_contribution(n_clean, 1 - toxic_rate),
    ).otherwise(0.0)


def _filter_fuzzy_matches(words: DataFrame, trie: LexiconTrie) -> DataFrame:
    def filter_batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(trie.neighbours(batch["word"]).words))
            for batch in incoming
        )

    return words.mapInArrow(filter_batches, words.schema)
