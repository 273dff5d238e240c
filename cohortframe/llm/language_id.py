"""Word-level language identification with a linear-chain conditional random field.

Training needs only document-level labels: code-switched examples are synthesized by splicing runs of words from the
documents. Each word's features are its affixes, its character n-grams and the languages whose lexicon contains it.
Learned transitions let unambiguous words disambiguate their neighbours, and forward-backward gives per-word
probabilities. Inference requires no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.crf import LinearChainCRF, SequenceBatch, SharedFeatures, fit_crf
from cohortframe.llm.documents import balanced_sample

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_LETTER_BYTES = batches.build_byte_mask(rb"[A-Za-z\x80-\xFF]")
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 15
_RUNS_PER_TEXT = 3
_TRAIN_BATCH_SIZE = 150


@dataclass(frozen=True)
class _Tokens:
    """Words containing at least one letter, dictionary-encoded as ``codes`` into the lowercase ``spellings``."""

    words: TokenizedTexts
    spellings: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = TokenizedTexts.of(batches.encode_utf8(texts), _LETTER_BYTES).lowered()
        raw_vocabulary, codes = words.encoded()
        vocabulary = pc.utf8_lower(raw_vocabulary.view(pa.large_string()))
        has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )[codes]
        return cls(words.where(has_letter), vocabulary, codes[has_letter])


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words``, each with a hash of the set of ``languages`` in which it is frequent."""

    words: pa.Array
    languages: np.ndarray

    def features(self, vocabulary: pa.Array, codes: np.ndarray) -> list[SharedFeatures]:
        """Extract affix, n-gram and lexicon features for words given as ``codes`` into ``vocabulary``."""
        code_points = np.frombuffer(
            b"".join(batches.encode_utf8(vocabulary)).decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(vocabulary).to_numpy()
        bounds = batches.offsets(lengths)
        char_to_word = batches.owners(bounds)
        word_ids = []
        hashes = []
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            ngrams = batches.window_hashes(code_points, n)
            eligible_words = np.flatnonzero(lengths >= n)
            template_starts = [bounds[eligible_words], bounds[eligible_words + 1] - n]
            if n <= _MAX_NGRAM_LENGTH:
                template_starts.append(batches.window_starts(bounds, n))
            for template_id, starts in enumerate(template_starts):
                word_ids.append(char_to_word[starts])
                hashes.append(
                    batches.combine_hashes([np.array([template_id]), ngrams[starts]])
                )
        entries = (
            pc.index_in(vocabulary, self.words).fill_null(len(self.words)).to_numpy()
        )
        lexical = SharedFeatures.of_columns(
            codes, 1, [entries, np.append(self.languages, np.uint64(0))[entries]]
        )
        return [
            SharedFeatures(
                codes,
                np.concatenate([*word_ids, lexical.owners]),
                np.concatenate([*hashes, lexical.hashes]),
            )
        ]


@dataclass(frozen=True)
class LanguageModel:
    """The model fitted by ``train_language_model``. It uses about 1 MB per language."""

    languages: list[str]
    lexicon: Lexicon
    chain: LinearChainCRF


def train_language_model(
    labelled: DataFrame,
    most_documents: int = 5000,
    most_bytes: int = 2 << 20,
    seed: int = 0,
    most_languages: int = 1000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample capped at ``most_documents`` and ``most_bytes``.

    Every language, however rare, gets an equal share of both limits, and duplicate texts count once. If the limits
    cannot fit one text per language, a warning lists the omitted languages. Rows with a null language or no letters
    are ignored. Without training data, the model labels every text as undetermined. Every task holds a copy of the
    model (about 1 MB per language), so more than ``most_languages`` distinct labels raises an error.
    """
    valid_docs = labelled.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample, omitted_languages = balanced_sample(
        valid_docs, "lang", most_documents, most_bytes, most_languages
    )
    if omitted_languages:
        log.warning(
            "languages that do not fit the sample will never be predicted: %s",
            ", ".join(omitted_languages),
        )
    sample = (
        sample.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("draw")
    )

    languages, doc_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    tokens = _Tokens.of(sample["text"])
    labels = np.repeat(doc_labels, np.diff(tokens.words.bounds))
    lexicon = _build_lexicon(tokens, labels)
    examples = []
    for indices, bounds in _generate_code_switched_batches(
        tokens.words.bounds, np.random.default_rng(seed)
    ):
        vocab_ids, codes = np.unique(tokens.codes[indices], return_inverse=True)
        examples.append(
            (
                SequenceBatch(
                    bounds, lexicon.features(tokens.spellings.take(vocab_ids), codes)
                ),
                labels[indices],
            )
        )
    n_epochs = max(2, 40 // max(1, len(examples)))
    crf = fit_crf(examples, max(1, len(languages)), n_epochs, rate=0.1)
    return LanguageModel(list(languages), lexicon, crf)


def _build_lexicon(tokens: _Tokens, labels: np.ndarray) -> Lexicon:
    pairs, counts = np.unique(
        tokens.codes.astype(np.int64) << 32 | labels, return_counts=True
    )
    pairs = pairs[counts >= _MIN_LEXICON_COUNT]
    group_starts = batches.run_offsets(pairs >> 32)[:-1]
    language_hashes = np.add.reduceat(
        batches.combine_hashes([pairs.astype(np.int32) + 1]), group_starts
    )
    return Lexicon(tokens.spellings.take(pairs[group_starts] >> 32), language_hashes)


def _generate_code_switched_batches(
    bounds: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of synthetic code-switched texts as token indices and text boundary offsets."""
    run_bounds = np.union1d(
        bounds, np.flatnonzero(rng.random(bounds[-1]) < 1 / _MEAN_RUN_WORDS)
    )
    runs = rng.permutation(len(run_bounds) - 1)
    runs_per_batch = _RUNS_PER_TEXT * _TRAIN_BATCH_SIZE
    for start in range(0, len(runs), runs_per_batch):
        batch_runs = runs[start : start + runs_per_batch]
        lengths = np.diff(run_bounds)[batch_runs]
        text_lengths = np.add.reduceat(
            lengths, np.arange(0, len(batch_runs), _RUNS_PER_TEXT)
        )
        yield batches.concat_ranges(run_bounds[batch_runs], lengths), batches.offsets(
            text_lengths
        )


def _predict_batch(docs: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    tokens = _Tokens.of(
        docs["text"] if model.languages else pa.nulls(len(docs), pa.string())
    )
    words = tokens.words
    label_names = pa.array([*model.languages, UNDETERMINED])
    bounds = words.bounds
    rows = batches.owners(bounds)
    n_words = np.diff(bounds)
    probabilities = model.chain.marginals(
        SequenceBatch(bounds, model.lexicon.features(tokens.spellings, tokens.codes))
    )
    expected_counts = np.column_stack(
        [np.bincount(rows, column, len(docs)) for column in probabilities.T]
    )

    labels = probabilities.argmax(axis=1)
    runs = batches.run_offsets(rows.astype(np.int64) << 32 | labels)
    starts, ends = np.split(
        words.code_points(np.append(words.starts[runs[:-1]], words.ends[runs[1:] - 1])),
        2,
    )
    spans = batches.build_struct_array(
        start=starts, end=ends, lang=label_names.take(labels[runs[:-1]])
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "lang_pred": label_names.take(
                np.where(
                    n_words > 0, expected_counts.argmax(axis=1), len(model.languages)
                )
            ),
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(n_words, 1), 1.0
            ),
            "spans": batches.build_list_array(rows[runs[:-1]], len(docs), spans),
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, dominant language ``lang_pred``, its ``score`` and the per-language ``spans``.

    The score is the expected fraction of words in the dominant language, and ties go to the name that sorts first.
    Spans are zero-based, end-exclusive code point offsets. Null text or text without letters is labelled ``und`` with
    a score of 0 and no spans. Duplicate rows and rows with a null id each get their own result. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    # Use smaller chunks for more languages, since a task holds several values per word and language.
    chunk_bytes = batches.CHUNK_BYTES * 3 // max(4, len(model.languages))

    def predict_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _predict_batch(chunk, model)
            for chunk in batches.chunks(record_batches, chunk_bytes)
        )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).mapInArrow(predict_partition, schema)
