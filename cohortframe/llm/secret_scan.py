"""Detect credentials in text using regex patterns, plus a linear-chain conditional random field (CRF) for the rest.

The CRF assigns each token a BIO tag (begin, inside or outside a secret) using Viterbi decoding. Its features cover the
token's shape, the neighbouring tokens and the document type. It is trained on synthetic credentials injected into a
sample of the corpus, so it learns the corpus's normal vocabulary without needing real secrets. Scanning requires no
shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.crf import LinearChainCRF, SequenceBatch, SharedFeatures, fit_crf
from cohortframe.llm.documents import bounded_sample
from cohortframe.llm.secret_examples import Example, generate_training_examples

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED_KIND = "tagged"
SECRET_KINDS = (*SECRET_PATTERNS, TAGGED_KIND)
MIN_TAGGED_LENGTH = 6

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_TOKEN_BYTES = batches.build_byte_mask(rb"[0-9A-Za-z+/_\x80-\xFF-]")
_PUNCTUATION_BYTES = batches.build_byte_mask(rb"[!-*,.:-@\[-^`{-~]")
_CODE_PUNCTUATION_BYTES = np.frombuffer(
    batches.build_byte_mask(rb"""[=:;"'{}]"""), bool
)
_VOWEL_BYTES = np.frombuffer(batches.build_byte_mask(rb"[AEIOUaeiou_]"), bool)
_CUE_PATTERN = r"(?i)pass|pwd|secret|token|key|auth|credential|bearer"
_CUE_WINDOW = 5
_LOWER_CASE_BITS = np.uint64(0x2020202020202020)
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1, 2)
_LENGTH_BIN_EDGES = (2, 4, 6, 8, 12, 16, 20, 28, 36, 37, 48, 64, 65)
_TRAIN_BATCH_SIZE = 100

# One bit per character class: lowercase hex letters, other lowercase letters, uppercase letters, digits, base64
# symbols, underscore or hyphen, and non-ASCII.
_CHAR_CLASS_BITS = sum(
    np.frombuffer(batches.build_byte_mask(pattern), np.uint8) << bit
    for bit, pattern in enumerate(
        (
            rb"[a-f]",
            rb"[g-z]",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[+/]",
            rb"[_-]",
            rb"[\x80-\xFF]",
        )
    )
)


def _compute_token_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Pack each token's character classes, length bin, class transition rate and low-vowel flag into an integer.

    Each punctuation character gets its own shape.
    """
    data, offsets = batches.flatten_bytes(vocabulary)
    classes = _CHAR_CLASS_BITS[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    coarse_classes = np.where(classes & 0b1000011, 1, classes)
    cum_transitions = batches.offsets(coarse_classes[1:] != coarse_classes[:-1])
    transition_rate = (
        6 * (cum_transitions[offsets[1:] - 1] - cum_transitions[starts]) // lengths
    )
    length_bins = np.searchsorted(_LENGTH_BIN_EDGES, lengths, "right")
    has_few_vowels = (
        4 * np.add.reduceat(_VOWEL_BYTES[data], starts, dtype=np.int64) < lengths
    )
    shapes = (
        length_bins << 16
        | has_few_vowels << 12
        | transition_rate << 8
        | np.bitwise_or.reduceat(classes, starts)
    )
    return np.where(classes[starts] == 0, -data[starts].astype(np.int64), shapes)


def _featurize_tokens(tokens: TokenizedTexts) -> SequenceBatch:
    """Build the lexical, neighbour and context features for each token."""
    vocabulary, token_ids = tokens.encoded()
    rows = batches.owners(tokens.bounds)
    padding_id = len(vocabulary)
    # Append a padding token for positions past either end of a text.
    shapes = np.append(_compute_token_shapes(vocabulary), 0)
    leading_bytes = np.append(batches.prefix_as_uint64(vocabulary), np.uint64(0))
    is_cue = np.append(
        pc.match_substring_regex(vocabulary, _CUE_PATTERN).to_numpy(
            zero_copy_only=False
        ),
        False,
    )
    lowercased = leading_bytes | _LOWER_CASE_BITS
    # Provider-issued tokens are long and start with a three-letter provider prefix.
    prefixes = leading_bytes << np.uint64(40) | (
        shapes >> 16 > _LENGTH_BIN_EDGES.index(20)
    )
    features = [
        SharedFeatures.of_columns(
            token_ids, 0, [shapes, shapes & 0xFFFF, shapes >> 8, lowercased, prefixes]
        )
    ]

    for offset in _NEIGHBOUR_OFFSETS:
        neighbour_ids = np.where(
            np.roll(rows, -offset) == rows, np.roll(token_ids, -offset), padding_id
        )
        neighbour_ids[slice(None, -offset) if offset < 0 else slice(-offset, None)] = (
            padding_id
        )
        features.append(
            SharedFeatures.of_columns(
                neighbour_ids, len(features), [shapes, lowercased, is_cue]
            )
        )

    unique_shapes, shape_ids = np.unique(shapes, return_inverse=True)
    for context, cardinality in _iter_context_features(tokens, is_cue[token_ids]):
        cross_ids = shape_ids[token_ids] * cardinality + context
        crosses = unique_shapes[:, None] * cardinality + np.arange(cardinality)
        features.append(
            SharedFeatures.of_columns(
                cross_ids,
                len(features),
                [crosses.ravel(), crosses.ravel() % cardinality],
            )
        )
    return SequenceBatch(tokens.bounds, features)


def _iter_context_features(
    tokens: TokenizedTexts, is_cue: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (values, cardinality) for each feature crossed with token shape: preceding cue, spacing, document type."""
    bounds = tokens.bounds
    data = np.frombuffer(tokens.data, np.uint8)
    rows = batches.owners(bounds)
    cum_cues = batches.offsets(is_cue)
    yield cum_cues[:-1] > cum_cues[
        np.maximum(np.arange(len(tokens)) - _CUE_WINDOW, bounds[rows])
    ], 2

    def classify_spacing(adjacent_bytes: np.ndarray) -> np.ndarray:
        return (adjacent_bytes > ord(" ")) + 2 * (adjacent_bytes == ord("\n"))

    yield classify_spacing(data[tokens.starts - 1]) + 3 * classify_spacing(
        data[tokens.ends]
    ), 9

    def compute_token_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(bounds) - 1) / np.maximum(
            np.diff(bounds), 1
        )

    # Unlike prose, config files have dense code punctuation and short lines.
    punctuation_ratio = compute_token_ratio(
        _CODE_PUNCTUATION_BYTES[data[tokens.starts]]
    )
    newline_ratio = compute_token_ratio(data[tokens.ends] == ord("\n"))
    yield (
        np.searchsorted((0.02, 0.15), punctuation_ratio) + 3 * (newline_ratio > 0.1)
    )[rows], 6


def _build_training_batch(
    examples: Sequence[Example],
) -> tuple[SequenceBatch, np.ndarray]:
    texts = [
        "".join(segment for segment, _ in example).encode() for example in examples
    ]
    byte_labels = [
        b"".join(
            bytes([is_secret]) * len(segment.encode()) for segment, is_secret in example
        )
        for example in examples
    ]
    tokens = TokenizedTexts.of(texts, _TOKEN_BYTES, _PUNCTUATION_BYTES)
    is_secret = np.frombuffer(b"\0".join([*byte_labels, b""]), bool)
    tags = np.where(
        is_secret[tokens.starts],
        np.where(is_secret[tokens.starts - 1], _INSIDE, _BEGIN),
        _OUTSIDE,
    )
    return _featurize_tokens(tokens), tags


def train_secret_tagger(
    docs: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 1 << 20,
    n_examples: int = 5000,
    seed: int = 0,
) -> LinearChainCRF:
    """Train the tagger on synthetic credentials injected into a sample of the ``text`` column.

    The sample is capped at ``max_documents`` and ``max_bytes``, and regex matches are removed from it first. An empty
    DataFrame still produces a tagger.
    """
    sample_df = bounded_sample(docs.select("text"), max_documents, max_bytes)
    combined_pattern = "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
    cleaned_df = sample_df.select(
        "draw", F.regexp_replace(F.make_valid_utf8("text"), combined_pattern, "")
    )
    examples = list(
        generate_training_examples(
            [text for _, text in sorted(cleaned_df.collect())], n_examples, seed
        )
    )
    training_batches = [
        _build_training_batch(examples[start : start + _TRAIN_BATCH_SIZE])
        for start in range(0, n_examples, _TRAIN_BATCH_SIZE)
    ]
    tagger = fit_crf(training_batches, n_labels=3, n_epochs=3, rate=0.3)
    # Forbid the invalid outside-to-inside transition, which training only makes unlikely.
    tagger.transitions[_OUTSIDE, _INSIDE] = -1e4
    return tagger


def _find_secret_spans(texts: pa.Array, tagger: LinearChainCRF) -> pa.Array:
    """Return the secret spans in each text, sorted by start offset and then by kind."""
    detections = set()
    for kind_id, (pattern, min_length) in enumerate(SECRET_PATTERNS.values()):
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).fill_null(False)
        ).tolist():
            spans = (
                match.span(1)
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
            )
            detections.update(
                (row, start, kind_id, end)
                for start, end in spans
                if end - start >= min_length
            )
    regex_spans = {(row, start, end) for row, start, _, end in detections}

    tokens = TokenizedTexts.of(
        batches.encode_utf8(texts), _TOKEN_BYTES, _PUNCTUATION_BYTES
    )
    tags = tagger.viterbi(_featurize_tokens(tokens))
    secret_indices = np.flatnonzero(tags != _OUTSIDE)
    rows = batches.owners(tokens.bounds)[secret_indices]
    is_span_start = (
        (tags[secret_indices] == _BEGIN)
        | (np.diff(secret_indices, prepend=-2) > 1)
        | (np.diff(rows, prepend=-1) > 0)
    )
    span_bounds = tokens.code_points(
        np.append(
            tokens.starts[secret_indices[is_span_start]],
            tokens.ends[secret_indices[np.roll(is_span_start, -1)]],
        )
    )
    tagged_spans = set(
        zip(
            rows[is_span_start].tolist(),
            *(offsets.tolist() for offsets in np.split(span_bounds, 2)),
        )
    )
    new_spans = (
        (row, start, end)
        for row, start, end in tagged_spans - regex_spans
        if end - start >= MIN_TAGGED_LENGTH
    )
    detections.update(
        (row, start, SECRET_KINDS.index(TAGGED_KIND), end)
        for row, start, end in new_spans
    )

    rows, starts, kind_ids, ends = (
        np.array(sorted(detections), np.int64).reshape(-1, 4).T
    )
    spans = batches.build_struct_array(
        kind=pa.array(SECRET_KINDS).take(kind_ids), start=starts, end=ends
    )
    return batches.build_list_array(rows, len(texts), spans)


def find_secrets(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    Spans are sorted by start and then in ``SECRET_KINDS`` order. Offsets are zero-based code points with an exclusive
    end, and the span of an assignment covers only its value. Each pattern's matches are leftmost and non-overlapping,
    but spans of different kinds may overlap. The tagger only adds spans, skipping exact duplicates of a regex span and
    spans shorter than ``MIN_TAGGED_LENGTH``. Ties between tags are broken in the order outside, begin, inside.

    Null or empty texts have no spans. Duplicate rows and rows with a null id each produce their own result. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    spans = _apply_chunked_udf(
        partial(_find_secret_spans, tagger=tagger),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, tagger: LinearChainCRF, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null texts and texts without secrets are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        spans = _find_secret_spans(texts, tagger)
        results = [None] * len(texts)
        for row in np.flatnonzero(spans.value_lengths()).tolist():
            _, *span_bounds = spans[row].values.flatten()
            text, (starts, ends) = texts[row].as_py(), batches.merge_intervals(
                *map(np.asarray, span_bounds)
            )
            results[row] = placeholder.join(
                text[begin:stop] for begin, stop in zip([0, *ends], [*starts, None])
            )
        return pa.array(results, pa.string())

    return docs.withColumn(
        "text", F.coalesce(_apply_chunked_udf(redact_chunk, "string"), "text")
    )


def _apply_chunked_udf(
    scan_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``scan_fn`` to the ``text`` column as an Arrow UDF, in chunks of bounded size."""

    @F.arrow_udf(result_type)
    def scan_batch(texts: pa.Array) -> pa.Array:
        chunks = batches.chunks(
            [pa.record_batch({"text": texts})], batches.CHUNK_BYTES // 2
        )
        return pa.concat_arrays([scan_fn(chunk["text"]) for chunk in chunks])

    return scan_batch(F.make_valid_utf8("text"))
