"""Score texts for toxicity using fuzzy lexicon matches and their context.

Levenshtein automata are intersected with the lexicon trie to find words within a few edits of a term. Each match gets
an abuse probability based on its term, its spelling and its context window: quotation marks and reporting verbs lower
the probability, and direct address raises it. A text is toxic if any of its matches is abusive. The lexicon and the
weights are learned from document-level labels, and scoring requires no shuffle.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.documents import labelled_sample
from cohortframe.llm.toxic_lexicon import N_FOLDS, Lexicon, Tokens, learn_lexicon
from cohortframe.scaling.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

WINDOW_WORDS = 5

# Cue words that indicate how a nearby term is used, in English, German, French and Spanish.
CONTEXT_CUES = {
    "reported": (
        "said says wrote writes called calling quoted reported word term insult slur sagte schrieb nannte wort "
        "begriff beleidigung dit écrit traité mot terme insulte dijo escribió llamó palabra término insulto"
    ).split(),
    "negated": "not never nobody isn aren nicht nie kein keine pas jamais nunca nadie".split(),
    "addressed": "you your yourself u ur dich dein deine ihr tu toi vous tú eres usted".split(),
}

# Gaussian prior (mean, standard deviation) on the log-odds weight of each match feature.
PRIORS = {
    "constant": (-5.0, 3.0),
    "strength": (9.0, 3.0),
    "impurity": (-4.0, 3.0),
    "edits": (-1.0, 0.5),
    "harmless_uses": (-6.0, 2.0),
    "harmless_neighbours": (-1.0, 1.0),
    "other_terms": (0.0, 1.0),
    "length": (0.0, 0.5),
    "quoted": (-4.5, 1.0),
    "reported": (-2.5, 1.0),
    "negated": (-1.0, 1.0),
    "addressed": (1.0, 1.0),
}
# Gaussian prior on the log hazard of a text with no matches being toxic.
_BASE_HAZARD_PRIOR = (-4.0, 1.0)

# A straight double quote after a digit means inches, and a single quote inside a word is an apostrophe. Each
# alternative stops at the next possible opening quote, so matching takes linear time regardless of quotation length.
_QUOTATION_PATTERN = re.compile(
    r'"(?<![0-9]")[^"\n]*+"|“[^“”\n]*+”|„[^„“\n]*+“|«[^«»\n]*+»'
    r"|‘(?:[^‘’\n]++|\b’\b)*+’|'(?<!\w')(?:[^'\n]++|\b'\b)*+'(?!\w)|^>.*",
    re.MULTILINE,
)
_QUOTE_PREFILTER_PATTERN = "[\"“«‘'>]"
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, one weight per feature in ``PRIORS``, and the base hazard for a text with no matches."""

    lexicon: Lexicon
    weights: np.ndarray
    base_hazard: float


class Matches(NamedTuple):
    """Lexicon matches in a batch of texts: row index, token index within the batch, term index and feature values."""

    rows: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    features: dict[str, np.ndarray]

    @property
    def matrix(self) -> np.ndarray:
        return np.column_stack([self.features[name] for name in PRIORS]).astype(
            np.float64
        )


def find_matches(texts: pa.Array, tokens: Tokens, lexicon: Lexicon) -> Matches:
    """Find exact and fuzzy lexicon matches. Each word is assigned its closest term, with ties broken by strength."""
    neighbours = lexicon.trie.neighbours(tokens.spellings)
    order = np.lexsort(
        (
            neighbours.terms,
            -lexicon.strengths[neighbours.terms],
            neighbours.distances,
            neighbours.words,
        )
    )
    best = order[batches.run_offsets(neighbours.words[order])[:-1]]
    best_by_code = np.full(len(tokens.spellings), -1)
    best_by_code[neighbours.words[best]] = best

    positions = np.flatnonzero(best_by_code[tokens.codes] >= 0)
    bounds = tokens.words.bounds
    codes = tokens.codes[positions]
    rows = np.searchsorted(bounds, positions, "right") - 1
    terms = neighbours.terms[best_by_code[codes]]
    edits = neighbours.distances[best_by_code[codes]]
    exact_strength = lexicon.strengths[terms] * (edits == 0)
    first_indices = np.unique(rows << 32 | codes, return_index=True)[1]
    total_strength = np.bincount(
        rows[first_indices], exact_strength[first_indices], len(texts)
    )
    features = {
        "constant": np.ones(len(positions)),
        "strength": lexicon.strengths[terms],
        "impurity": lexicon.impurities[terms],
        "edits": edits,
        "harmless_uses": (edits > 0)
        * np.log1p(lexicon.harmless_uses(tokens.spellings)[codes]),
        "harmless_neighbours": (edits > 0)
        * np.log1p(lexicon.n_harmless_neighbours[terms]),
        "other_terms": np.log1p(np.maximum(total_strength[rows] - exact_strength, 0)),
        "length": np.log(np.diff(bounds)[rows] / 100),
        "quoted": _is_quoted(
            texts, rows, tokens.words.code_points(tokens.words.starts[positions])
        ),
    }
    window_offsets = np.delete(np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1), WINDOW_WORDS)
    window = tokens.codes[
        np.clip(
            positions[:, None] + window_offsets,
            bounds[rows, None],
            bounds[rows + 1, None] - 1,
        )
    ]
    for name, cues in CONTEXT_CUES.items():
        is_cue = pc.is_in(tokens.spellings, pa.array(cues, pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        features[name] = is_cue[window].any(axis=1)
    return Matches(rows, positions, terms, features)


def _is_quoted(texts: pa.Array, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each code point offset is between quotation marks on its line, or on a block quote line."""
    is_quoted = np.zeros(len(rows), bool)
    has_quote_char = (
        pc.match_substring_regex(texts, _QUOTE_PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    for row, row_slice in batches.iter_runs(rows):
        if has_quote_char[row]:
            quote_bounds = [
                offset
                for quotation in _QUOTATION_PATTERN.finditer(texts[row].as_py())
                for offset in quotation.span()
            ]
            is_quoted[row_slice] = (
                np.searchsorted(quote_bounds, starts[row_slice], "right") % 2 == 1
            )
    return is_quoted


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Iterable[str] = (),
    most_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    max_terms: int = 1_000,
    max_matches: int = 300_000,
) -> ToxicityModel:
    """Train on a sample of at most ``most_documents`` distinct labelled texts, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Values other than 0 and 1 are ignored, and a document labelled with
    both is treated as toxic. The lexicon contains the given ``terms`` plus up to ``max_terms`` learned terms. The
    weights are fitted on up to ``max_matches`` out-of-fold matches (each fold is matched against the lexicon learned
    from the other folds) to avoid overfitting to words that correlate with the labels by chance. Texts are never
    collected to the driver. With no labels, the given terms are scored using the ``PRIORS``.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with temporary_tables():
        sample = labelled_sample(
            docs, doc_labels, most_documents, max_bytes
        ).withColumns(
            {
                "text": F.make_valid_utf8("text"),
                "fold": F.pmod(F.hash("draw"), F.lit(N_FOLDS)),
            }
        )
        sample = materialize(sample)
        lexicon, fold_lexicons = learn_lexicon(sample, terms, max_terms)
        matches = (
            _compute_out_of_fold_matches(sample, fold_lexicons)
            .orderBy("draw", "features")
            .limit(max_matches)
            .toArrow()
        )
        sample_labels = sample.select("draw", "toxic").toArrow().sort_by("draw")
    if len(matches) == max_matches:
        before_cutoff = pc.field("draw") < matches["draw"][-1]
        matches = matches.filter(before_cutoff)
        sample_labels = sample_labels.filter(before_cutoff)
    if not lexicon.terms:
        log.warning(
            "no word marks the toxic documents, so every text gets the same toxicity"
        )
    features = pc.list_flatten(matches["features"]).to_numpy().reshape(-1, len(PRIORS))
    rows = np.searchsorted(sample_labels["draw"].to_numpy(), matches["draw"].to_numpy())
    weights, base_hazard = fit_weights(
        features, rows, matches["n"].to_numpy(), sample_labels["toxic"].to_numpy()
    )
    return ToxicityModel(lexicon, weights, base_hazard)


def _compute_out_of_fold_matches(
    sample: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Return each distinct ``features`` vector and its match count ``n`` per sampled text, keyed by ``draw``."""

    def extract_features(
        incoming: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(incoming):
            for fold, lexicon in enumerate(fold_lexicons):
                held_out = chunk.filter(pc.equal(chunk["fold"], fold))
                matches = find_matches(
                    held_out["text"], Tokens.of(held_out["text"]), lexicon
                )
                keys = batches.combine_hashes(
                    [matches.rows, *matches.matrix.view(np.uint64).T]
                )
                _, first_indices, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                bounds = np.arange(len(first_indices) + 1, dtype=np.int32) * len(PRIORS)
                features = pa.ListArray.from_arrays(
                    bounds, matches.matrix[first_indices].ravel()
                )
                yield pa.record_batch(
                    {
                        "draw": held_out["draw"].take(matches.rows[first_indices]),
                        "features": features,
                        "n": counts,
                    }
                )

    return sample.mapInArrow(
        extract_features, "draw double, features array<double>, n long"
    )


def fit_weights(
    features: np.ndarray, rows: np.ndarray, counts: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute MAP estimates of the weights and base hazard from document-level labels using Fisher scoring.

    Row ``i`` of ``features`` represents ``counts[i]`` matches in text ``rows[i]``. A text's hazard is the base hazard
    plus the sum of the softplus of each match's log-odds, and its probability of being clean is exp(-hazard).
    """
    prior_mean, prior_std = np.array([*PRIORS.values(), _BASE_HAZARD_PRIOR]).T

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, counts * values, len(is_toxic))

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        hazards = np.exp(params[-1]) + sum_by_text(
            np.logaddexp(0, features @ params[:-1])
        )
        neg_log_likelihood = np.where(
            is_toxic, -np.log(-np.expm1(-hazards)), hazards
        ).sum()
        return (
            neg_log_likelihood + (((params - prior_mean) / prior_std) ** 2).sum() / 2,
            hazards,
        )

    params = prior_mean
    for _ in range(_MAX_ITERATIONS):
        loss, hazards = evaluate(params)
        abuse_probs, clean_odds = _sigmoid(features @ params[:-1]), np.exp(
            -hazards
        ) / -np.expm1(-hazards)
        weight_partials = [sum_by_text(abuse_probs * column) for column in features.T]
        jacobian = np.column_stack(
            [*weight_partials, np.full(len(is_toxic), np.exp(params[-1]))]
        )
        gradient = (
            np.where(is_toxic, -clean_odds, 1) @ jacobian
            + (params - prior_mean) / prior_std**2
        )
        step = np.linalg.solve(
            (jacobian.T * clean_odds) @ jacobian + np.diag(prior_std**-2), gradient
        )
        if gradient @ step < 1e-6:
            break
        step /= max(1, np.abs(step).max())
        while evaluate(params - step)[0] > loss - gradient @ step / 4 + 1e-9:
            step /= 2
        params = params - step
    else:
        log.warning(
            "the toxicity weights had not settled after %d steps", _MAX_ITERATIONS
        )
    return params[:-1], float(np.exp(params[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and the ``matches`` in text order for each input row.

    Each match has ``start`` and ``end`` code point offsets, the matched ``term``, the edit distance ``edits``, an
    ``is_quoted`` flag and an ``abuse`` probability. Null or empty texts have no matches and get the baseline score.
    Duplicate rows and rows with a null id are each scored separately. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """

    def score_batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(model.lexicon.terms, pa.string())
        for chunk in batches.chunks(incoming):
            tokens = Tokens.of(chunk["text"])
            matches = find_matches(chunk["text"], tokens, model.lexicon)
            words = tokens.words
            log_odds = matches.matrix @ model.weights
            hazards = model.base_hazard + np.bincount(
                matches.rows, np.logaddexp(0, log_odds), len(chunk)
            )
            start, end = words.code_points(
                np.stack([words.starts[matches.places], words.ends[matches.places]])
            )
            match_structs = batches.build_struct_array(
                start=start,
                end=end,
                term=terms.take(matches.terms),
                edits=matches.features["edits"],
                is_quoted=matches.features["quoted"],
                abuse=_sigmoid(log_odds),
            )
            matches_by_doc = batches.build_list_array(
                matches.rows, len(chunk), match_structs
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": -np.expm1(-hazards),
                    "matches": matches_by_doc,
                }
            )

    match_schema = (
        "start long, end long, term string, edits long, is_quoted boolean, abuse double"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        score_batches,
        f"doc_id long, score double, matches array<struct<{match_schema}>>",
    )
