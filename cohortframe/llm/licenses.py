"""Detect license notices anywhere in a document, using only built-in DataFrame functions.

A notice is much shorter than its document, so their MinHash signatures would almost never collide. Texts are therefore
split into overlapping windows, templates are split into fragments that fit within the window overlap, and the two are
compared with MinHash LSH. The number of bands is derived from the minimum similarity of a true match. Candidates are
verified by exact containment of the template's shingles. Only text sections with a candidate match are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.expressions import with_optimizer_barrier
from cohortframe.llm.documents import one_based_range
from cohortframe.llm.license_notices import NOTICES
from cohortframe.scaling.sizes import create_literal_df

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 12
WINDOW_STRIDE = 8
SECTION_WORDS = 2048

# A run of this many consecutive shingles is fully contained in at least one window, regardless of its offset.
_FRAGMENT_SHINGLES = WINDOW_SHINGLES - WINDOW_STRIDE + 1


def compute_num_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the fewest LSH bands whose false negative rate at this Jaccard similarity is <= ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


def match_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    rows_per_band: int = 1,
    most_template_words: int = 100_000,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment`` among its notices.

    Text is tokenized into lowercase alphanumeric words, so line breaks, comment markers and punctuation are ignored.
    A notice matches if a window contains at least ``min_containment`` of one of its fragments and the surrounding
    section (about 2,000 words) contains at least that fraction of all its three-word shingles. The false negative rate
    for such matches is at most ``miss_probability``. Related licenses share most of their wording, so a match is
    dropped if a better match contains all of its shingles. Null and empty texts match nothing. Rows with the same ID,
    including null, are treated as one document.

    Raises ``ValueError`` if a notice has fewer than three words, or if the notices exceed ``most_template_words`` in
    total, since their LSH index is broadcast at about 2 KB per word.
    """
    rows = [
        {"license": name, "text": text}
        for name, texts in notices.items()
        for text in texts
    ]
    templates = (
        create_literal_df(docs.sparkSession, rows, "license: string, text: string")
        .select(
            "license",
            F.xxhash64("license", "text").alias("template"),
            _tokenize(F.col("text")).alias("words"),
        )
        .select(
            "license",
            "template",
            with_optimizer_barrier(_build_shingles(F.col("words"))).alias("shingles"),
        )
    )
    fragments = _pieces(templates, min_containment)
    max_template_length, min_similarity = _compute_template_stats(
        templates, fragments, most_template_words
    )
    n_bands = compute_num_bands(min_similarity, rows_per_band, miss_probability)

    lsh_index = _explode_band_keys(
        fragments,
        [F.get("piece", i) for i in range(_FRAGMENT_SHINGLES)],
        n_bands,
        rows_per_band,
    )
    hashes = [F.col(f"shingle_{i}") for i in range(WINDOW_SHINGLES)]
    collisions = _explode_band_keys(
        _build_windows(docs, max_template_length), hashes, n_bands, rows_per_band
    ).join(F.broadcast(lsh_index), "key")
    contains_fragment = F.size(F.array_intersect("piece", F.array(*hashes))) >= F.col(
        "n_needed"
    )
    candidates = (
        collisions.where(contains_fragment)
        .select("doc_id", "template", "section")
        .distinct()
    )

    shingles = F.array_distinct("shingles")
    template_matches = (
        candidates.join(F.broadcast(templates), "template")
        .withColumn("words", with_optimizer_barrier(F.split("section", " ")))
        .withColumn(
            "found",
            with_optimizer_barrier(
                F.array_intersect(shingles, _build_shingles(F.col("words")))
            ),
        )
        .withColumn("containment", F.size("found") / F.size(shingles))
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "template")
        .agg(F.max(F.struct("containment", "found", "license")).alias("match"))
    )
    doc_matches = template_matches.groupBy("doc_id").agg(
        F.collect_list("match").alias("matches")
    )
    maximal_matches = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: _subsumes(other, match)),
    )
    by_license = doc_matches.select("doc_id", F.inline(maximal_matches)).groupBy(
        "doc_id", "license"
    )
    return by_license.agg(F.max("containment").alias("containment"))


def _subsumes(other: Column, match: Column) -> Column:
    """Check whether ``other`` is a better match for a different license and contains every shingle of ``match``.

    Matches are ranked by containment, with ties broken by the number of matched shingles.
    """

    def sort_key(candidate: Column) -> Column:
        return F.struct(
            candidate["containment"].alias("containment"),
            F.size(candidate["found"]).alias("length"),
        )

    is_superset = F.size(F.array_except(match["found"], other["found"])) == 0
    return (
        (other["license"] != match["license"])
        & (sort_key(other) > sort_key(match))
        & is_superset
    )


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, **options: float
) -> DataFrame:
    """Return one row per distinct ``doc_id`` with its ``matches`` from ``match_licenses``, sorted by license name.

    Documents with no matches get an empty array. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    match = F.struct("license", "containment").alias("match")
    matches = match_licenses(docs, notices, **options).select("doc_id", match)
    combined = matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )


def _tokenize(text: Column) -> Column:
    return with_optimizer_barrier(
        F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9\p{L}\p{N}]+"), 0)
    )


def _build_shingles(words: Column) -> Column:
    starts = one_based_range(F.size(words) - (SHINGLE_WORDS - 1))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, SHINGLE_WORDS))
    )


def _explode_start_offsets(n_items: Column, stride: int) -> Column:
    """Generate one row per offset in ``range(0, n_items, stride)``."""
    return F.explode(
        F.when(n_items > 0, F.sequence(F.lit(0), n_items - 1, F.lit(stride)))
    )


def _pieces(templates: DataFrame, min_containment: float) -> DataFrame:
    """Split each template into non-overlapping fragments of shingle hashes.

    A text that contains a given fraction of a template contains at least that fraction of one of its fragments.
    """
    fragment = F.slice("shingles", F.col("start") + 1, _FRAGMENT_SHINGLES)
    hashes = F.array_distinct(
        F.transform(fragment, lambda shingle: F.xxhash64(F.split(shingle, " ")))
    )
    return (
        templates.withColumn(
            "start", _explode_start_offsets(F.size("shingles"), _FRAGMENT_SHINGLES)
        )
        .select("template", with_optimizer_barrier(hashes).alias("piece"))
        .withColumn("n_needed", F.ceil(F.round(F.size("piece") * min_containment, 9)))
    )


def _compute_template_stats(
    templates: DataFrame, fragments: DataFrame, max_words: int
) -> tuple[int, float]:
    """Return the longest template's word count and the minimum Jaccard similarity of a fragment-window match."""
    length = F.size("shingles")
    min_length, max_length, total_length = templates.agg(
        F.min(length), F.max(length), F.sum(length)
    ).first()
    if not min_length:
        raise ValueError(
            f"give at least one notice, and at least {SHINGLE_WORDS} words in each"
        )
    if total_length > max_words:
        raise ValueError(
            f"the notices have over {max_words} words; scan for them in several calls"
        )
    similarity = F.col("n_needed") / (
        WINDOW_SHINGLES + F.size("piece") - F.col("n_needed")
    )
    return max_length + SHINGLE_WORDS - 1, fragments.agg(F.min(similarity)).first()[0]


def _build_windows(docs: DataFrame, max_template_length: int) -> DataFrame:
    """Return one row per sliding window, with its shingle hashes and enclosing ``section``.

    Sections overlap by twice the length of the longest template.
    """
    section = F.slice(
        "words", F.col("start") + 1, SECTION_WORDS + 2 * max_template_length
    )
    sections = (
        docs.select("doc_id", _tokenize(F.col("text")).alias("words"))
        .withColumn("start", _explode_start_offsets(F.size("words"), SECTION_WORDS))
        .select("doc_id", with_optimizer_barrier(section).alias("words"))
        .withColumn("section", with_optimizer_barrier(F.concat_ws(" ", "words")))
    )

    def hash_shingle(position: int) -> Column:
        words = (
            F.get("words", F.col("start") + (position + offset))
            for offset in range(SHINGLE_WORDS)
        )
        return F.xxhash64(*words).alias(f"shingle_{position}")

    starts = _explode_start_offsets(
        F.size("words") - (SHINGLE_WORDS - 1), WINDOW_STRIDE
    )
    return sections.withColumn("start", starts).select(
        "doc_id", "section", *map(hash_shingle, range(WINDOW_SHINGLES))
    )


def _explode_band_keys(
    df: DataFrame, hashes: Sequence[Column], n_bands: int, rows_per_band: int
) -> DataFrame:
    """Explode each row into one row per LSH band, with that band of its MinHash signature hashed into ``key``.

    Using one row per band keeps the MinHash computation in codegen; a higher-order array function would be interpreted.
    """

    def min_hash(row: int) -> Column:
        salted = (value.bitwiseXOR(F.col("seed")).bitwiseXOR(row) for value in hashes)
        return F.least(
            *(F.when(value.isNotNull(), F.xxhash64(value)) for value in salted)
        )

    seeds = F.array(*(F.xxhash64(F.lit(band)) for band in range(n_bands)))
    key = F.xxhash64(*map(min_hash, range(rows_per_band)))
    return df.withColumn("seed", F.explode(seeds)).withColumn("key", key).drop("seed")
