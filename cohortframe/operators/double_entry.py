"""Detect sheets that a lab entered twice, using an exact similarity join on Hamming distance.

If two sheets differ in at most ``MAX_DIFFERING_ITEMS`` items and the items are partitioned into one more block than
that, at least one block is identical in both (pigeonhole principle). Only sheets that share a block are compared. An
oversized bucket is split by partitioning the items outside its block in the same way, which also loses no pairs.
Identical sheets are deduplicated into one pattern, and a tiled join distributes any remaining skew across many tasks.

Each sheet is packed into nine 64-bit words with four bits per item, so blocking and comparison are bitwise operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import null_if_missing
from cohortframe.functions.expressions import constant
from cohortframe.functions.scores import row_sum
from cohortframe.functions.statistics import varies
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.instruments import BATTERY, ITEM_COLUMNS
from cohortframe.operators.sheets import parse_sheets
from cohortframe.scaling.joins import lookup_join, stored_lookup_join, tiled_join
from cohortframe.scaling.scratch import materialize

MAX_DIFFERING_ITEMS = 3
MIN_ANSWERS = 100
CROWDED_BUCKET = 200

_N_BLOCKS = MAX_DIFFERING_ITEMS + 1
_MAX_SPLITS = 3
_MISSING_CODE = 15
_ITEMS_PER_WORD = 16
_N_WORDS = -(-len(ITEM_COLUMNS) // _ITEMS_PER_WORD)


def find_double_entries(responses: DataFrame) -> DataFrame:
    """Return all pairs of sufficiently complete same-lab sheets differing in at most ``MAX_DIFFERING_ITEMS`` items."""
    sheets = _pack_sheets(responses)
    pattern_pairs = materialize(_find_similar_patterns(sheets))
    matched_patterns = pattern_pairs.select(
        F.explode(F.array("pattern_a", "pattern_b")).alias("pattern")
    ).distinct()
    pattern_sheets = sheets.select("pattern", "response_id", ID_COLUMN)
    pattern_sheets = materialize(
        stored_lookup_join(
            pattern_sheets, matched_patterns, ["pattern"], "left_semi"
        ).distinct()
    )
    with_side_a = materialize(
        tiled_join(pattern_pairs, _add_side_suffix(pattern_sheets, "a"), ["pattern_a"])
    )
    pairs = tiled_join(
        with_side_a, _add_side_suffix(pattern_sheets, "b"), ["pattern_b"]
    )
    response_id_a = F.col("response_id_a")
    response_id_b = F.col("response_id_b")
    return pairs.where(
        (F.col("pattern_a") != F.col("pattern_b")) | (response_id_a < response_id_b)
    ).select(
        F.least(response_id_a, response_id_b).alias("response_a"),
        F.greatest(response_id_a, response_id_b).alias("response_b"),
        "lab",
        "n_different",
        F.coalesce(
            F.col(f"{ID_COLUMN}_a") == F.col(f"{ID_COLUMN}_b"), F.lit(False)
        ).alias("same_participant"),
    )


def _add_side_suffix(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"{name}_{side}" for name in df.columns)
    )


def _pack_sheets(responses: DataFrame) -> DataFrame:
    """Return eligible sheets with their bit-packed ``words`` and a 128-bit hash of lab and answers as ``pattern``.

    A single-digit answer is encoded as itself, a missing one as 15, and any other number is hashed to 10-14. That hash
    is lossy, so only sheets with such a number also keep their exact ``answers``, with missing values as NaN.
    """

    def encode_answer(answer: Column) -> Column:
        fallback_code = F.when(answer.isNull(), _MISSING_CODE).otherwise(
            10 + F.pmod(F.xxhash64(answer), F.lit(5))
        )
        return F.coalesce(digit_codes[answer], fallback_code)

    digit_codes = F.map_from_arrays(
        *(
            constant(list(range(10)), f"array<{dtype}>")
            for dtype in ("double", "bigint")
        )
    )
    shifted_codes = [
        f"shiftleft(codes[{item}], {item % _ITEMS_PER_WORD * 4})"
        for item in range(len(ITEM_COLUMNS))
    ]
    words = (
        " | ".join(shifted_codes[word * _ITEMS_PER_WORD :][:_ITEMS_PER_WORD])
        for word in range(_N_WORDS)
    )
    answers = F.concat(*(instrument.answers_column for instrument in BATTERY))
    answered_codes = F.array_remove("codes", _MISSING_CODE)
    exact_answers = F.transform(
        answers, lambda answer: F.coalesce(answer, F.lit(float("nan")))
    )
    parsed = parse_sheets(
        responses.dropna(subset="lab"), BATTERY, ["response_id", "lab", ID_COLUMN]
    )
    packed = parsed.withColumn("codes", F.transform(answers, encode_answer)).select(
        "response_id",
        "lab",
        null_if_missing(F.col(ID_COLUMN)).alias(ID_COLUMN),
        F.array(*map(F.expr, words)).alias("words"),
        F.when(F.array_max(answered_codes) >= 10, exact_answers).alias("answers"),
        F.size(answered_codes).alias("n_answers"),
    )
    pattern = F.array(
        *(F.xxhash64(F.lit(seed), "lab", "words", "answers") for seed in range(2))
    )
    return materialize(packed.withColumn("pattern", pattern)).where(
        F.col("n_answers") >= MIN_ANSWERS
    )


def _build_bitmask(items: Iterable[int]) -> list[int]:
    """Return a bitmask, as signed 64-bit words, with all bits of the given items set."""
    mask_bytes = sum(0xF << 4 * item for item in items).to_bytes(8 * _N_WORDS, "little")
    return [
        int.from_bytes(mask_bytes[8 * word :][:8], "little", signed=True)
        for word in range(_N_WORDS)
    ]


def _block_masks() -> Column:
    """Return bitmasks of the items that must match within a bucket, one per block tree node in breadth-first order."""
    block_items: list[list[int]] = [[]]
    for parent in range(sum(_N_BLOCKS**depth for depth in range(_MAX_SPLITS))):
        remaining_items = [
            item for item in range(len(ITEM_COLUMNS)) if item not in block_items[parent]
        ]
        block_items += [
            block_items[parent] + remaining_items[block::_N_BLOCKS]
            for block in range(_N_BLOCKS)
        ]
    return constant(
        [_build_bitmask(items) for items in block_items], "array<array<bigint>>"
    )


def _split_buckets(patterns: DataFrame) -> DataFrame:
    """Assign each pattern to one bucket per child of its ``block``, and drop singleton buckets."""
    child_blocks = F.sequence(
        F.col("block") * _N_BLOCKS + 1, F.col("block") * _N_BLOCKS + _N_BLOCKS
    )
    masked_words = ", ".join(
        f"words[{word}] & mask[{word}]" for word in range(_N_WORDS)
    )
    bucketed = (
        patterns.select(
            "pattern", "lab", "words", "answers", F.explode(child_blocks).alias("block")
        )
        .withColumn("mask", F.get(_block_masks(), "block"))
        .withColumn("bucket", F.expr(f"xxhash64(lab, block, {masked_words})"))
        .drop("mask")
    )
    shared_buckets = bucketed.groupBy("bucket").count().where(F.col("count") > 1)
    return materialize(lookup_join(bucketed, shared_buckets, ["bucket"], "inner"))


def _hamming_distance() -> Column:
    """Return the number of items that differ between sides ``a`` and ``b`` of a pair."""
    xor_words = (f"(words_a[{word}] ^ words_b[{word}])" for word in range(_N_WORDS))
    low_bit_mask = int("1" * _ITEMS_PER_WORD, 16)
    code_distance = F.expr(
        row_sum(
            f"bit_count(({x} | {x} >> 1 | {x} >> 2 | {x} >> 3) & {low_bit_mask})"
            for x in xor_words
        )
    )
    exact_distance = F.array_size(
        F.array_remove(F.zip_with("answers_a", "answers_b", lambda a, b: a == b), True)
    )
    return F.coalesce(
        F.when(code_distance <= MAX_DIFFERING_ITEMS, exact_distance), code_distance
    )


def _find_similar_patterns(sheets: DataFrame) -> DataFrame:
    """Return pattern pairs within ``MAX_DIFFERING_ITEMS``. A pattern shared by several sheets pairs with itself."""
    has_duplicates = varies("response_id").alias("has_twins")
    patterns = materialize(
        sheets.groupBy("pattern", "lab", "words", "answers").agg(has_duplicates)
    )
    is_oversized = F.col("count") > CROWDED_BUCKET
    buckets = [_split_buckets(patterns.withColumn("block", F.lit(0)))]
    while len(buckets) < _MAX_SPLITS and not buckets[-1].where(is_oversized).isEmpty():
        buckets[-1:] = [
            buckets[-1].where(~is_oversized),
            _split_buckets(buckets[-1].where(is_oversized)),
        ]
    bucketed = reduce(lambda acc, df: acc.unionByName(df), buckets).drop(
        "block", "count"
    )
    candidates = tiled_join(
        *(_add_side_suffix(bucketed, side, "bucket", "lab") for side in "ab"),
        ["bucket", "lab"],
    )
    similar_pairs = (
        candidates.where(F.col("pattern_a") < F.col("pattern_b"))
        .select(
            "pattern_a", "pattern_b", "lab", _hamming_distance().alias("n_different")
        )
        .where(F.col("n_different") <= MAX_DIFFERING_ITEMS)
    )
    return similar_pairs.distinct().union(
        patterns.where("has_twins").select("pattern", "pattern", "lab", F.lit(0))
    )
