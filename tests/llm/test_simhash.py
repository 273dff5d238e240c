from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortframe.llm import simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
    generate_words,
    table,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(codes, distance):
    """Return the smallest index in each code's connected component, using all-pairs Hamming distances."""
    is_close = np.bitwise_count(codes[:, None] ^ codes) <= distance
    roots = np.arange(len(codes))
    while not np.array_equal(
        new_roots := np.where(is_close, roots, len(codes)).min(axis=1), roots
    ):
        roots = new_roots
    return roots.tolist()


def generate_clustered_codes(seed, n_codes):
    """Generate distinct 64-bit codes, most of them at Hamming distance 1 to 4 from a previously generated code."""
    rng, codes = Random(seed), [0, 2**64 - 1]
    while len(codes) < n_codes:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        code = (
            rng.choice(codes) ^ flip_mask if rng.random() < 0.9 else rng.getrandbits(64)
        )
        codes += [code] * (code not in codes)
    return np.array(rng.sample(codes, n_codes), np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    assert np.array_equal(simhash.gray_rank(ranks ^ ranks >> np.uint64(1)), ranks)


@pytest.mark.parametrize(
    ("n_codes", "distance"), [(2, 3), (3, 64), (257, 1), (1500, 3), (1000, 7)]
)
def test_index_returns_each_close_pair_exactly_once(monkeypatch, n_codes, distance):
    monkeypatch.setattr(simhash, "_VISITS_AT_ONCE", 500)
    index = simhash.GrayIndex(generate_clustered_codes(n_codes, n_codes))
    actual = [
        pair for left, right in index.close_pairs(distance) for pair in zip(left, right)
    ]
    is_close = np.bitwise_count(index.codes[:, None] ^ index.codes) <= distance
    assert sorted(actual) == sorted(zip(*np.nonzero(np.triu(is_close, 1))))


@pytest.mark.parametrize("most", [1 << 16, 40])
def test_splitting_oversized_shards_preserves_components(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_SHARD_FINGERPRINTS", most)
    codes = generate_clustered_codes(1, 600)
    fingerprints_df = table(
        spark,
        enumerate(codes.view(np.int64).tolist()),
        {"doc_id": pa.int64(), "fingerprint": pa.int64()},
    )
    assert [
        row["component_id"]
        for row in collect_sorted_by_id(simhash.cluster_fingerprints(fingerprints_df))
    ] == components(codes, 3)
    assert (
        simhash._build_shards(fingerprints_df, 3)
        .agg(F.max(F.size("members")))
        .first()[0]
        <= most
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(8)
    texts = [generate_text(rng, 200) for _ in range(20)]
    words = generate_words(rng, 600)
    for _ in range(40):
        words[rng.randrange(600)] = "edit"
        texts.append(" ".join(words))
    texts += (
        [texts[3].upper().replace(" ", "\n ")] * 30
        + EDGE_CASE_TEXTS
        + [
            "two words",
            "a tie in votes",
            generate_text(rng, 30_000),
        ]
    )
    rng.shuffle(texts)
    actual = collect_sorted_by_id(
        simhash.near_duplicate_groups(documents(spark, texts))
    )
    expected = list(map(fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in actual] == expected
    assert [row["component_id"] for row in actual] == components(
        np.array(expected, np.uint64), 3
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    actual = collect_sorted_by_id(
        simhash.near_duplicate_groups(
            make_edge_case_id_docs(spark, "the same few words")
        )
    )
    assert [(row["doc_id"], row["component_id"]) for row in actual] == [(1, 1), (2, 1)]
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
