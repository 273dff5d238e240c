import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortframe.llm.decontamination import WuManber, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield len(words), len(hit_positions), sorted(map(str, matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_search_finds_all_matches_in_repetitive_text(length):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, 2, 5000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[rng.integers(0, len(windows), 40)], axis=0)
    matches = [
        pair
        for starts, pattern_ids in WuManber(patterns).search(text)
        for pair in zip(starts, pattern_ids)
    ]
    assert sorted(matches) == sorted(
        zip(*np.nonzero((windows[:, None] == patterns).all(axis=2)))
    )


def test_search_skips_most_positions_in_unrelated_text(monkeypatch):
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (200, 13)))
    hashed_positions = []
    original_block_hashes = matcher._block_hashes
    monkeypatch.setattr(
        matcher,
        "_block_hashes",
        lambda codes, starts: hashed_positions.extend(starts)
        or original_block_hashes(codes, starts),
    )
    assert not any(
        len(starts) for starts, _ in matcher.search(rng.integers(0, 1000, 100_000))
    )
    assert len(hashed_positions) < 20_000


@pytest.mark.parametrize("share_bytes", [1 << 20, 400])
def test_hits_match_brute_force_in_single_scan_for_any_shard_count(
    spark, monkeypatch, share_bytes
):
    scans = []
    monkeypatch.setattr(
        "cohortframe.llm.decontamination.materialize",
        lambda hits_df: scans.append(hits_df) or hits_df,
    )
    rng = Random(7)
    items = [
        (item_id, generate_text(rng, n_words))
        for item_id, n_words in zip(range(8, 14), (3, 12, 13, 14, 30, 40))
    ]
    items += [
        (100, items[-1][1]),
        (8, "Été Solo"),
        (20, None),
        (21, "?!"),
        (None, "no id here"),
        items[0],
    ]
    passages = [
        text.split()[rng.randrange(3) :][: rng.randrange(10, 40)]
        for _, text in items * 6
        if text
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(300))} {', '.join(passage).upper()}"
        for passage in passages
    ]
    item_words = items[2][1].split()
    item_text = items[2][1]
    texts += [
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        "x " * 247 + item_text,
        "x " * 248 + item_text,
        "Été solo",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(texts),
        f"{generate_text(rng, 100_000)} {item_text}",
    ]
    docs_df = documents(spark, texts, n_partitions=1)
    actual = collect_sorted_by_id(
        find_contamination(
            docs_df, table(spark, items, BENCHMARK_SCHEMA), share_bytes=share_bytes
        )
    )
    assert len(scans) == 1
    expected = list(brute_force_contamination(texts, items))
    assert [
        (row["n_words"], row["n_hit"], row["items"], row["contaminated"])
        for row in actual
    ] == expected
    assert {contaminated for *_, contaminated in expected} == {True, False}


def test_handles_duplicate_ids_null_ids_and_empty_inputs(spark):
    docs_df = make_edge_case_id_docs(spark, "one two three")
    benchmark_df = table(spark, [(5, "Two, three!")], BENCHMARK_SCHEMA)
    actual = collect_sorted_by_id(find_contamination(docs_df, benchmark_df))
    assert [(row["doc_id"], list(map(tuple, row["spans"]))) for row in actual] == [
        (1, [(1, 3)]),
        (2, [(1, 3)]),
    ]
    assert [
        row["n_hit"]
        for row in collect_sorted_by_id(
            find_contamination(docs_df, table(spark, [], BENCHMARK_SCHEMA))
        )
    ] == [0, 0]
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0
