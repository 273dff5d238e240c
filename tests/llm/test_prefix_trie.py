"""Test the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortframe.llm import id_lists, prefix_trie
from cohortframe.llm.perfect_hash import PerfectHash
from cohortframe.llm.prefix_trie import NodeTable, build_prefix_trie, number_turns
from cohortframe.llm.queries import conversation_prefixes, build_trie_report
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words, table, add_colliding_columns
from tests.tables import many_partitions

TURNS_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def brute_force_trie(rows, empty_conv_ids=()):
    turns = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    ids_by_prefix = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id in sorted(turns):
        path = tuple(turn[2:] for turn in sorted(turns[conv_id]))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        words_saved = sum(
            (len(ids_by_prefix[other]) - 1) * len(split_words(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(turns[conv_id]) == len(node)
        )
        counts = (
            len(ids),
            parents.count(node),
            sum(other not in parents for other in subtree),
            words_saved,
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        yield ids[0], len(node), parent_id, *counts, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, (n_keys, 2))
    keys[::2, 0] = 0
    index = PerfectHash(np.vstack([keys, keys[: n_keys // 2]]))
    assert (
        sorted(index.slots(keys)) == list(range(n_keys))
        and (index.keys[index.slots(keys)] == keys).all()
    )
    assert (index.slots(keys + 1) == -1).all()


def test_digest_collision_across_parents_raises():
    digests = np.array([[1, 1], [2, 2], [9, 9], [9, 9]])
    parents = np.array([[0, 0], [0, 0], [1, 1], [2, 2]])
    with pytest.raises(ArithmeticError):
        NodeTable(
            digests,
            np.array([1, 1, 2, 2]),
            parents,
            np.array([False, False, True, True]),
        )


def make_edge_case_conversations():
    """Build turn rows covering shared prefixes, duplicate conversations, late divergence, ties, duplicate rows and nulls."""
    rng, rows = Random(5), []
    for conv_id in range(-5, 70):
        texts = [
            "hello there",
            *rng.choices(
                ["yes", "no thanks", None, ""], k=rng.randrange(7) * (conv_id % 3)
            ),
        ]
        rows += [
            (conv_id * 7, 10 * turn, ("user", "bot")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    for conv_id in (1000, 2**62):
        rows += [
            (conv_id, turn, "user", f"step {turn} {conv_id * (turn > 41)}")
            for turn in range(60)
        ]
    rows += [(2000, 1, "user", "same again")] * 25
    rows += [
        (2001, turn, role, text)
        for turn in (None, 1)
        for role in (None, "b")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(2002, 1, "ab", "c"), (2003, 1, "a", "bc"), (None, 1, "user", "nobody's")]
    rows += [
        (2004 + n, turn, "user", "ab"[turn ^ n]) for n in (0, 1) for turn in (0, 1)
    ]
    rows += [(2006 + n, 0, "user", "long " * 200_000 + "xxy"[n]) for n in range(3)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("in_pieces", [False, True])
def test_edge_case_conversations_match_brute_force(spark, monkeypatch, in_pieces):
    if in_pieces:
        spark = many_partitions(spark)
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 4)
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 30)
        monkeypatch.setattr(id_lists, "STRETCH_BITS", 4)
    rows = make_edge_case_conversations()
    empty_conversations = table(
        spark, [(-99,), (3000,), (3000,), (None,), (1000,)], TURNS_SCHEMA
    )
    trie = build_prefix_trie(
        number_turns(add_colliding_columns(table(spark, rows, TURNS_SCHEMA))),
        empty_conversations,
    )
    assert collect_sorted_rows(build_trie_report(trie)) == sorted(
        brute_force_trie(rows, [-99, 3000])
    )


def test_generated_conversations_match_brute_force(spark, study_dir):
    rows = zip(
        *pq.read_table(f"{study_dir}/conversations.parquet", columns=list(TURNS_SCHEMA))
        .to_pydict()
        .values()
    )
    assert collect_sorted_rows(conversation_prefixes(spark, study_dir)) == sorted(
        brute_force_trie(rows)
    )


def test_empty_input_returns_empty_trie(spark):
    assert (
        build_trie_report(
            build_prefix_trie(number_turns(table(spark, [], TURNS_SCHEMA)))
        ).collect()
        == []
    )
