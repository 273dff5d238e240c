"""Tests that skew-resistant operations match their naive equivalents and balance work across partitions."""

from collections import Counter
from datetime import timedelta
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortframe.errors import CurationError
from cohortframe.scaling import components
from cohortframe.scaling.as_of import as_of_join
from cohortframe.scaling.joins import (
    hot_key_hashes,
    lookup_join,
    bloom_filter_join,
    stored_lookup_join,
    tiled_join,
)
from cohortframe.scaling.products import collect_cross_products, with_intercept
from cohortframe.scaling.scratch import (
    materialize,
    new_scratch_location,
    temporary_tables,
)
from cohortframe.scaling.sizes import collect_bounded, spread
from cohortframe.sources.location import Location
from cohortframe.sources.run import open_run
from cohortframe.sources.sorted_lines import SortedLines
from tests.comparison import assert_same_rows, get_physical_plan, measure_shuffle_bytes
from tests.tables import NOON


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def build_skewed_df(session, hot_key):
    return session.range(0, 3000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 3 > 0, hot_key).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(shuffling, large_plans, how):
    df = build_skewed_df(shuffling, F.when(F.col("id") % 2 == 0, 0))
    lookup_df = shuffling.range(0, 3000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert Counter(lookup_join(df, lookup_df, ["key"], how).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("hot", [0, None])
def test_hot_key_is_distributed_across_partitions(shuffling, large_plans, hot):
    df = build_skewed_df(shuffling, F.lit(hot))
    lookup_df = shuffling.range(3000).toDF("key")
    assert get_largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.6
    assert get_largest_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_hot_keys_are_detected_by_share_of_task_rows_regardless_of_key_count(
    shuffling, large_plans, monkeypatch
):
    monkeypatch.setattr("cohortframe.scaling.joins.HOT_KEYS_PER_TASK", 4)
    df = shuffling.range(0, 6000, 1, 2).select((F.col("id") % 1500).alias("key"))
    assert hot_key_hashes(df, ["key"]) == hot_key_hashes(df.limit(0), ["key"]) == []
    assert len(hot_key_hashes(build_skewed_df(shuffling, F.lit(None)), ["key"])) == 1
    shuffling.conf.set("spark.sql.adaptive.enabled", "true")
    shuffling.conf.set("spark.sql.shuffle.partitions", "400")
    assert len(hot_key_hashes(df, ["key"])) == 1500


def test_broadcasts_only_tables_of_known_small_size(shuffling):
    df = shuffling.range(10)
    lookup_df = shuffling.range(5)
    assert "Broadcast" in get_physical_plan(
        stored_lookup_join(df, materialize(lookup_df), ["id"], "inner")
    )
    assert "Broadcast" not in get_physical_plan(
        stored_lookup_join(df, lookup_df, ["id"], "inner")
    )


def test_tiled_join_matches_regular_join_and_balances_partitions(
    shuffling, large_plans
):
    left_df = shuffling.range(60).select(
        F.col("id").alias("a"), (F.col("id") % 20 == 0).alias("key")
    )
    right_df = shuffling.range(45).select(
        F.col("id").alias("b"), (F.col("id") % 20 == 0).alias("key")
    )
    joined_df = tiled_join(left_df, right_df, ["key"]).select("key", "a", "b")
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key").collect()
    )
    assert get_largest_partition_fraction(joined_df) < 0.2


def test_as_of_join_matches_brute_force_search(spark):
    rng = Random(0)
    tolerance = timedelta(minutes=7, seconds=30)
    keyed_times = [
        (rng.choice("aab"), NOON + timedelta(seconds=rng.randrange(0, 7200, 15)))
        for _ in range(640)
    ]
    events = [(*pair, value) for value, pair in enumerate(keyed_times[:40] * 2)]
    rows = [*keyed_times, ("a", None)]
    schema = "key string, moment timestamp_ntz"
    joined_df = as_of_join(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame(events, f"{schema}, value int"),
        "key",
        tolerance,
    )
    assert joined_df.count() == len(rows)
    for key, ts, latest in joined_df.collect():
        key_events = [event[1:] for event in events if event[0] == key and ts]
        assert latest == max(
            (event for event in key_events if ts - tolerance <= event[0] <= ts),
            default=None,
        )


def test_duplicate_rows_are_numbered_consecutively_across_partitions(shuffling):
    df = shuffling.range(0, 4000, 1, 16).select(
        F.when(F.col("id") % 4 == 0, "a=%20 b").otherwise("c").alias("table_name"),
        F.when(F.col("id") % 5 == 0, F.col("id").cast("string"))
        .otherwise("5")
        .alias("line"),
    )
    lines = SortedLines(df, ["line"])
    numbered_rows = lines.numbered("number").orderBy("number").collect()
    assert len(lines.rows.inputFiles()) >= 12
    for table_name in ("a=%20 b", "c"):
        expected = sorted(
            row["line"] for row in df.collect() if row["table_name"] == table_name
        )
        actual = [
            (row["number"], row["line"])
            for row in numbered_rows
            if row["table_name"] == table_name
        ]
        assert actual == list(enumerate(expected, 1))


def test_connected_components_converge_in_few_iterations_on_long_random_chain(
    spark, monkeypatch
):
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges: iterations.append(1) or large_star(edges),
    )
    chain = Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(190, 220)),
        (300, 301),
        (301, 300),
    ]
    actual = dict(
        components.connected_components(
            spark.createDataFrame(edges, "node int, parent int")
        ).collect()
    )
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(range(190, 220), 190) | {
        300: 300,
        301: 300,
    }
    assert len(iterations) <= 8


def test_cross_products_match_numpy_gram_matrix(spark):
    values = np.random.default_rng(0).integers(0, 80, (500, 3)).astype(float)
    df = spark.createDataFrame(
        [(index % 2, row) for index, row in enumerate(values.tolist())],
        ["key", "values"],
    )
    for (key,), products in collect_cross_products(df, ["key"]).items():
        design_matrix = with_intercept(values[key::2])
        assert np.array_equal(products, design_matrix.T @ design_matrix)


def test_repartitions_only_tables_with_few_row_groups(spark):
    hashes_df = spark.range(0, 100_000, 1, 1).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    assert "Exchange" in get_physical_plan(spread(materialize(hashes_df)))
    assert "Exchange" not in get_physical_plan(
        spread(materialize(hashes_df.repartition(20)))
    )
    assert "Exchange" not in get_physical_plan(spread(hashes_df))
    small_files_df = materialize(hashes_df.limit(20).repartition(10))
    assert "Exchange" in get_physical_plan(
        spread(materialize(hashes_df).union(small_files_df), busy_share=0.5)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(CurationError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "the template")


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_scratch_location_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_does_not_broadcast_table_with_large_uncompressed_size(shuffling):
    compressible_df = materialize(
        shuffling.range(10).select(
            "id", F.array_repeat(F.lit(0), 500_000).alias("zeros")
        )
    )
    assert "Broadcast" not in get_physical_plan(
        stored_lookup_join(shuffling.range(10), compressible_df, ["id"])
    )


def test_broadcast_size_estimate_counts_every_occurrence_of_repeated_value(
    shuffling, monkeypatch
):
    monkeypatch.setattr("cohortframe.scaling.joins.BROADCAST_DECODED_BYTES", 1_000_000)

    def is_broadcast(note_col):
        lookup_df = materialize(
            shuffling.range(0, 1000, 1, 1).withColumn("note", note_col)
        )
        return "Broadcast" in get_physical_plan(
            stored_lookup_join(shuffling.range(10), lookup_df, ["id"])
        )

    assert not is_broadcast(F.repeat(F.lit("x"), 5000))
    assert is_broadcast(F.md5(F.col("id").cast("string")))


def test_temporary_tables_deletes_only_intermediates_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_tables(), open_run(spark, "counting", None) as run:
        temp_df = materialize(existing_df)
        background_df = run.meanwhile(lambda: materialize(existing_df)).result()
        tables = (existing_df, temp_df, background_df, run.table("output", temp_df))
        files = [Location.of(spark, table.inputFiles()[0]) for table in tables]
    assert [file.exists() for file in files] == [True, False, False, True]


def test_bloom_filter_join_shuffles_only_candidates_and_skips_hot_key_sampling(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortframe.scaling.joins.BROADCAST_BYTES", 0)
    monkeypatch.delattr("cohortframe.scaling.joins.hot_key_hashes")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE WHEN id < 500 THEN '0' WHEN id > 600 THEN string(id) END AS key"
    df = materialize(
        session.range(100_000).selectExpr(key_expr, "sha2(string(id), 256) AS payload")
    )
    lookup_df = materialize(
        session.range(0, 110_000, 200).selectExpr("string(id) AS key", "id AS found")
    )
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(bloom_filter_join(df, lookup_df, ["key"]).toArrow()),
    )
    assert_same_rows(results[0], df.join(lookup_df, "key", "left").toArrow())
    assert 0 < shuffle_bytes < 100_000 * 64 / 20
