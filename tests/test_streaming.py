"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortframe.catalog import jobs
from cohortframe.sources.location import Location
from cohortframe.sources.tables import stream_table
from cohortframe.streaming import pages, runner, tables
from cohortframe.streaming.jobs import (
    stream_daily_intake,
    stream_roster_membership,
    stream_sidecar_updates,
    stream_unrecorded_visits,
)
from cohortframe.streaming.tables import VersionedTable, read_stream_table
from tests.awkward_study import generate_edge_case_tables
from tests.tables import (
    NOON,
    make_arrow_table,
    manifest_row,
    override,
    sheet,
    sidecar,
    make_template_rows,
)

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]
STATIC_TABLES = ("labs", "participants", "phenotypes", "sidecar_template")


def deliver(input_dir, table_name, rows):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), input_dir / "incoming")
    (input_dir / "incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def delete_last_checkpoint_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (
            f"{last_batch_id}",
            f".{last_batch_id}.crc",
            f"{last_batch_id}.crc",
            f".{last_batch_id}.crc.crc",
        ):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run every streaming job on three shuffled input batches, forcing a replay of the last batch after the second."""
    input_dir = tmp_path_factory.mktemp("arriving")
    output_root = tmp_path_factory.mktemp("streams")
    rows_by_table = generate_edge_case_tables(seed=3)
    for rows in rows_by_table.values():
        Random(0).shuffle(rows)
    for batch_index in range(3):
        for name, rows in rows_by_table.items():
            if name not in STATIC_TABLES or batch_index == 0:
                deliver(
                    input_dir,
                    name,
                    rows if name in STATIC_TABLES else rows[batch_index::3],
                )
        with ThreadPoolExecutor(4) as pool:
            results = pool.map(
                lambda name: jobs()[name](
                    spark, str(input_dir), output_root / name
                ).toArrow(),
                STREAMING_JOBS,
            )
            results = dict(zip(STREAMING_JOBS, results))
        if batch_index == 1:
            for name in STREAMING_JOBS:
                delete_last_checkpoint_commit(output_root / name)
    return input_dir, output_root, results


def test_rejected_sidecar_is_accepted_after_override_arrives(
    spark, tmp_path, output_dir
):
    def run_and_collect_sidecars():
        stream_sidecar_updates(spark, str(tmp_path), output_dir)
        sidecars_df = read_stream_table(spark, output_dir / "sidecars")
        return sidecars_df.orderBy("path").select("outcome", "conformed_json").collect()

    deliver(
        tmp_path,
        "sidecar_template",
        make_template_rows({"Rate": "REQUIRED", "Task": "rest"}),
    )
    deliver(tmp_path, "sidecars", [sidecar(1, "{}")])
    deliver(tmp_path, "sidecar_overrides", [override(5, 2, "Rate", "250")])
    assert run_and_collect_sidecars() == [("rejected", None)]
    deliver(tmp_path, "sidecars", [sidecar(2, "{}")])
    deliver(
        tmp_path,
        "sidecar_overrides",
        [override(1, 1, "Rate", "500"), override(2, 2, "Rate", "1")],
    )
    assert run_and_collect_sidecars() == [
        ("accepted", '{"Rate":500,"Task":"rest"}'),
        ("accepted", '{"Rate":250,"Task":"rest"}'),
    ]


def test_follow_mode_ingests_files_that_arrive_while_running(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(runner, "POLL_INTERVAL", "100 milliseconds")
    deliver(tmp_path, "responses", [sheet(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_intake, spark, str(tmp_path), output_dir, follow=True
        )
        while not spark.streams.active:
            assert not wait([future], timeout=0.1).done, future.result()
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(tmp_path, "responses", [sheet(1), sheet(2)])
            while query.lastProgress["batchId"] < 1:
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().select("n_sheets", "n_participants").collect() == [(2, 2)]


def test_follow_mode_stops_all_queries_when_one_fails(spark, tmp_path, output_dir):
    deliver(tmp_path, "sidecars", [sidecar(1, "{}")])
    stream_df = stream_table(spark, str(tmp_path), "sidecars")
    stream_folder = runner.StreamFolder(spark, "watching", output_dir, follow=True)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        stream_folder.catch_up(
            sound=(stream_df, lambda *_: None), broken=(stream_df, lambda *_: 1 / 0)
        )
    assert not spark.streams.active


def test_versioned_table_keeps_latest_row_per_key_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_SNAPSHOT", 2)
    batches = [[("a", 0), (None, 0)], [("b", 1)], [("a", 2)], [(None, 3)]]
    batch_dfs = [
        spark.createDataFrame(rows, "key string, value int") for rows in batches
    ]
    table = VersionedTable(
        spark, Location.of(spark, tmp_path / "table"), batch_dfs[0].schema, ["key"]
    )
    assert table.read().isEmpty()
    for version, batch_df in enumerate(batch_dfs):
        table.write(batch_df, version)
    table.write(batch_dfs[0], 3)
    assert dict(table.read().collect()) == {"a": 2, "b": 1, None: 3}
    assert {uri.split("/")[-2] for uri in table.read().inputFiles()} == {
        "0000000002-snapshot",
        "0000000003-changes",
    }


def test_partially_committed_version_is_skipped_on_read_and_rewritten(spark, tmp_path):
    df = spark.range(0, 4, numPartitions=2)
    table = VersionedTable(spark, Location.of(spark, tmp_path / "table [1]"), df.schema)
    for version in range(2):
        table.write(df, version)
    next((tmp_path / "table [1]").glob("*1-changes/part-*")).unlink()
    assert table.read().count() == 4
    table.write(df, 1)
    assert table.read().count() == 8


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_roster_membership", "membership"),
        ("stream_unrecorded_visits", "unmatched_visits"),
    ],
)
def test_micro_batch_reads_no_history_and_writes_only_changed_keys(
    spark, tmp_path, output_dir, name, table
):
    def write_input_batch(record_ids, change_type):
        base_change = {"change_type": change_type, "requested_at": NOON}
        deliver(
            tmp_path,
            "roster_changes",
            [
                base_change | {"change_id": n, "participant_id": f"sub-AAA{n % 50}"}
                for n in record_ids
            ],
        )
        deliver(
            tmp_path,
            "responses",
            [sheet(n, participant_id=f"sub-AAA{n % 50}") for n in record_ids],
        )

    for empty_table in ("participants", "file_manifest"):
        deliver(tmp_path, empty_table, [])
    write_input_batch(range(50), "add")
    jobs()[name](spark, str(tmp_path), output_dir)
    # Corrupt the earlier input and output files so that any attempt to read them fails.
    for file in [*output_dir.glob(f"{table}/*/part-*"), *tmp_path.glob("r*.parquet/*")]:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_input_batch([57], "add")
    jobs()[name](spark, str(tmp_path), output_dir)
    (changed_row,) = pq.read_table(
        max(output_dir.glob(f"{table}/*-changes"))
    ).to_pylist()
    assert (
        changed_row["participant_id"] == "sub-AAA7"
        and (changed_row.get("n_roster_rows") or len(changed_row["unmatched"])) == 2
    )


def test_hot_key_adds_are_sharded_and_late_drop_applies_to_all_shards(
    spark, tmp_path, output_dir
):
    base_change = {"participant_id": "sub-AAA1", "requested_at": NOON}
    deliver(tmp_path, "participants", [])
    deliver(
        tmp_path,
        "roster_changes",
        [base_change | {"change_id": 2 * n, "change_type": "add"} for n in range(4000)],
    )
    assert stream_roster_membership(spark, str(tmp_path), output_dir).collect() == [
        ("sub-AAA1", True, 4000, 7998)
    ]
    assert (
        max(
            row["n_roster_rows"]
            for row in read_stream_table(spark, output_dir / "membership").collect()
        )
        < 1000
    )
    deliver(
        tmp_path,
        "roster_changes",
        [base_change | {"change_id": 7001, "change_type": "drop"}],
    )
    assert stream_roster_membership(spark, str(tmp_path), output_dir).collect() == [
        ("sub-AAA1", True, 499, 7998)
    ]


def test_hot_key_visits_are_sharded_and_late_upload_applies_to_all_shards(
    spark, tmp_path, output_dir
):
    deliver(tmp_path, "file_manifest", [])
    deliver(
        tmp_path,
        "responses",
        [sheet(20 * n, participant_id="sub-AAA1") for n in range(400)],
    )
    assert stream_unrecorded_visits(spark, str(tmp_path), output_dir).count() == 400
    shards = read_stream_table(spark, output_dir / "unmatched_visits").collect()
    assert max(len(row["unmatched"]) for row in shards) < 100
    deliver(
        tmp_path,
        "file_manifest",
        [manifest_row("/sub-AAA1/eeg/sub-AAA1_task-rest_eeg.edf", uploaded_at=NOON)],
    )
    assert stream_unrecorded_visits(spark, str(tmp_path), output_dir).count() == 0


def test_hot_key_has_bounded_cost_per_batch_and_duplicates_are_not_paged_twice(
    spark, tmp_path, output_dir
):
    base_change = {
        "participant_id": "sub-AAA1",
        "requested_at": NOON,
        "change_type": "add",
    }
    deliver(tmp_path, "participants", [{"participant_id": "sub-AAA1"}])
    for batch in range(1, 5):
        change_ids = [*range(100), *range(1000 * (batch - 1), 1000 * batch)]
        deliver(
            tmp_path,
            "roster_changes",
            [base_change | {"change_id": n} for n in change_ids],
        )
        members_df = stream_roster_membership(spark, str(tmp_path), output_dir)
        updated_page_sizes = pq.read_table(
            max(output_dir.glob("membership/*-changes"))
        )["n_roster_rows"].to_pylist()
        assert (
            sum(updated_page_sizes) <= 1000 + 2 * pages.PAGE_ENTRIES
            and max(updated_page_sizes) <= 2 * pages.PAGE_ENTRIES
        )
    assert members_df.collect() == [("sub-AAA1", True, 4001, 3999)]


def test_single_upload_emits_two_intermediate_records(spark, tmp_path, output_dir):
    deliver(tmp_path, "responses", [])
    deliver(
        tmp_path,
        "file_manifest",
        [manifest_row("/sub-AAA1/eeg/sub-AAA1_task-rest_eeg.edf", uploaded_at=NOON)],
    )
    assert stream_unrecorded_visits(spark, str(tmp_path), output_dir).count() == 0
    assert len(pq.read_table(output_dir / "dealt_visits")) == 2


def test_follow_mode_runs_page_assignment_and_state_queries_concurrently(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(runner, "POLL_INTERVAL", "100 milliseconds")
    deliver(tmp_path, "file_manifest", [])
    deliver(tmp_path, "responses", [sheet(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_unrecorded_visits, spark, str(tmp_path), output_dir, follow=True
        )
        try:
            while len(list(output_dir.glob("checkpoints/*/*/commits/0"))) < 2:
                assert not wait([future], timeout=0.1).done, future.result()
            for query in [*spark.streams.active] * 2:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().select("response_id").collect() == [(1,)]
