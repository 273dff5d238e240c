"""Tests for non-local storage backends and for executors that do not have the package installed."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from cohortframe.catalog import jobs, sql
from cohortframe.scaling.scratch import CHECKPOINT_SETTING, temporary_tables
from cohortframe.sources import tree
from cohortframe.sources.joined_files import concatenate_files
from cohortframe.sources.location import Location
from cohortframe.sources.run import Run, open_run
from cohortframe.sources.storage import DirectoryEntry, HadoopStorage, NameRange
from cohortframe.sources.study_files import read_tsv, write_tsv
from cohortframe.sources.uploads import MultipartUpload
from tests.awkward_study import generate_edge_case_tables
from tests.comparison import collect_sorted_rows
from tests.stand_in_bucket import FakeWholeFileStore, FakeS3Storage
from tests.tables import many_partitions, write_files, write_tables

SHARED_URI = "viewfs://cluster/shared"


@pytest.fixture(scope="module")
def mounted(tmp_path_factory):
    return Path(
        write_tables(
            tmp_path_factory.mktemp("mounted"), generate_edge_case_tables(seed=6)
        )
    )


@pytest.fixture(scope="module")
def cluster(spark, mounted):
    """Return a session whose input and checkpoints use a URI scheme that only its Hadoop configuration can resolve."""
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", mounted.as_uri())
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, f"{SHARED_URI}/checkpoints")
    return session


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_file_operations_are_consistent_across_storage_backends(
    cluster, mounted, through_hadoop
):
    base_dir = Location.of(
        cluster, SHARED_URI if through_hadoop else mounted
    ).new_child("é [1] 50%")
    assert not base_dir.exists()
    (base_dir / "draft/a b.txt").publish_text("héllo", base_dir / "staging")
    (base_dir / "draft/empty").write([])
    (base_dir / "draft").move_to(target := base_dir / "deep/final")
    assert (
        target.is_folder(),
        (target / "empty").is_folder(),
        (base_dir / "draft").exists(),
    ) == (True, False, False)
    assert sorted(entry[:3] for entry in target.entries()) == [
        ("a b.txt", True, 6),
        ("empty", True, 0),
    ]
    assert ((target / "a b.txt").read_bytes(3), (target / "empty").read_text()) == (
        b"llo",
        "",
    )
    with pytest.raises(OSError):
        (base_dir / "staging").move_to(target)


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_concatenates_part_files_in_order_on_both_backends(
    cluster, mounted, large_plans, through_hadoop
):
    base_dir = Location.of(
        cluster, SHARED_URI if through_hadoop else mounted
    ).new_child("pieces")
    contents = [[b"first" * 200, b"", "é".encode(), b"last" * 300], [b"alone"]]
    part_groups = [
        [base_dir.new_child("task") / "part" for _ in group] for group in contents
    ]
    for part, content in zip(sum(part_groups, []), sum(contents, [])):
        part.write([content])
    parts_by_target = {
        base_dir / f"joined/{index}": group for index, group in enumerate(part_groups)
    }
    concatenate_files(cluster, parts_by_target)
    assert [target.read_bytes() for target in parts_by_target] == list(
        map(b"".join, contents)
    )


@pytest.fixture
def store(tmp_path, monkeypatch):
    """Return a function that routes all task I/O through a given storage class, with client state in ``tmp_path``."""

    def patch_storage(storage_cls):
        monkeypatch.setattr(
            Location,
            "direct",
            lambda location: Location(
                storage_cls(f"stand-in://{tmp_path}"), location.path
            ),
        )

    return patch_storage


NUMBERS_TSV = "id\n" + "".join(f"{number}\n" for number in range(1000))


def write_numbers(spark, output_dir):
    session = many_partitions(spark)
    session.conf.unset("spark.sql.files.maxRecordsPerFile")
    with open_run(session, "counting", output_dir) as run:
        write_tsv(run, "numbers.tsv", session.range(999, -1, -1), ["id"])
    return (output_dir / "numbers.tsv").read_text()


@pytest.mark.parametrize(("most_parts", "n_parts"), [(10_000, 8), (3, 3)])
def test_multipart_upload_succeeds_when_each_part_fails_once(
    spark, store, large_plans, tmp_path, output_dir, monkeypatch, most_parts, n_parts
):
    store(FakeS3Storage)
    monkeypatch.setattr(MultipartUpload, "most_parts", most_parts)
    (tmp_path / "flaky").touch()
    assert write_numbers(spark, output_dir) == NUMBERS_TSV
    assert len(list(tmp_path.glob("upload-*/part-*"))) == n_parts and not list(
        tmp_path.glob("upload-*/aborted")
    )


def test_failed_upload_is_aborted_without_output_and_can_be_resumed(
    spark, store, large_plans, tmp_path, output_dir
):
    store(FakeS3Storage)
    (tmp_path / "down").touch()
    with pytest.raises(PythonException, match="connection was reset"):
        write_numbers(spark, output_dir)
    assert (
        list(tmp_path.glob("upload-*/aborted"))
        and not (output_dir / "numbers.tsv").exists()
    )
    (tmp_path / "down").unlink()
    assert write_numbers(spark, output_dir) == NUMBERS_TSV


def test_falls_back_to_single_task_write_without_multipart_support(
    spark, store, large_plans, output_dir, caplog
):
    store(FakeWholeFileStore)
    assert (
        write_numbers(spark, output_dir) == NUMBERS_TSV
        and "written by a single task" in caplog.text
    )


def test_native_concatenate_merges_parts_or_leaves_them_intact_if_unsupported(
    cluster, mounted
):
    session = cluster.newSession()
    session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    session.conf.set("fs.file.impl.disable.cache", "true")
    names = [f"concatenated/{name}/part" for name in "abc"]
    write_files(mounted, dict(zip(names, "123")))
    assert not Location.of(cluster, SHARED_URI).storage.concatenate(
        [f"/shared/{name}" for name in names], "/shared/no"
    )
    assert HadoopStorage(session, "file:").concatenate(
        [f"{mounted}/{name}" for name in names], f"{mounted}/whole"
    )
    assert (mounted / "whole").read_text() == "123"


@pytest.mark.parametrize("in_bucket", [False, True])
def test_large_directory_listing_is_paginated_across_tasks(
    spark, store, tmp_path, monkeypatch, in_bucket
):
    subjects = [
        f"sub-{lab}{number}" for lab in ("AAA", "QRF", "é") for number in range(40)
    ]
    files = {f"{name}/x": "" for name in subjects} | dict.fromkeys(
        ["sub-AAA1.zip", "sub-B", ".hidden", "~ a"], "1"
    )
    root = write_files(tmp_path / "wide", files)
    if in_bucket:
        store(FakeS3Storage)
    monkeypatch.setattr(tree, "ENTRIES_PER_PAGE", 16)
    listing_df = tree.list_files(spark, root).select("path", "size_bytes")
    expected = [(f"/{name}", len(text)) for name, text in files.items()] + [
        (f"/{name}", None) for name in subjects
    ]
    assert collect_sorted_rows(listing_df) == sorted(expected)
    location = Location.of(spark, root).direct()
    page = list(location.storage.page(location.path, NameRange(), 16))
    assert sum(isinstance(item, DirectoryEntry) for item in page) == 16 < len(page)


def test_adjacent_directories_are_listed_by_the_same_task(spark, tmp_path):
    root = write_files(
        tmp_path / "dataset", {f"sub-{number:03}/x": "" for number in range(200)}
    )
    files_df = tree.list_files(spark, root).where("is_file")
    parts = (
        spark.read.parquet(uri).where("is_file").select("path").collect()
        for uri in files_df.inputFiles()
    )
    partitions = sorted([path for (path,) in part] for part in parts if part)
    assert len(partitions) > 1
    assert [path for partition in partitions for path in partition] == [
        f"/sub-{number:03}/x" for number in range(200)
    ]


def test_reads_dataset_directory_through_viewfs_mount_table(cluster, mounted):
    write_files(
        mounted,
        {
            "dataset/participants.tsv": "participant_id\nsub-1\nsub-2\n",
            "dataset/sub-2": None,
        },
    )
    with temporary_tables():
        result_df = jobs()["reconcile_dataset"](
            cluster, None, dataset_root=f"{SHARED_URI}/dataset"
        )
        assert collect_sorted_rows(result_df) == [("participants", "sub-2", "sub-2")]


def test_tables_as_parts_skips_concatenation_and_rewrites_if_a_part_is_missing(
    cluster, mounted, monkeypatch
):
    monkeypatch.delattr(HadoopStorage, "concatenate")
    session = cluster.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", mounted.as_uri())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.cohortframe.tablesAsParts", "true")
    root = Location.of(session, f"{SHARED_URI}/in parts")
    table_dir = mounted / "in parts/numbers.tsv"

    def write_and_read_parts():
        with Run(session, root, root.with_suffix(".state")) as run:
            write_tsv(run, table_dir.name, session.range(99, -1, -1), ["id"])
        return [
            part.read_text().split() for part in sorted(table_dir.glob("part-*.tsv"))
        ]

    parts = write_and_read_parts()
    assert len(parts) > 1 and {part[0] for part in parts} == {"id"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(100))
    max(table_dir.glob("part-*.tsv")).unlink()
    write_and_read_parts()
    assert sorted(
        int(row["id"]) for row in read_tsv(session, str(table_dir)).collect()
    ) == list(range(100))


def test_pickled_location_works_without_the_package_installed(cluster, tmp_path):
    pickled_locations = cloudpickle.dumps(
        [Location.of(cluster, SHARED_URI), Location.of(cluster, tmp_path / "made/here")]
    )
    script = (
        "import pickle, sys; sys.modules['cohortframe'] = None; shared, local = pickle.load(sys.stdin.buffer);"
        "local.write([f'{shared.uri} {type(shared.storage).__name__}'.encode()])"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_locations,
        cwd=tmp_path,
        check=True,
    )
    assert (tmp_path / "made/here").read_text() == f"{SHARED_URI} ArrowStorage"
