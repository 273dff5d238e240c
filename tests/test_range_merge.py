"""Tests that merging change requests into sorted study files matches a full sort byte for byte with far less shuffle."""

from random import Random

import pytest

from cohortframe.model.dictionary import STUDY_TABLES
from cohortframe.plans.roster import jobs
from cohortframe.sources import range_merge, sorted_lines, study_files, tsv_blocks
from tests.awkward_study import generate_edge_case_tables
from tests.comparison import collect_sorted_rows, measure_shuffle_bytes
from tests.tables import force_large_plans, manifest_row, write_files
from tests.test_study_files import change


def read_table_bytes(root):
    return {table.name: (root / table.file_name).read_bytes() for table in STUDY_TABLES}


def test_merging_edge_case_log_into_normal_and_hot_blocks_matches_full_sort(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = data_dir(**generate_edge_case_tables(seed=8))
    jobs.sort_tables(spark, input_dir, tmp_path / "sorted")
    expected = collect_sorted_rows(
        jobs.replay_roster_changes(spark, input_dir, tmp_path / "resorted")
    )
    monkeypatch.delattr(study_files, "sort_tables")
    monkeypatch.setattr(
        tsv_blocks,
        "BLOCK_BYTES",
        (tmp_path / "sorted/phenotype/ces.tsv").stat().st_size // 2,
    )
    monkeypatch.setattr(range_merge, "REQUESTS_PER_BLOCK", 8)
    monkeypatch.setattr(sorted_lines, "ONE_PIECE_BYTES", 0)
    assert (
        collect_sorted_rows(
            jobs.replay_roster_changes(
                spark, input_dir, tmp_path / "merged", tmp_path / "sorted"
            )
        )
        == expected
    )
    assert read_table_bytes(tmp_path / "merged") == read_table_bytes(
        tmp_path / "resorted"
    )


@pytest.mark.parametrize("is_sorted", [True, False])
def test_merge_handles_ids_spanning_blocks_and_unsorted_files(
    spark, data_dir, tmp_path, monkeypatch, is_sorted
):
    lines = [
        f"{subject}\t{number:02}"
        for subject in ("sub-B", "sub-D", "n/a")
        for number in range(0, 60, 2)
    ]
    input_lines = (
        lines if is_sorted else [*lines[:5], lines[25], *lines[5:25], *lines[26:]]
    )
    files = {
        "participants.tsv": "\n".join(["participant_id\tlab", *input_lines]),
        "phenotype/none.tsv": "participant_id",
    }
    added = [
        ("sub-A", "1"),
        ("sub-B", "31"),
        ("sub-B", "58"),
        ("sub-C", "1"),
        ("sub-D", "7"),
        ("n/a", "99"),
    ]
    add_requests = [
        change(change_id, subject, "add", lab=lab)
        for change_id, (subject, lab) in enumerate(added, start=2)
    ]
    input_dir = data_dir(
        roster_changes=[
            change(0, "sub-D", "drop"),
            change(1, "n/a", "drop"),
            *add_requests,
        ]
    )
    monkeypatch.setattr(tsv_blocks, "BLOCK_BYTES", 70)
    if is_sorted:
        monkeypatch.delattr(study_files, "sort_tables")
    jobs.replay_roster_changes(
        spark, input_dir, tmp_path / "out", write_files(tmp_path / "in", files)
    )
    merged_lines = [
        *(line for line in lines if not line.startswith("sub-D")),
        *map("\t".join, added),
    ]
    expected = sorted(merged_lines, key=lambda line: (line.startswith("n/a"), line))
    assert (tmp_path / "out/participants.tsv").read_text().splitlines()[1:] == expected
    assert (tmp_path / "out/phenotype/none.tsv").read_text().split()[1:] == [
        subject for subject, _ in added
    ]


def test_shuffle_size_does_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    rng = Random(0)
    lines = [
        f"sub-{number:06}\t{rng.randbytes(20).hex()}\n"
        for number in range(0, 200_000, 2)
    ]
    write_files(
        tmp_path, {"in/participants.tsv": "participant_id\tnote\n" + "".join(lines)}
    )
    write_files(tmp_path, {"new.tsv": "participant_id\nsub-000001\nsub-150001\n"})
    monkeypatch.setattr(tsv_blocks, "BLOCK_BYTES", 1 << 20)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: jobs.add_participants(
            spark, None, tmp_path / "out", tmp_path / "in", tmp_path / "new.tsv"
        ),
    )
    assert 0 < shuffle_bytes < sum(map(len, lines)) / 200
    output_lines = (
        (tmp_path / "out/participants.tsv").read_text().splitlines(keepends=True)
    )
    assert output_lines[1:] == sorted(
        [*lines, "sub-000001\tn/a\n", "sub-150001\tn/a\n"]
    )


@pytest.mark.parametrize("stored_manifest", [False, True])
def test_new_participant_is_inserted_only_into_tables_missing_its_id(
    spark, data_dir, tmp_path, monkeypatch, stored_manifest
):
    files = {
        "participants.tsv": "participant_id\tlab\nsub-AAA1\tx\nsub-BBB1\tx\nsub-BBB1\ty\nsub-DDD1\tx\nn/a\tz\n",
        "phenotype/kss.tsv": "participant_id\tkss\nsub-BBB1\t1\nsub-CCC1\t2.0\nsub-ZZZ1\t3\n",
    }
    recordings = [f"sub-{lab}1/eeg/x.edf" for lab in ("AAA", "CCC", "DDD", "EEE")]
    input_dir = (
        data_dir(file_manifest=[manifest_row(f"/{path}") for path in recordings])
        if stored_manifest
        else None
    )
    root = write_files(
        tmp_path / "in",
        files | dict.fromkeys([] if stored_manifest else recordings, ""),
    )
    monkeypatch.delattr(study_files, "sort_tables")
    monkeypatch.setattr(tsv_blocks, "BLOCK_BYTES", 35)
    jobs.reconcile_dataset(
        spark, input_dir, tmp_path / "out", root, stored_manifest=stored_manifest
    )
    assert [
        (tmp_path / "out" / name).read_text().splitlines()[1:] for name in files
    ] == [
        ["sub-AAA1\tx", "sub-CCC1\tCCC", "sub-DDD1\tx", "sub-EEE1\tEEE", "n/a\tz"],
        ["sub-CCC1\t2", "sub-EEE1\tn/a", "sub-ZZZ1\t3"],
    ]


def test_nearly_sorted_files_get_line_numbers_without_full_sort(
    spark, tmp_path, monkeypatch
):
    ids = [f"sub-{number:03}" for number in range(60)]
    files = {
        "participants.tsv": "\n".join(
            [
                "participant_id\tage",
                *(f"{name}\t7.0" for name in [*ids[1::-1], *ids[2:]]),
            ]
        ),
        "phenotype/ces.tsv": "participant_id\tces_d",
        "phenotype/kss.tsv": "\n".join(
            ["participant_id\tkss", *(f"{name}\t1.5" for name in ids)]
        ),
    }
    monkeypatch.delattr(study_files, "sort_tables")
    with force_large_plans(), monkeypatch.context() as patch:
        patch.setattr(tsv_blocks, "BLOCK_BYTES", 150)
        lines_df = jobs.sort_tables(
            spark, None, tmp_path / "out", write_files(tmp_path / "in", files)
        )
    assert sorted(map(tuple, lines_df.collect())) == [
        (table_name, line_no, name, f"{name}\t{value}", value == "7")
        for table_name, value in (("kss", "1.5"), ("participants", "7"))
        for line_no, name in enumerate(ids, start=1)
    ]


def test_ranges_sharing_or_spanning_partitions_are_numbered_consecutively(spark):
    range_ids = [4, 4, 7, 0, 0, 2, 2, 2, 2, 2, 5, 5]
    range_expr = f"get(array{tuple(range_ids)}, int(id))"
    df = spark.range(0, 12, 1, 4).selectExpr(
        f"if({range_expr} < 4, 'a', 'b') AS table_name",
        "string(id) AS line",
        f"{range_expr} AS {sorted_lines.RANGE_ID}",
    )
    line_nos = {
        int(line): line_no
        for _, line, line_no in sorted_lines.SortedLines(df)
        .numbered("line_no")
        .collect()
    }
    assert [line_nos[index] for index in range(12)] == [
        1,
        2,
        5,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        3,
        4,
    ]
