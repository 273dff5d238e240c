"""Tests for reading, updating and writing study tables in a dataset directory."""

import json
from collections import Counter
from pathlib import Path

import pytest

from cohortframe.errors import (
    MissingColumnsError,
    NonIntegerValueError,
    UnreadableFileError,
)
from cohortframe.model.dictionary import STUDY_TABLES
from cohortframe.operators import roster
from cohortframe.operators.study import Study
from cohortframe.plans.analysis.jobs import analysis_table
from cohortframe.plans.deliveries.jobs import merge_roster_files
from cohortframe.plans.roster import jobs
from cohortframe.sources.run import open_run
from cohortframe.sources.sorted_lines import SortedLines
from cohortframe.sources.study_files import (
    read_phenotypes,
    read_study,
    read_tsv,
    write_tsv,
)
from tests.tables import NOON, report, write_files

HEADER = "participant_id\tspecies\tage\tlab\tcap.size\n"
DATASET = {
    "participants.tsv": (
        HEADER
        + "sub-BBB10\tNA\t\tBBB\t058\nn/a\t\t7\t\t\nsub-AAA02\t\t31\tAAA\t\nsub-AAA01\t\t25.0\tAAA\t\n"
    ),
    "phenotype/ces.tsv": "ces_d\tparticipant_id\n12\tsub-AAA01\n30\tsub-AAA02\n7\tsub-CCC01\n9\tsub-CCC02\n",
    "phenotype/sleep diary.tsv": "participant_id\thours\nsub-AAA02\t07.50\n",
    "sub-AAA01/eeg/recording.edf": "samples",
    "sub-BBB10": None,
    "sub-BBB2": None,
    "sub-CCC02": None,
}


@pytest.fixture
def dataset(tmp_path):
    return write_files(tmp_path / "dataset", DATASET)


def change(change_id, participant_id, change_type, **cells):
    entries = [{"name": name, "text": text} for name, text in cells.items()]
    details = {"requested_at": NOON, "received_at": NOON, "cells": entries}
    return {
        "change_id": change_id,
        "participant_id": participant_id,
        "change_type": change_type,
    } | details


def assert_dataset_unchanged(dataset):
    files = {
        str(path.relative_to(dataset)): path.read_text()
        for path in Path(dataset).rglob("*")
        if path.is_file()
    }
    assert files == {name: text for name, text in DATASET.items() if text is not None}


def test_reconcile_dataset_syncs_tables_and_is_idempotent(spark, dataset, output_dir):
    first_df = jobs.reconcile_dataset(
        spark,
        None,
        output_dir,
        dataset,
        constants={"cap.size": "M", "species": "human"},
    )
    assert (output_dir / "participants.tsv").read_text() == HEADER + (
        "sub-AAA01\tn/a\t25\tAAA\tn/a\n"
        "sub-BBB10\tn/a\tn/a\tBBB\t058\n"
        "sub-BBB2\thuman\tn/a\tBBB\tM\n"
        "sub-CCC02\thuman\tn/a\tCCC\tM\n"
        "n/a\tn/a\t7\tn/a\tn/a\n"
    )
    assert (output_dir / "phenotype/ces.tsv").read_text() == (
        "participant_id\tces_d\nsub-AAA01\t12\nsub-BBB2\tn/a\nsub-CCC01\t7\nsub-CCC02\t9\n"
    )
    diary_tsv = (output_dir / "phenotype/sleep diary.tsv").read_text()
    assert diary_tsv == "participant_id\thours\nsub-BBB2\tn/a\nsub-CCC02\tn/a\n"
    changes = {
        row["participant_id"]: row["change_type"]
        for row in report(output_dir, "dropped_and_added")
    }
    assert changes == {"sub-AAA02": "drop", "sub-BBB2": "add", "sub-CCC02": "add"}
    assert_dataset_unchanged(dataset)

    write_files(
        output_dir,
        {name: text for name, text in DATASET.items() if name.startswith("sub-")},
    )
    assert Counter(
        jobs.reconcile_dataset(spark, None, dataset_root=output_dir).collect()
    ) == Counter(first_df.collect())


def test_compare_study_tables_ignores_number_formatting_and_order(
    spark, dataset, tmp_path
):
    edited_tsv = "participant_id\tces_d\nsub-NEW\t1\nsub-CCC02\t9.0\nsub-AAA01\t13\nsub-CCC01\t7\nsub-CCC01\t7\n"
    new_root = write_files(
        tmp_path / "edited", DATASET | {"phenotype/ces.tsv": edited_tsv}
    )
    assert sorted(
        jobs.compare_study_tables(spark, None, new_root, dataset).collect()
    ) == [
        ("ces", "sub-AAA01", "changed", 1, 1),
        ("ces", "sub-AAA02", "removed", 1, 0),
        ("ces", "sub-CCC01", "changed", 0, 1),
        ("ces", "sub-NEW", "added", 0, 1),
    ]


def test_add_from_wide_dataframe_populates_each_table_and_ignores_unknown_columns(
    spark,
):
    tables = {
        "participants": spark.createDataFrame(
            [("sub-1", 25)], "participant_id string, age int"
        ),
        "panas_state": spark.createDataFrame(
            [], "participant_id string, panas_s_NA string"
        ),
    }
    new_df = spark.createDataFrame(
        [("sub-1", 40, 15, 9)],
        "participant_id string, age int, panas_s_NA int, shoe int",
    )
    study = roster.add_participants(
        Study.from_frames(tables), roster.to_additions(new_df)
    )
    assert sorted(study.frame("participants").collect()) == [
        ("sub-1", "25"),
        ("sub-1", "40"),
    ]
    assert study.frame("panas_state").first().asDict() == {
        "participant_id": "sub-1",
        "panas_s_NA": "15",
    }


def test_add_and_drop_participants_from_tsv(spark, dataset, tmp_path, output_dir):
    write_files(
        tmp_path,
        {
            "new.tsv": "ces_d\tparticipant_id\n5.0\tsub-A\n",
            "gone.tsv": "participant_id\nsub-AAA02",
        },
    )
    jobs.add_participants(
        spark, None, tmp_path / "added", dataset, tmp_path / "new.tsv"
    )
    jobs.drop_participants(
        spark, None, output_dir, tmp_path / "added", tmp_path / "gone.tsv"
    )
    assert (output_dir / "phenotype/ces.tsv").read_text() == (
        "participant_id\tces_d\nsub-A\t5\nsub-AAA01\t12\nsub-CCC01\t7\nsub-CCC02\t9\n"
    )
    assert (
        output_dir / "phenotype/sleep diary.tsv"
    ).read_text() == "participant_id\thours\nsub-A\tn/a\n"


def test_dropping_all_participants_writes_header_only_files(
    spark, data_dir, output_dir
):
    input_dir = data_dir(
        participants=[{"participant_id": "sub-1"}],
        roster_changes=[change(1, "sub-1", "drop")],
    )
    assert jobs.drop_participants(spark, input_dir, output_dir).isEmpty()
    for table in STUDY_TABLES:
        assert (output_dir / table.file_name).read_text() == "\t".join(
            table.header
        ) + "\n"


def test_add_participants_reports_non_integer_values(spark, data_dir, output_dir):
    input_dir = data_dir(
        roster_changes=[change(1, "sub-1", "add", age="24.5", kss="3.0")]
    )
    jobs.add_participants(spark, input_dir, output_dir)
    expected_row = {
        "table_name": "participants",
        "participant_id": "sub-1",
        "column_name": "age",
        "cell": "24.5",
    }
    assert report(output_dir, "not_whole_cells") == [expected_row]


def test_strict_sorting_fails_before_writing(spark, data_dir, output_dir):
    input_dir = data_dir(
        phenotypes=[{"participant_id": "sub-1", "table_name": "ces", "ces_d": "2.5"}]
    )
    with pytest.raises(NonIntegerValueError, match="ces.ces_d of sub-1 is '2.5'"):
        jobs.sort_tables(spark, input_dir, output_dir, strict=True)
    assert not output_dir.exists()


def test_interrupted_replay_preserves_input_and_retry_is_idempotent(
    spark, dataset, data_dir, output_dir, monkeypatch
):
    input_dir = data_dir(
        roster_changes=[change(1, "sub-NEW", "add"), change(2, "sub-NEW", "hold")]
    )
    original_write = SortedLines.write

    def write_then_interrupt(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SortedLines, "write", write_then_interrupt)
        jobs.replay_roster_changes(spark, input_dir, output_dir, dataset)
    assert_dataset_unchanged(dataset)
    with pytest.raises(UnreadableFileError, match="has not finished"):
        read_study(spark, output_dir)
    with pytest.raises(FileExistsError):
        jobs.add_participants(spark, input_dir, output_dir, dataset)

    jobs.replay_roster_changes(spark, input_dir, output_dir, dataset)
    assert (output_dir / "participants.tsv").read_text().count("sub-NEW") == 1
    assert [row["change_id"] for row in report(output_dir, "unknown_requests")] == [2]


def test_read_phenotypes_selects_schema_by_file_stem(spark, dataset, tmp_path):
    tables = read_phenotypes(spark, dataset)
    assert tables["ces"].dtypes == [("participant_id", "string"), ("ces_d", "bigint")]
    assert tables["sleep diary"].collect() == [("sub-AAA02", "07.50")]
    assert read_phenotypes(spark, tmp_path) == {}


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("participant_id\tces_d\na\t2.5", NonIntegerValueError),
        ("ces_d\n1", MissingColumnsError),
        ("", UnreadableFileError),
    ],
)
def test_read_phenotypes_rejects_invalid_file(spark, tmp_path, text, error):
    with pytest.raises(error):
        read_phenotypes(spark, write_files(tmp_path, {"phenotype/ces.tsv": text}))


def test_read_tsv_works_across_spark_sessions(spark, tmp_path):
    path = write_files(tmp_path, {"a.tsv": "x\n1\n"}) + "/a.tsv"
    assert [
        read_tsv(session, path).first()["x"]
        for session in (spark, spark.newSession(), spark)
    ] == ["1"] * 3


def test_dataframe_round_trips_through_tsv(spark, output_dir):
    df = spark.createDataFrame(
        [(2, 'a"b', None), (1, " x\ty ", "é")], ["line", 'say "it"', "a.b"]
    )
    with open_run(spark, "export", output_dir) as run:
        write_tsv(run, "table.tsv", df, ["line"])
    text = (output_dir / "table.tsv").read_text(encoding="utf-8")
    assert text == 'line\t"say ""it"""\ta.b\n1\t" x\ty "\té\n2\t"a""b"\tn/a\n'
    loaded_df = read_tsv(spark, output_dir / "table.tsv")
    assert (loaded_df.columns, sorted(loaded_df.collect())) == (
        df.columns,
        [("1", " x\ty ", "é"), ("2", 'a"b', None)],
    )


def test_analysis_table_has_metadata_for_all_columns_of_partial_dataset(
    spark, dataset, output_dir
):
    analysis_table(spark, None, output_dir, dataset)
    analysis_df = spark.read.parquet(str(output_dir / "analysis_table.parquet"))
    assert analysis_df.orderBy("participant_id").select(
        "age", "sex", "ces_d", "kss"
    ).first() == (25, None, 12, None)
    assert all(field.metadata["Description"] for field in analysis_df.schema)
    assert analysis_df.schema["age"].metadata["Units"] == "year"
    assert list(
        json.loads((output_dir / "analysis_table.json").read_text())["sex"]["Levels"]
    ) == ["m", "f", "o"]


def test_merge_roster_files_upserts_into_existing_roster(
    spark, dataset, data_dir, output_dir
):
    body = "age\tparticipant_id\tcap.size\n40\tsub-AAA01\t56\n"
    input_dir = data_dir(
        tsv_files=[
            {
                "file_id": 1,
                "file_name": "participants.tsv",
                "received_at": NOON,
                "body": body,
            }
        ]
    )
    merge_roster_files(spark, input_dir, output_dir, dataset)
    assert (output_dir / "participants.tsv").read_text().splitlines()[:4] == [
        "participant_id\tspecies\tage\tlab\tcap.size\tsex\thandedness\treplication",
        "sub-AAA01\tn/a\t40\tn/a\t56\tn/a\tn/a\tn/a",
        "sub-AAA02\tn/a\t31\tAAA\tn/a\tn/a\tn/a\tn/a",
        "sub-BBB10\tn/a\tn/a\tBBB\t058\tn/a\tn/a\tn/a",
    ]
