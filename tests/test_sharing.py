"""Tests for splitting the study into per-task datasets and pseudonymizing it. All secrets are dummy test values."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from cohortframe.errors import CurationError
from cohortframe.operators import pseudonyms
from cohortframe.plans.sharing import jobs
from tests.tables import manifest_row, report
from tests.test_study_files import change

PATHS = [
    "/sub-AAA1/eeg/sub-AAA1_task-rest_eeg.edf",
    "/sub-AAA1/ses-2/eeg/sub-AAA1_ses-2_task-odd_eeg.bdf",
    "/sub-AAA1/sub-AAA1_scans.tsv",
    "/sub-AAA1/notes.txt",
    "/sub-AAA2/eeg/sub-AAA2_task-odd_eeg.json",
    "/sub-BBB3/eeg/sub-BBB3_task-rest_eeg.edf",
    "/task-rest_eeg.json",
    "/task-unrecorded_eeg.json",
]


@pytest.fixture
def folder(data_dir):
    return data_dir(
        participants=[
            {"participant_id": "sub-AAA1", "age": "25.0"},
            {"participant_id": "sub-AAA2"},
            {"age": "3"},
        ],
        phenotypes=[
            {"participant_id": f"sub-AAA{number}", "table_name": "kss", "kss": "4"}
            for number in (1, 1, 2)
        ],
        file_manifest=list(map(manifest_row, PATHS)),
        roster_changes=[change(1, "sub-AAA2", "drop"), change(2, "sub-BBB3", "add")],
    )


def test_extracts_one_dataset_per_task_with_only_its_subjects(
    spark, folder, output_dir, monkeypatch
):
    monkeypatch.setattr(jobs, "DATASETS_PER_SORT", 1)
    front_matter = {"readme": "Hello", "description": {"Name": "N"}}
    jobs.extract_task_datasets(spark, folder, output_dir, front_matter=front_matter)

    def read_lines(relative_path):
        return (output_dir / relative_path).read_text().splitlines()

    assert sorted(path.name for path in output_dir.iterdir()) == [
        "derivatives",
        "task-odd",
        "task-rest",
    ]
    assert read_lines("task-rest/participants.tsv")[1:] == [
        "sub-AAA1\tn/a\t25\tn/a\tn/a\tn/a\tn/a",
        "sub-BBB3\thomo sapiens\tn/a\tn/a\tn/a\tunassigned\tBBB",
    ]
    assert read_lines("task-odd/phenotype/kss.tsv") == [
        "participant_id\tkss",
        "sub-AAA1\t4",
        "sub-AAA1\t4",
    ]
    assert read_lines("task-odd/phenotype/ces.tsv") == ["participant_id\tces_d"]
    assert read_lines("task-odd/derivatives/files.tsv") == ["path", *PATHS[1:3]]
    assert read_lines("task-rest/derivatives/files.tsv") == [
        "path",
        PATHS[0],
        PATHS[2],
        *PATHS[5:7],
    ]
    assert (
        read_lines("task-odd/README") == ["Hello"]
        and (output_dir / "task-odd/phenotype/kss.json").exists()
    )
    assert (
        json.loads((output_dir / "task-rest/dataset_description.json").read_text())[
            "Name"
        ]
        == "N"
    )
    with pytest.raises(FileExistsError):
        jobs.extract_task_datasets(spark, folder, output_dir)


def test_pseudonym_collision_fails_job_before_writing_output(
    spark, small_study_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(pseudonyms, "PSEUDONYM_DIGITS", 1)
    with pytest.raises(CurationError, match="more than one id"):
        jobs.pseudonymize_release(spark, small_study_dir, output_dir)
    assert not output_dir.exists()
