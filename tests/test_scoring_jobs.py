"""Tests for the outputs and reports of the scoring and ingestion jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cohortframe.plans.deliveries import jobs as deliveries
from cohortframe.plans.item_analysis.jobs import diagnose_rejected_exports
from tests.tables import LAB, NOON, report, sheet, write_files


def to_sorted_tuples(rows, *columns):
    return sorted(tuple(row[column] for column in columns) for row in rows)


def build_file_records(*files):
    return [
        {
            "file_id": file_id,
            "lab": "AAA",
            "file_name": name,
            "received_at": NOON,
            "body": body,
        }
        for file_id, (name, body) in enumerate(files, start=1)
    ]


def test_reads_cells_from_directory_and_quarantines_unreadable_files(
    spark, tmp_path, output_dir
):
    input_dir = write_files(
        tmp_path / "inbox",
        {"a/_one.tsv": "x\ty\n01\tn/a\n", "empty.tsv": "", "notes.txt": "x\n1"},
    )
    cells_df = deliveries.read_tsv_cells(spark, None, output_dir, input_dir)
    assert to_sorted_tuples(cells_df.collect(), "column_name", "cell") == [
        ("x", "01"),
        ("y", None),
    ]
    assert to_sorted_tuples(
        report(output_dir, "unreadable_files"), "file_name", "reason"
    ) == [("empty.tsv", "no_header")]


def test_writes_one_typed_table_per_phenotype_file_stem(spark, data_dir, output_dir):
    files = build_file_records(
        ("phenotype/ces.tsv", "note\tces_d\tparticipant_id\nok\t12.0\tsub-1"),
        ("phenotype/ces.tsv", "participant_id\tces_d\nsub-2\t3\nsub-3\t3.5"),
        ("phenotype/diary.tsv", "participant_id\tces_d\nsub-1\t3.5"),
        ("phenotype/kss.tsv", "kss\n3"),
    )
    deliveries.read_phenotype_files(spark, data_dir(tsv_files=files), output_dir)
    typed_rows = pq.read_table(output_dir / "phenotype/ces.parquet").to_pylist()
    assert to_sorted_tuples(typed_rows, "participant_id", "ces_d", "other_cells") == [
        ("sub-1", 12, [("note", "ok")])
    ]
    assert (output_dir / "other_phenotypes.parquet/stem=diary").is_dir()
    assert to_sorted_tuples(
        report(output_dir, "rejected_files"), "file_id", "reason"
    ) == [(2, "not_whole"), (4, "no_id_column")]


def test_writes_merged_roster_and_quarantines_rows_without_id(
    spark, data_dir, output_dir
):
    files = build_file_records(
        ("participants.tsv", "age\tparticipant_id\n30\tsub-2\n31\tsub-2\n5\t"),
        ("participants.tsv", '"'),
    )
    participants = [
        {"participant_id": "sub-2", "sex": "f"},
        {"participant_id": "sub-1"},
    ]
    deliveries.merge_roster_files(
        spark, data_dir(tsv_files=files, participants=participants), output_dir
    )
    lines = (
        (output_dir / "participants.tsv").read_text().replace("\tn/a", "").splitlines()
    )
    assert lines[1:] == ["sub-1", "sub-2\t31"]
    assert to_sorted_tuples(
        report(output_dir, "rows_without_id"), "file_id", "row_no"
    ) == [(1, 3)]
    assert to_sorted_tuples(
        report(output_dir, "unreadable_files"), "file_id", "body"
    ) == [(2, '"')]


def test_reports_skipped_instruments_per_questionnaire_file(
    spark, data_dir, output_dir
):
    file_name = "sourcedata/questionnaires.tsv"
    files = build_file_records(
        (file_name, "KSS\n3\n10"), (file_name, "KSS\n4"), (file_name, "KSS")
    )
    deliveries.score_questionnaire_files(
        spark, data_dir(tsv_files=files, labs=[LAB]), output_dir
    )
    assert to_sorted_tuples(
        pq.read_table(output_dir / "scores.parquet").to_pylist(), "file_id", "score"
    ) == [(2, 4)]
    skipped = to_sorted_tuples(
        report(output_dir, "skipped_instruments"), "file_id", "instrument", "reason"
    )
    assert {
        (1, "kss", "out_of_range"),
        (2, "bfi", "lacks_columns"),
        (3, "bfi", "lacks_columns"),
    } <= set(skipped)
    assert len(skipped) == 8 + 7 + 7


def test_diagnoses_likely_cause_of_rejected_exports(spark, data_dir):
    exports = [
        ["0", "0", "8"],
        ["10", "10", "2", None],
        ["0", "0", "9"],
        ["99", "-9", "5"],
        ["99", "inf"],
    ]
    exports += [["0"], ["9"]]
    cells = [
        (export_id, cell)
        for export_id, answers in enumerate(exports)
        for cell in answers
    ]
    responses = [
        sheet(index, export_id=export_id, kss=cell)
        for index, (export_id, cell) in enumerate(cells)
    ]
    assert sorted(
        diagnose_rejected_exports(spark, data_dir(responses=responses)).collect()
    ) == [
        (0, "kss", 3, 2, "shifted_scale", 1),
        (1, "kss", 3, 2, "shifted_scale", -1),
        (2, "kss", 3, 2, "typing_slips", None),
        (3, "kss", 3, 2, "missing_code", None),
        (4, "kss", 2, 2, "typing_slips", None),
        (5, "kss", 1, 1, "undetermined", None),
    ]
