"""Tests for ingesting delivered files from the input table and from directories, with hand-computed expected results."""

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cohortframe.errors import UnsupportedOptionError
from cohortframe.model.instruments import BFI, STAI_STATE
from cohortframe.plans.deliveries import jobs
from cohortframe.sources.inputs import Inputs
from tests.tables import LAB, NOON, report, write_files

QUESTIONNAIRES_PATH = "sourcedata/questionnaires.tsv"
BFI_HEADER = "\t".join(["participant_id", *map(str.upper, BFI.items)])


def make_delivery_row(file_id, body, file_name=QUESTIONNAIRES_PATH, lab="AAA", hours=0):
    return {
        "file_id": file_id,
        "lab": lab,
        "file_name": file_name,
        "received_at": NOON + timedelta(hours=hours),
        "body": body,
    }


def test_each_file_gets_first_matching_validation_status(spark, data_dir):
    files = [
        make_delivery_row(1, 'participant_id\tkss\n"open', "notes.tsv"),
        make_delivery_row(2, "participant_id\n", "notes.tsv"),
        make_delivery_row(3, "Participant_ID\tkss\na\t2.5\n", "phenotype/kss.tsv"),
        make_delivery_row(4, "participant_id\tKSS\na\t2.5\n", "phenotype/kss.tsv"),
        make_delivery_row(
            5, "participant_id\tkss\na\t3\n\nb\t2.5", "phenotype/kss.tsv"
        ),
        make_delivery_row(
            6,
            "\ufeffkss\tparticipant_id\tkss\r\n99.0\ta\tx\r\nn/a\r\n",
            "phenotype/kss.tsv",
        ),
    ]
    assert sorted(jobs.check_tsv_files(spark, data_dir(tsv_files=files)).collect()) == [
        (1, "unreadable", None, None),
        (2, "unknown_name", 0, 1),
        (3, "no_id_column", 1, 2),
        (4, "lacks_columns", 1, 2),
        (5, "not_whole", 2, 2),
        (6, "ok", 2, 3),
    ]


def test_item_columns_must_be_uppercase(spark, data_dir):
    header = BFI_HEADER.replace("BFI_2\t", "bfi_2\t").replace("BFI_10", "KSS")
    files = [
        make_delivery_row(1, header),
        make_delivery_row(2, header, "other.tsv"),
        make_delivery_row(3, None),
    ]
    rows = jobs.check_item_columns(spark, data_dir(tsv_files=files)).collect()
    assert len(rows) == 8
    assert sorted(row for row in rows if row["status"] != "absent") == [
        (1, "bfi", 13, "partial", "BFI_2,BFI_10"),
        (1, "kss", 1, "complete", None),
    ]


def test_large_file_is_read_in_blocks_with_continuous_row_numbers_and_single_status(
    spark, tmp_path, large_plans
):
    body = "participant_id\tkss\n" + "".join(
        f'"sub\n{row_no}"\t{row_no}\n' for row_no in range(1, 121)
    )
    files = {
        "phenotype/kss.tsv": body + "late\t2.5\n",
        "flawed.tsv": body + "a\tb\tc\n" + body,
        "empty.tsv": "",
    }
    dataset_root = write_files(
        tmp_path, files | {"wide.tsv": "h" * 20_000 + "\nonly\n"}
    )
    blocks = (
        Inputs(spark, None, dataset_root)
        .tsv_files()
        .where("file_name = 'phenotype/kss.tsv'")
    )
    assert blocks.selectExpr("spark_partition_id()").distinct().count() > 2
    statuses = jobs.check_tsv_files(spark, None, dataset_root).drop("file_id").collect()
    assert sorted(statuses) == [
        ("not_whole", 121, 2),
        ("unknown_name", 1, 1),
        *[("unreadable", None, None)] * 2,
    ]
    cells = (
        jobs.read_tsv_cells(spark, None, dataset_root=dataset_root)
        .where("column_name = 'kss'")
        .select("row_no", "cell")
    )
    assert sorted(cells.collect()) == [
        *((row_no, str(row_no)) for row_no in range(1, 121)),
        (121, "2.5"),
    ]


def test_phenotype_file_stem_need_not_be_a_valid_directory_name(
    spark, data_dir, output_dir
):
    stem = "é=%" * 90
    input_dir = data_dir(
        tsv_files=[
            make_delivery_row(
                1, "participant_id\thours\na\t7\n", f"phenotype/{stem}.tsv"
            )
        ]
    )
    assert jobs.read_phenotype_files(spark, input_dir, output_dir).collect() == [
        (1, 1, "hours", stem, "a", None, "7")
    ]
    assert pq.read_table(output_dir / "other_phenotypes.parquet")[
        "table_name"
    ].to_pylist() == [stem]


def test_import_keeps_latest_accepted_row_per_participant_and_instrument(
    spark, data_dir, output_dir
):
    stai_header = "\t".join(
        ["participant_id", "KSS", *map(str.upper, STAI_STATE.items)]
    )
    files = [
        make_delivery_row(9, stai_header + "\nb\t2" + "\t1" * 19 + "\nc\t4\nn/a\t5\n"),
        make_delivery_row(2, "participant_id\tKSS\na\t3\nc\t8\n", hours=1),
        make_delivery_row(3, "participant_id\tKSS\na\t6\na\t7\nc\t\n", hours=1),
        make_delivery_row(4, "participant_id\tKSS\na\t1\nNA\t10\n", hours=2),
        make_delivery_row(5, '"open'),
    ]
    scores = jobs.import_questionnaire_files(
        spark, data_dir(tsv_files=files, labs=[LAB]), output_dir
    )
    assert sorted(scores.collect()) == [
        ("a", "kss", 3, 2, 7.0, None),
        ("b", "kss", 9, 1, 2.0, None),
        ("b", "stai_t_state", 9, 1, None, None),
        ("c", "kss", 3, 3, None, None),
        ("c", "stai_t_state", 9, 2, 50.0, None),
    ]
    tables = {
        name: (output_dir / f"phenotype/{name}.tsv").read_text()
        for name in ("kss", "stai_t", "ces")
    }
    assert tables == {
        "kss": "participant_id\tkss\na\t7\nb\t2\nc\tn/a\n",
        "stai_t": "participant_id\tstai_t_state\tstai_t_trait\nb\tn/a\tn/a\nc\t50\tn/a\n",
        "ces": "participant_id\tces_d\n",
    }
    assert (
        len(
            json.loads((output_dir / "phenotype/kss.json").read_text())["kss"]["Levels"]
        )
        == 9
    )
    assert [
        (row["participant_id"], row["unstorable"])
        for row in report(output_dir, "unstorable_scores")
    ] == [("b", 48.5)]
    assert sorted(
        (row["file_id"], row["row_no"]) for row in report(output_dir, "rows_without_id")
    ) == [(4, 2), (9, 3)]
    assert [row["file_id"] for row in report(output_dir, "unreadable_files")] == [5]
    assert {"file_id": 4, "instrument": "kss", "reason": "out_of_range"} in report(
        output_dir, "skipped_instruments"
    )


def test_scores_file_or_directory_with_explicit_item_orders_and_no_input_tables(
    spark, tmp_path
):
    body = BFI_HEADER + "\nsub-1\t7\t\t" + "\t".join("1" * 13)
    input_dir = write_files(
        tmp_path,
        {f"{lab}/{QUESTIONNAIRES_PATH}": body for lab in ("AAA", "BBB")}
        | {"own.tsv": body},
    )
    os.utime(tmp_path / "BBB" / QUESTIONNAIRES_PATH, (0, 0))
    orders = {"AAA": {"bfi": "ger-1"}, "BBB": {"bfi": ""}}
    single_file_scores = jobs.score_questionnaire_files(
        spark, None, files=f"{input_dir}/own.tsv", lab="BBB", orders=orders
    )
    assert dict(single_file_scores.select("score_name", "score").collect()) == {
        "bfi_ext": 3,
        "bfi_agr": None,
        "bfi_con": 15,
        "bfi_neg": 9,
        "bfi_ope": 9,
    }
    latest_scores = jobs.import_questionnaire_files(
        spark, None, files=input_dir, orders=orders
    )
    assert dict(latest_scores.select("score_name", "number_value").collect()) == {
        "bfi_ext": 12,
        "bfi_agr": 9,
        "bfi_con": 15,
        "bfi_neg": 9,
        "bfi_ope": 3,
    }


@pytest.mark.parametrize("given", [{"bfi": "fr-1"}, {"bfi": None}, {"cesd": "any"}])
def test_unsupported_item_order_raises_before_writing_output(
    spark, data_dir, output_dir, given
):
    with pytest.raises(UnsupportedOptionError):
        jobs.import_questionnaire_files(
            spark, data_dir(), output_dir, orders={"AAA": given}
        )
    assert not output_dir.exists()
