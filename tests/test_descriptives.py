"""Tests for descriptive statistics of the stored scores, with hand-computed expected results."""

import json
from collections import Counter

import pytest
from pytest import approx

from cohortframe.catalog import sql
from cohortframe.plans.analysis import jobs
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import study_tables


@pytest.fixture
def study(data_dir):
    """Return a factory that writes a data directory with one participant per input row. Every table row is duplicated."""

    def make_study(columns, rows):
        tables = study_tables([dict(zip(columns.split(), row)) for row in rows])
        return data_dir(**{name: table_rows * 2 for name, table_rows in tables.items()})

    return make_study


def test_rollup_distinguishes_null_lab_from_subtotal(spark, study):
    input_dir = study(
        "replication lab sex handedness age",
        [
            ("r", "A", "f", "l", 20),
            ("r", "A", "m", "r", 30),
            ("r", None, "F", "a", 70),
            ("r", None, "o", None, 999),
        ],
    )
    total = (4, 1, 1, 1, 1, 1, 1, 40, approx(700**0.5), 30)
    assert collect_sorted_rows(jobs.demographics_rollup(spark, input_dir)) == [
        ("all", None, None, *total),
        ("lab", "r", None, 2, 0, 0, 1, 0, 0, 1, 70, None, 70),
        ("lab", "r", "A", 2, 1, 1, 0, 1, 1, 0, 25, approx(50**0.5), 25),
        ("replication", "r", None, *total),
    ]


def test_group_of_five_is_not_rare_but_counts_towards_age_band(spark, study):
    input_dir = study(
        "lab age", [("A", 20)] * 5 + [("A", 29)] * 4 + [("A", 30), ("A", None)]
    )
    assert collect_sorted_rows(jobs.rare_demographic_groups(spark, input_dir)) == [
        ("A", None, None, None, 1, 1),
        ("A", 29, None, None, 4, 9),
        ("A", 30, None, None, 1, 1),
    ]


def test_tied_scores_get_midrank_percentile(spark, study):
    input_dir = study(
        "sex age kss",
        [
            ("f", 20, 1),
            ("f", 25, 4),
            ("f", 29, 4),
            ("f", 21, 9),
            ("f", 30, 4),
            (None, 20, 4),
        ],
    )
    assert [
        row[2:] for row in collect_sorted_rows(jobs.score_norms(spark, input_dir))
    ] == [
        (20, 1, 1, 4, 12.5),
        (20, 4, 2, 4, 50),
        (20, 9, 1, 4, 87.5),
        (30, 4, 1, 1, 50),
    ]


@pytest.fixture
def two_labs(study):
    return study(
        "lab kss ces_d",
        [("A", 1, 5), ("A", 2, 5), ("A", 3), ("B", 7), ("B", 7), (None, 9)],
    )


def test_z_scores_are_null_for_lab_with_zero_variance(spark, two_labs):
    result = (
        jobs.lab_standardized_scores(spark, two_labs)
        .where("score_name = 'kss'")
        .select("lab", "score", "n_lab", "z_score")
    )
    assert collect_sorted_rows(result) == [
        ("A", 1, 3, approx(-1)),
        ("A", 2, 3, approx(0)),
        ("A", 3, 3, approx(1)),
        *[("B", 7, 2, None)] * 2,
    ]


def test_lab_effects_match_one_way_anova(spark, two_labs):
    ss_between = 3 * (2 - 4) ** 2 + 2 * (7 - 4) ** 2
    ss_within = 2
    assert collect_sorted_rows(jobs.lab_effects(spark, two_labs)) == [
        ("ces_d", 2, 1, 5, None, None),
        (
            "kss",
            5,
            2,
            approx(4),
            approx(ss_between / (ss_between + ss_within)),
            approx(ss_between / (ss_within / 3)),
        ),
    ]


def test_rank_correlation_uses_pairwise_complete_observations(spark, study):
    result = jobs.score_correlations(
        spark,
        study("kss ces_d bis", [(1, 0, 7), (2, 30, 7), (2, 60), (1, None), (None, 10)]),
    )
    assert result.count() == 120
    assert collect_sorted_rows(result.where("n_participants > 0")) == [
        ("bis", "ces_d", 2, None, None),
        ("bis", "kss", 2, None, None),
        ("ces_d", "kss", 3, approx(0.75**0.5), approx(0.75**0.5)),
    ]


def test_codebook_lists_all_entries_with_labels(spark, study, output_dir):
    rows = jobs.publish_codebook(
        spark,
        study("kss ehi_lq sex", [("3.0", 12.5, "f"), (3, 101, "F"), (2.5,)]),
        output_dir,
    ).collect()
    counts = {
        (row["column_name"], row["entry"]): row["n_rows"]
        for row in rows
        if row["column_name"] in ("kss", "ehi_lq", "sex")
    }
    assert len(counts) == 11 + 3 + 5
    observed_entries = [
        ("kss", "invalid"),
        ("ehi_lq", "valid"),
        ("ehi_lq", "invalid"),
        ("ehi_lq", "missing"),
        ("sex", "f"),
        ("sex", "invalid"),
        ("sex", "missing"),
    ]
    assert {entry: count for entry, count in counts.items() if count} == {
        ("kss", "3"): 4
    } | dict.fromkeys(observed_entries, 2)
    assert (
        len({row["long_name"] for row in rows if row["long_name"]})
        == len({row[:2] for row in rows})
        == 20
    )
    labels = {
        (row["column_name"], row["label"]) for row in rows if row["label"] is not None
    }
    assert Counter(column for column, _ in labels) == {
        "ehi_handedness": 3,
        "handedness": 3,
        "kss": 9,
        "sex": 3,
    }
    assert len(list(output_dir.glob("phenotype/*.json"))) == 7
    assert {"LongName", "Description", "Units"} <= json.loads(
        (output_dir / "participants.json").read_text()
    )["age"].keys()


def test_codebook_counts_match_sql_reference(spark, study_dir):
    counts = jobs.publish_codebook(spark, study_dir).drop("long_name", "label")
    assert_same_rows(counts.toArrow(), run_sql(sql("codebook_counts"), study_dir))
