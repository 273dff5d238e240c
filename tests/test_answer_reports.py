"""Tests for the answer, item and scale reports, with hand-computed expected results."""

from datetime import timedelta

import pytest
from pytest import approx

from cohortframe.model.instruments import BFI, CESD, ITEM_COLUMNS, STAI_TRAIT
from cohortframe.plans.item_analysis import jobs
from cohortframe.streaming.jobs import stream_export_checks, stream_phenotype_upsert
from tests.comparison import collect_sorted_rows
from tests.tables import LAB, NOON, sheet


def make_sparse_response(response_id, **values):
    """Build a response row in which only the given items are answered."""
    return sheet(response_id) | dict.fromkeys(ITEM_COLUMNS) | values


def test_range_check_is_inclusive_and_counts_duplicate_responses(spark, data_dir):
    responses = [
        make_sparse_response(
            1, cesd_1="0", cesd_2="3", cesd_3="2,5", bisbas_1="4.01", ehi_r_10="-inf"
        )
    ] * 2 + [make_sparse_response(2, export_id=2, kss="1.5")]
    result = jobs.check_ranges(spark, data_dir(responses=responses))
    assert collect_sorted_rows(result.where("n_values > 0")) == [
        (1, "bisbas", 2, 4.01, 4.01, 2, False),
        (1, "cesd", 4, 0, 3, 0, True),
        (1, "ehi", 2, -float("inf"), -float("inf"), 2, False),
        (2, "kss", 1, 1.5, 1.5, 0, True),
    ]
    assert [row[2:] for row in collect_sorted_rows(result.where("n_values = 0"))] == [
        (0, None, None, 0, True)
    ] * 12


def test_invalid_answer_is_reported_once_with_first_failed_check(spark, data_dir):
    answers = dict(zip(CESD.items, ["3d", "3.5", "2.5", "inf", "3.0", " 3", "n/a", ""]))
    assert collect_sorted_rows(
        jobs.unusable_answers(
            spark,
            data_dir(responses=[make_sparse_response(7, lab=None, **answers)] * 2),
        )
    ) == [
        (7, "cesd_1", 1, None, "3d", "not_a_number"),
        (7, "cesd_2", 1, None, "3.5", "out_of_range"),
        (7, "cesd_3", 1, None, "2.5", "fraction"),
        (7, "cesd_4", 1, None, "inf", "out_of_range"),
    ]


def test_item_statistics_use_in_range_answers_and_keep_null_lab(spark, data_dir):
    responses = [
        make_sparse_response(response_id, kss=answer)
        for response_id, answer in enumerate(["1", "9", "5", "10", "x"])
    ] * 2 + [make_sparse_response(9, lab=None, kss="9")]
    assert collect_sorted_rows(
        jobs.item_statistics(spark, data_dir(responses=responses)).where("item = 'kss'")
    ) == [
        (None, "kss", 0, 0, 1, 0, 1, 9, None),
        ("AAA", "kss", 1, 1, 3, 1, 1, 5, approx(4)),
    ]


def test_straightlining_requires_contiguous_run_of_three_quarters_of_items(
    spark, data_dir
):
    answer_sets = [
        ["0", "1", *["9", "9.0"] * 7, "9"],
        ["2"] * 14,
        [*["2"] * 9, None, *["2"] * 10],
    ]
    responses = [
        make_sparse_response(response_id, **dict(zip(CESD.items, answers)))
        for response_id, answers in enumerate(answer_sets)
    ]
    responses += [make_sparse_response(3, **dict.fromkeys(BFI.items[3:], "4"))] * 2
    result = jobs.straightlined_responses(spark, data_dir(responses=responses))
    assert collect_sorted_rows(result) == [
        (0, "cesd", "sub-AAA0", 15, 3, 9),
        (3, "bfi", "sub-AAA3", 12, 4, 4),
    ]


@pytest.fixture
def openness(data_dir):
    """Data with three valid responses: keyed item variances are 1, 1 and 0, and the totals (6, 9, 9) have variance 3."""
    answer_sets = ["174", "254", "364", "118", "11x"]
    responses = [
        make_sparse_response(
            response_id, **dict(zip(("bfi_5", "bfi_10", "bfi_15"), answers))
        )
        for response_id, answers in enumerate(answer_sets)
    ]
    return data_dir(
        responses=[
            *responses,
            responses[0],
            responses[1] | {"response_id": 9, "lab": "unlisted"},
        ],
        labs=[LAB],
    )


def test_cronbach_alpha_uses_complete_responses_with_supported_item_order(
    spark, openness
):
    assert collect_sorted_rows(jobs.scale_reliability(spark, openness)) == [
        ("AAA", "bfi_ope", 3, approx(3 / 2 * (1 - 2 / 3)))
    ]


def test_item_rest_correlation_is_null_for_constant_item(spark, openness):
    assert collect_sorted_rows(jobs.item_rest_correlations(spark, openness)) == [
        ("bfi_ope", "", "bfi_10", 3, approx(0.5)),
        ("bfi_ope", "", "bfi_15", 3, None),
        ("bfi_ope", "", "bfi_5", 3, approx(0.5)),
    ]


def test_actual_item_order_ranks_first_regardless_of_declared_order(spark, data_dir):
    def make_german_response(response_id, level, lab):
        reversed_items = STAI_TRAIT.keys["ger-1"].reversed_items
        return make_sparse_response(
            response_id,
            lab=lab,
            **{
                f"stai_t_{n}": str(5 - level if n in reversed_items else level)
                for n in range(1, 21)
            },
        )

    responses = [
        make_german_response(i, i % 4 + 1, "AAA" if i < 5 else "too few")
        for i in range(9)
    ]
    # The English key reverse-scores two more items, so the total changes by 16 when each of the 20 items changes by 1.
    assert collect_sorted_rows(
        jobs.item_order_check(spark, data_dir(responses=responses * 2, labs=[LAB]))
    ) == [
        ("AAA", "stai_trait", "en-1", 5, approx(20 / 19 * (1 - 20 / 16**2)), 2, True),
        ("AAA", "stai_trait", "ger-1", 5, approx(1), 1, False),
    ]


def test_retest_is_first_response_at_least_one_week_later(spark, data_dir):
    submissions = [
        ("a", 0, "2"),
        ("a", 0, "9"),
        ("a", 167, "9"),
        ("a", 168, "3"),
        ("a", 168, "9"),
        ("b", 0, None),
        ("b", 1, "4"),
        ("b", 400, "7"),
        ("n/a", 0, "1"),
        ("n/a", 400, "9"),
    ]
    responses = [
        make_sparse_response(
            response_id,
            participant_id=participant_id,
            submitted_at=NOON + timedelta(hours=hours),
            kss=answer,
        )
        for response_id, (participant_id, hours, answer) in enumerate(submissions)
    ]
    result = jobs.retest_reliability(
        spark, data_dir(responses=responses * 2, labs=[LAB])
    )
    assert collect_sorted_rows(result) == [("kss", 2, 2, approx(1))]


def test_shift_with_insufficient_evidence_is_undetermined(spark, data_dir):
    baseline = [
        make_sparse_response(i, export_id=0, kss=str(i % 5 + 2)) for i in range(10, 200)
    ]
    out_of_range = [
        make_sparse_response(1, export_id=1, kss="10"),
        make_sparse_response(2, export_id=2, kss="99"),
        make_sparse_response(3, export_id=3, kss="44"),
    ]
    assert collect_sorted_rows(
        jobs.diagnose_rejected_exports(
            spark, data_dir(responses=baseline + out_of_range)
        )
    ) == [
        (1, "kss", 1, 1, "undetermined", None),
        (2, "kss", 1, 1, "missing_code", None),
        (3, "kss", 1, 1, "typing_slips", None),
    ]


def test_upsert_does_not_overwrite_with_null_score_or_undated_response(spark, data_dir):
    submissions = [
        (NOON, "3"),
        (NOON, "4.5"),
        (NOON + timedelta(days=1), "10"),
        (None, "8"),
    ]
    responses = [
        make_sparse_response(
            response_id, participant_id="a", submitted_at=submitted_at, kss=answer
        )
        for response_id, (submitted_at, answer) in enumerate(submissions)
    ]
    input_dir = data_dir(
        responses=[
            *responses * 2,
            make_sparse_response(9, participant_id="NA", kss="1"),
        ],
        labs=[LAB],
    )
    assert collect_sorted_rows(stream_phenotype_upsert(spark, input_dir)) == [
        ("a", "kss", 4.5, 1, NOON)
    ]


def test_alert_reports_earliest_received_invalid_response(spark, data_dir):
    responses = [
        make_sparse_response(1, kss="0", received_at=NOON + timedelta(days=1)),
        make_sparse_response(3, kss="10"),
        make_sparse_response(2, kss="11"),
        make_sparse_response(4, kss="9"),
        make_sparse_response(5, export_id=2),
    ]
    assert collect_sorted_rows(
        stream_export_checks(spark, data_dir(responses=responses * 2))
    ) == [(1, "kss", 3, 4, 2, NOON)]
