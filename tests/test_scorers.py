"""Tests for the questionnaire scorers, checked against hand-calculated scores."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortframe.errors import (
    CurationError,
    MissingColumnsError,
    OutOfRangeError,
    UnsupportedOptionError,
)
from cohortframe.model.dictionary import FIELDS
from cohortframe.model.instruments import (
    BFI,
    BISBAS,
    CESD,
    EHI,
    KSS,
    PANAS,
    RATING_SCALES,
    STAI_STATE,
    STAI_TRAIT,
)
from cohortframe.operators import scorers
from tests.comparison import get_physical_plan

N = None
STAI_ANSWERS = "34213121311221123424"
MIXED_ANSWERS = {
    CESD: "23102010200110012313",
    BISBAS: "342131213112211234243131",
    BFI: "312232223256315",
    PANAS: "33243424345151513414",
    STAI_STATE: STAI_ANSWERS,
    STAI_TRAIT: STAI_ANSWERS,
}

# Expected scores for: all minimum, all maximum, mixed, mixed missing item 1, the same with skipna, all null with skipna.
EXPECTED_SCORES = [
    (CESD, (), ["0", "60", "23", "N", "21", "0"]),
    (
        BISBAS,
        ("general",),
        [
            "22 16 16 20",
            "13 4 4 5",
            "22 10 11 14",
            "22 10 11 14",
            "22 10 11 14",
            "0 0 0 0",
        ],
    ),
    (
        BISBAS,
        ("en-2",),
        [
            "28 16 13 20",
            "7 4 7 5",
            "19 14 11 16",
            "N 14 11 16",
            "17 14 11 16",
            "0 0 0 0",
        ],
    ),
    (
        BFI,
        ("",),
        [
            "9 9 15 9 9",
            "15 15 9 15 15",
            "12 13 15 12 14",
            "N 13 15 12 14",
            "11 13 15 12 14",
            "12 " * 5,
        ],
    ),
    (
        BFI,
        ("ger-1",),
        [
            "9 9 9 9 3",
            "15 15 15 15 21",
            "10 11 15 11 5",
            "10 11 N 11 5",
            "10 11 16 11 5",
            "12 " * 5,
        ],
    ),
    (
        BFI,
        ("en-1",),
        [
            "9 9 9 9 3",
            "15 15 15 15 21",
            "11 17 15 10 7",
            "11 17 15 N 7",
            "11 17 15 11 7",
            "12 " * 5,
        ],
    ),
    (PANAS, ("en-1",), ["10 10", "50 50", "40 22", "40 N", "40 19", "0 0"]),
    (PANAS, ("ger-1",), ["10 10", "50 50", "23 39", "23 N", "23 36", "0 0"]),
    (STAI_STATE, ("ger-1",), ["50", "50", "49", "N", "49.5", "50"]),
    (STAI_STATE, ("en-1",), ["50", "50", "49", "N", "49.5", "50"]),
    (STAI_TRAIT, ("ger-1",), ["41", "59", "52", "N", "52.5", "50"]),
    (STAI_TRAIT, ("en-1",), ["47", "53", "56", "N", "56.5", "50"]),
]


def frame(spark, instrument, rows, data_type="string"):
    schema = ", ".join(f"{item.upper()} {data_type}" for item in instrument.items)
    return spark.createDataFrame([tuple(row) for row in rows], schema)


def values(scores_df):
    return [list(row) for row in scores_df.collect()]


@pytest.mark.parametrize(("instrument", "order", "expected"), EXPECTED_SCORES)
def test_scores_match_hand_calculated_values(spark, instrument, order, expected):
    scorer = getattr(scorers, f"score_{instrument.name}")
    n_items = len(instrument.items)
    mixed = MIXED_ANSWERS[instrument]
    rows = [
        str(instrument.low) * n_items,
        str(instrument.high) * n_items,
        mixed,
        ["refused", *mixed[1:]],
        [N] * n_items,
    ]
    expected_rows = [
        [N if score == "N" else float(score) for score in scores.split()]
        for scores in expected
    ]
    responses_df = frame(spark, instrument, rows)
    assert values(scorer(responses_df, *order)) == [
        *expected_rows[:4],
        [N] * len(instrument.scores),
    ]
    assert values(scorer(responses_df, *order, skipna=True)) == [
        *expected_rows[:3],
        *expected_rows[4:],
    ]


def test_kss_passes_numeric_answers_through(spark):
    assert values(
        scorers.score_kss(frame(spark, KSS, [["1"], ["9"], ["4.5"], ["tired"]]))
    ) == [[1], [9], [4.5], [N]]


def test_ehi_classifies_handedness_at_threshold_of_40(spark):
    def build_hand_answers(total):
        return ([2] * (total // 2) + [1] * (total % 2) + [N] * 10)[:10]

    cases = {
        (0, 20): ["r", 100],
        (20, 0): ["l", -100],
        (3, 7): ["r", 40],
        (7, 3): ["l", -40],
        (5, 11): ["a", 37.5],
    }
    cases |= {(10, 10): ["a", 0], (0, 1): ["r", 100], (0, 0): [N, N]}
    responses_df = frame(
        spark,
        EHI,
        [build_hand_answers(left) + build_hand_answers(right) for left, right in cases],
        "bigint",
    )
    assert values(scorers.score_ehi(responses_df)) == list(cases.values())


def test_nan_in_numeric_column_is_treated_as_missing(spark):
    assert values(
        scorers.score_kss(frame(spark, KSS, [[float("nan")], [2.5]], "double"))
    ) == [[N], [2.5]]


@pytest.mark.parametrize("answer", ["0", "5", "inf"])
def test_out_of_range_answer_in_unscored_item_fails_validation(spark, answer):
    responses_df = frame(spark, BISBAS, ["1" * 24, [answer, *"1" * 23]])
    with pytest.raises(OutOfRangeError, match="bisbas allows 1 to 4"):
        scorers.score_bisbas(responses_df, "general")
    assert (
        scorers.score_instrument(
            responses_df, BISBAS, "general", validate=False
        ).count()
        == 2
    )


def test_invalid_arguments_raise_errors(spark):
    responses_df = frame(spark, BFI, [])
    with pytest.raises(MissingColumnsError, match="BFI_7"):
        scorers.score_bfi(responses_df.withColumnRenamed("BFI_7", "Bfi_7"), "")
    with pytest.raises(UnsupportedOptionError):
        scorers.score_bfi(responses_df, None)
    with pytest.raises(UnsupportedOptionError):
        scorers.score_ehi(frame(spark, EHI, []), skipna=False)
    with pytest.raises(CurationError, match="clash"):
        scorers.score_kss(frame(spark, KSS, []), keep=["KSS"])


def test_scoring_plan_prunes_columns_and_has_no_shuffle_or_udf(spark, study_dir):
    responses_df = spark.read.parquet(f"{study_dir}/responses.parquet")
    plan = get_physical_plan(
        scorers.score_instrument(
            responses_df, CESD, keep=["response_id"], validate=False
        )
    )
    assert not any(
        token in plan for token in ("Exchange", "Python", "Arrow", "bfi_1", "remark")
    )


@settings(max_examples=6, deadline=None, database=None)
@given(st.data())
def test_complete_response_scores_are_within_bounds_and_symmetric(spark, data):
    instrument = data.draw(st.sampled_from(RATING_SCALES))
    order = data.draw(st.sampled_from(list(instrument.keys)))
    answers = [
        data.draw(st.integers(instrument.low, instrument.high))
        for _ in instrument.items
    ]
    reverse_coded_answers = [
        instrument.low + instrument.high - answer for answer in answers
    ]
    responses_df = frame(spark, instrument, [answers, reverse_coded_answers], "int")
    original_row, reverse_coded_row = scorers.score_instrument(
        responses_df, instrument, order
    ).collect()
    for score in instrument.scores:
        low, high = FIELDS[score].bounds
        assert low <= original_row[score] <= high
        assert original_row[score] + reverse_coded_row[score] == low + high
