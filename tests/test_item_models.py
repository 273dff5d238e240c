"""Tests for item-level models, using responses simulated from known parameters and held-out real responses."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortframe.functions.cells import parse_number
from cohortframe.model.instruments import BFI, CESD, ITEM_COLUMNS, PANAS, RATING_SCALES
from cohortframe.operators import invariance, item_response
from cohortframe.operators.invariance import GroupMoments, compare_models
from cohortframe.operators.range_diagnosis import diagnose_ranges
from cohortframe.plans.item_analysis import jobs
from cohortframe.sources.tables import read_table
from tests.tables import LAB, report, sheet

LABS = [LAB, LAB | {"lab": "BBB", "panas_order": "ger-1"}]
LOADINGS = np.linspace(0.5, 0.85, 10)
THRESHOLDS = np.array([-1.2, -0.4, 0.4, 1.2])


def get_negative_affect_items(order):
    """Return the negative-affect items by common item number, which differs from scoring key order for "ger-1"."""
    items = [PANAS.items[item - 1] for item in PANAS.keys[order].scores["panas_s_na"]]
    return items[3:] + items[:3] if order == "ger-1" else items


ITEM_MAP = [
    {"item": item, "item_order": order, "common_no": number}
    for order in PANAS.keys
    for number, item in enumerate(get_negative_affect_items(order), start=1)
]


def simulate_affect_responses(n_per_lab, bias=0.0):
    """Return simulated negative-affect responses for two labs with different item orders, and the true traits.

    The second lab has a higher trait mean. ``bias`` is added to its first two items independently of the trait.
    """
    rng = np.random.default_rng(0)
    is_second_lab = np.arange(2 * n_per_lab) >= n_per_lab
    traits = rng.normal(np.where(is_second_lab, 0.3, -0.3), np.sqrt(1 - 0.3**2))
    latent = rng.normal(np.outer(traits, LOADINGS), np.sqrt(1 - LOADINGS**2))
    latent[is_second_lab, :2] += bias
    rows = []
    for index, answers in enumerate(np.searchsorted(THRESHOLDS, latent) + 1):
        lab = LABS[int(is_second_lab[index])]
        items = get_negative_affect_items(lab["panas_order"])
        rows.append(
            sheet(index, lab=lab["lab"])
            | dict.fromkeys(ITEM_COLUMNS)
            | dict(zip(items, map(str, answers)))
        )
    return rows, traits


def test_graded_model_recovers_item_parameters_and_traits_across_item_orders(
    spark, data_dir, output_dir
):
    responses, traits = simulate_affect_responses(1500)
    responses[0] |= {"panas_s_2": None, "panas_s_4": "2.5", "panas_s_6": "9"}
    input_dir = data_dir(
        responses=[*responses, responses[5]], labs=LABS, item_map=ITEM_MAP * 2
    )
    estimates = (
        jobs.item_response_model(spark, input_dir, output_dir)
        .toPandas()
        .sort_values("response_id")
    )
    assert estimates["n_answers"].tolist() == [7] + [10] * 2999
    errors = estimates["trait"] - traits
    assert np.corrcoef(estimates["trait"], traits)[0, 1] > 0.93
    assert (errors / estimates["standard_error"]).std() == pytest.approx(1, abs=0.06)
    assert errors.groupby(estimates["item_order"]).mean().abs().max() < 0.08
    items = pd.read_parquet(output_dir / "item_parameters.parquet").query(
        "score_name == 'panas_s_na'"
    )
    # The data comes from a probit model, which a logistic model best approximates with slopes scaled by 1.75.
    slopes = items.sort_values("item_no")["slope"].to_numpy() / 1.75
    assert slopes / np.hypot(1, slopes) == pytest.approx(LOADINGS, abs=0.04)
    assert (
        np.abs(
            np.stack(items["thresholds"]) * (slopes / np.hypot(1, slopes))[:, None]
            - THRESHOLDS
        ).max()
        < 0.12
    )
    assert all(row["converged"] for row in report(output_dir, "calibrations"))


@pytest.mark.parametrize("patterns_per_task", [50_000, 10])
def test_graded_model_maximizes_reference_marginal_likelihood(
    spark, data_dir, output_dir, monkeypatch, patterns_per_task
):
    monkeypatch.setattr(item_response, "PATTERNS_PER_TASK", patterns_per_task)
    responses = simulate_affect_responses(300)[0][:300]
    estimates_df = jobs.item_response_model(
        spark, data_dir(responses=responses, labs=LABS), output_dir
    )
    items = pd.read_parquet(output_dir / "item_parameters.parquet").query(
        "score_name == 'panas_s_na'"
    )
    answers = np.array(
        [
            [int(row[item]) - 1 for item in get_negative_affect_items("en-1")]
            for row in responses
        ]
    )
    fitted = np.column_stack([items["slope"], np.stack(items["thresholds"])])
    grid = np.linspace(-7, 7, 281)

    def joint_density(parameters):
        density = np.exp(-(grid**2) / 2)
        for (slope, *thresholds), item_answers in zip(parameters, answers.T):
            p_above = np.array(
                [
                    grid * 0 + 1,
                    *(1 / (1 + np.exp(slope * (b - grid))) for b in thresholds),
                    grid * 0,
                ]
            )
            density = density * (p_above[item_answers] - p_above[item_answers + 1])
        return density

    perturbations = 0.02 * np.vstack([np.zeros(50), np.eye(50), -np.eye(50)]).reshape(
        -1, 10, 5
    )
    assert (
        np.argmax(
            [
                np.log(joint_density(fitted + delta).sum(axis=1)).sum()
                for delta in perturbations
            ]
        )
        == 0
    )
    posterior = joint_density(fitted) / joint_density(fitted).sum(axis=1, keepdims=True)
    expected = np.column_stack(
        [posterior @ grid, np.sqrt(posterior @ grid**2 - (posterior @ grid) ** 2)]
    )
    actual = (
        estimates_df.orderBy("response_id").select("trait", "standard_error").collect()
    )
    assert np.array(actual) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("bias", "levels_that_hold"), [(0.0, 4), (0.7, 2)])
def test_invariance_distinguishes_trait_difference_from_item_bias(
    spark, data_dir, bias, levels_that_hold
):
    responses, _ = simulate_affect_responses(1000, bias)
    languages = [{"lab": "AAA", "language": "en"}, {"lab": "BBB", "language": "de"}]
    input_dir = data_dir(
        responses=responses, labs=LABS, item_map=ITEM_MAP, lab_languages=languages
    )
    fits = (
        jobs.measurement_invariance(spark, input_dir)
        .orderBy("grouping", "df")
        .collect()
    )
    levels = [("configural", 70), ("metric", 79), ("scalar", 88), ("strict", 98)]
    assert [(fit["model"], fit["df"]) for fit in fits] == levels * 3
    assert [fit["holds"] for fit in fits] == [
        level < levels_that_hold for level in range(4)
    ] * 3
    assert all(fit["chi_square"] is not None for fit in fits)


def test_item_order_without_one_to_one_mapping_is_not_compared_with_other_orders(
    spark, data_dir, output_dir
):
    input_dir = data_dir(
        responses=simulate_affect_responses(100)[0],
        labs=LABS,
        item_map=[*ITEM_MAP, ITEM_MAP[-1] | {"common_no": 1}],
    )
    assert jobs.measurement_invariance(spark, input_dir, output_dir).isEmpty()
    untested = [
        (row["item_set"], row["n_groups"])
        for row in report(output_dir, "untested_groupings")
    ]
    assert sorted(untested) == [("common", 1)] * 3 + [("ger-1", 1)] * 3


@pytest.mark.parametrize(
    ("n_tiny", "counts"), [(30, (3, 160, 2, 0)), (29, (2, 110, 2, 49))]
)
def test_invariance_includes_unlisted_labs_and_pools_small_labs(
    spark, data_dir, output_dir, n_tiny, counts
):
    rng = np.random.default_rng(1)
    labs = ["AAA"] * 60 + ["unlisted"] * 50 + ["tiny"] * n_tiny + [None] * 20
    answers = (dict(zip(CESD.items, map(str, rng.integers(0, 4, 20)))) for _ in labs)
    rows = [
        sheet(n, lab=lab) | dict.fromkeys(ITEM_COLUMNS) | cesd
        for (n, lab), cesd in zip(enumerate(labs), answers)
    ]
    fits_df = jobs.measurement_invariance(
        spark, data_dir(responses=rows, labs=[LAB]), output_dir
    )
    assert (
        fits_df.select("n_groups", "n_responses", "n_pooled", "n_untested").collect()
        == [counts] * 4
    )
    assert {row["group"] for row in report(output_dir, "pooled_groups")} == {
        "tiny",
        None,
    }


def test_unconverged_fit_nulls_its_statistics_and_holds_flag_from_that_level_on(
    monkeypatch,
):
    covariance = np.outer(LOADINGS[:3], LOADINGS[:3]) + 0.5 * np.eye(3)
    groups = GroupMoments(
        np.array([500.0, 300.0]), np.zeros((2, 3)), np.array([covariance] * 2)
    )
    assert [(fit["df"], fit["holds"]) for fit in compare_models(groups)] == [
        (0, True),
        (2, True),
        (4, True),
        (7, True),
    ]
    monkeypatch.setattr(
        invariance,
        "_least_chi_square",
        lambda _, model: None if model == "metric" else 0.0,
    )
    fits = [(fit["cfi"], fit["holds"]) for fit in compare_models(groups)]
    assert fits == [(1, True), (None, None), (1, None), (1, None)]


def test_chi_square_matches_closed_form_when_variance_is_at_lower_bound():
    # Heywood case: the first item would need a negative residual variance, so the best fit equates it with the factor.
    correlations = np.array([[1, 0.7, -0.7], [0.7, 1, -0.2], [-0.7, -0.2, 1]])
    groups = GroupMoments(
        np.array([400.0, 100.0]), np.zeros((2, 3)), np.array([correlations] * 2)
    )
    partial_corr = (0.49 - 0.2) / (1 - 0.49)
    assert next(compare_models(groups))["chi_square"] == pytest.approx(
        -500 * np.log(1 - partial_corr**2), abs=0.5
    )


@pytest.mark.parametrize("step", [-1, 0, 1])
def test_distinguishes_shifted_scales_from_typos_even_if_all_exports_are_shifted(
    spark, study_dir, step
):
    responses_df = read_table(spark, study_dir, "responses")
    shifted_df = responses_df.withColumns(
        {item: parse_number(responses_df[item]) + step for item in ITEM_COLUMNS}
    )
    causes = (
        diagnose_ranges(shifted_df)
        .where("instrument != 'kss'")
        .select("cause", "shift")
        .collect()
    )
    if step:
        assert causes.count(("shifted_scale", -step)) >= 0.9 * len(causes) > 500
    else:
        assert len(causes) > 15 and {cause for cause, _ in causes} == {
            "missing_code",
            "typing_slips",
        }


def test_model_implied_moments_are_fitted_exactly():
    covariances = [
        scale * np.outer(LOADINGS, LOADINGS) + noise * np.eye(10)
        for scale, noise in ((1, 0.3), (2, 0.6))
    ]
    groups = GroupMoments(
        np.array([500.0, 300.0]),
        2 + np.outer([0, 0.5], LOADINGS),
        np.array(covariances),
    )
    configural, metric, scalar, strict = (
        fit["chi_square"] for fit in compare_models(groups)
    )
    assert max(configural, metric, scalar) < 0.01 and strict > 100


def test_imputation_outperforms_item_means_on_held_out_answers(
    spark, study_dir, data_dir, output_dir
):
    labs = pq.read_table(f"{study_dir}/labs.parquet").to_pylist()
    responses = (
        pd.read_parquet(f"{study_dir}/responses.parquet")
        .drop_duplicates()
        .set_index("response_id")
    )
    orders = (
        pd.DataFrame(labs)
        .set_index("lab")
        .reindex(responses["lab"])
        .set_axis(responses.index)
        .assign(any="any")
    )
    rng, held_out = np.random.default_rng(0), {}
    for scale in RATING_SCALES:
        answers = responses[list(scale.items)].apply(pd.to_numeric, errors="coerce")
        answers = answers.where((answers >= scale.low) & (answers <= scale.high))
        means = answers.groupby(orders[scale.order_column or "any"]).transform("mean")
        for cell in zip(rng.choice(responses.index, 400), rng.choice(scale.items, 400)):
            if not np.isnan(answers.at[cell]):
                held_out[cell] = (answers.at[cell], means.at[cell], scale)
    rows = pq.read_table(f"{study_dir}/responses.parquet").to_pylist()
    masked = [
        row
        | {
            item: None
            for item in ITEM_COLUMNS
            if (row["response_id"], item) in held_out
        }
        for row in rows
    ]

    result = jobs.impute_missing_items(
        spark, data_dir(responses=masked, labs=labs), output_dir
    ).collect()
    estimates = [
        (row["imputed"], *held_out[row[:2]]) for row in result if row[:2] in held_out
    ]
    assert len(estimates) > 2000
    assert all(scale.low <= imputed <= scale.high for imputed, _, _, scale in estimates)
    imputed, ground_truth, item_mean = np.array([row[:3] for row in estimates]).T
    assert np.linalg.norm(imputed - ground_truth) < 0.85 * np.linalg.norm(
        item_mean - ground_truth
    )
    errors = report(output_dir, "held_out_error")
    assert len(errors) == 6 and all(
        row["model_rmse"] < 0.9 * row["item_mean_rmse"] for row in errors
    )
    reordered_df = jobs.impute_missing_items(
        spark, data_dir(responses=masked[::-1], labs=labs)
    )
    assert sorted(reordered_df.collect()) == sorted(result)


def test_imputes_only_eligible_responses_even_without_informative_training_data(
    spark, data_dir
):
    responses = [
        sheet(1, **dict.fromkeys(BFI.items[:3], "?")),
        sheet(2, **dict.fromkeys(BFI.items[:4])),
        sheet(3, bfi_1=None, bfi_2="8"),
        sheet(4, lab="unlisted", bfi_1=None, cesd_1=None, kss=None, ehi_l_1=None),
    ]
    df = jobs.impute_missing_items(spark, data_dir(responses=responses * 2, labs=[LAB]))
    assert sorted(df.collect()) == [
        *((1, item, "bfi", 4.0) for item in BFI.items[:3]),
        (4, "cesd_1", "cesd", 1.0),
    ]


def test_double_entry_detection_matches_brute_force_on_many_near_duplicates(
    spark, data_dir, large_plans
):
    rng = np.random.default_rng(0)
    cells = np.full((70, len(ITEM_COLUMNS)), "0", dtype=object)
    for row in cells:
        row[rng.choice(np.arange(0, 140, rng.choice([1, 4, 20])), rng.integers(5))] = (
            rng.choice(["2", "x"])
        )
    raw_cells = np.where(
        cells == "0", rng.choice(["0", "-0", " 0.0"], cells.shape), cells
    )
    responses = [
        sheet(index, **dict(zip(ITEM_COLUMNS, row)))
        for index, row in enumerate(raw_cells)
    ]
    hamming_distances = {
        (a, b): (cells[a] != cells[b]).sum() for a, b in combinations(range(70), 2)
    }
    pairs_df = jobs.double_entered_responses(
        spark, data_dir(responses=responses + responses[:9])
    )
    assert sorted(
        pairs_df.select("response_a", "response_b", "n_different").collect()
    ) == [
        (*pair, distance)
        for pair, distance in hamming_distances.items()
        if distance <= 3
    ]
