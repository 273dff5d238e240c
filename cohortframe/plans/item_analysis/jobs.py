"""Item-level analysis jobs. Resubmitted responses are deduplicated unless a job states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortframe.operators import (
    answer_checks,
    double_entry,
    imputation,
    invariance,
    item_response,
    reliability,
)
from cohortframe.operators.range_diagnosis import diagnose_ranges
from cohortframe.operators.scoring import score_exports
from cohortframe.sources.inputs import Inputs
from cohortframe.sources.tables import read_table


def _read_responses_and_labs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "labs")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all answers are in range for each export and instrument. Responses are not deduplicated."""
    return answer_checks.check_ranges(
        read_table(spark, data_dir, "responses"), by=["export_id"]
    )


def diagnose_rejected_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why each rejected export is out of range: a shifted scale, missing-value codes or typos."""
    return diagnose_ranges(read_table(spark, data_dir, "responses"))


def unusable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that a lab must correct: non-numeric, out-of-range and fractional answers."""
    return answer_checks.find_invalid_answers(read_table(spark, data_dir, "responses"))


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics per item and lab, to detect skipped items and floor or ceiling effects."""
    return answer_checks.compute_item_statistics(
        read_table(spark, data_dir, "responses")
    )


def straightlined_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag careless responses in which a run of identical answers covers three quarters of an instrument."""
    return answer_checks.detect_straightlining(read_table(spark, data_dir, "responses"))


def double_entered_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that a lab entered twice: near-duplicate pairs that differ in at most three of the 140 items."""
    return double_entry.find_double_entries(read_table(spark, data_dir, "responses"))


def scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal consistency (Cronbach's alpha) of each multi-item score per lab."""
    return reliability.compute_cronbach_alpha(
        reliability.get_complete_ratings(*_read_responses_and_labs(spark, data_dir)),
        ["lab"],
    )


def item_rest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-rest correlation of each item. A negative value indicates an incorrectly keyed item."""
    return reliability.compute_item_rest_correlations(
        reliability.get_complete_ratings(*_read_responses_and_labs(spark, data_dir))
    )


def item_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect labs that declared the wrong item order by ranking all orders by internal consistency."""
    return reliability.check_item_orders(*_read_responses_and_labs(spark, data_dir))


def retest_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's test-retest reliability for participants who responded again at least a week later."""
    return reliability.compute_retest_reliability(
        score_exports(*_read_responses_and_labs(spark, data_dir))
    )


def impute_missing_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute a response's few missing items from its other answers and report the error vs. an item-mean baseline."""
    inputs = Inputs(spark, data_dir)
    with inputs.run("impute_missing_items", output_dir) as run:
        estimates, errors = imputation.impute_items(
            inputs.table("responses"), inputs.table("labs")
        )
        run.report("held_out_error", errors)
    return estimates


def item_response_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a graded response model, write ``item_parameters`` and return a trait estimate per response and score.

    Traits are standard normal and comparable within an ``item_set``, even for responses with missing items. Item
    orders aligned by the ``item_map`` table share the ``common`` set; every other order is calibrated separately.
    """
    inputs = Inputs(spark, data_dir)
    with inputs.run("item_response_model", output_dir) as run:
        tables = (
            inputs.table("responses"),
            inputs.table("labs"),
            inputs.optional_table("item_map"),
        )
        traits, parameters = item_response.fit_graded_responses(*tables)
        run.table("item_parameters", parameters.drop("n_passes", "converged"))
        run.report(
            "calibrations",
            parameters.select(
                "score_name", "item_set", "n_passes", "converged"
            ).distinct(),
        )
    return traits


def measurement_invariance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each score for measurement invariance across labs, item orders and languages.

    Item orders are compared only if the ``item_map`` table aligns their items, and languages only if the
    ``lab_languages`` table exists. Pooled and dropped groups, untestable groupings and unconverged fits are reported.
    """
    inputs = Inputs(spark, data_dir)
    with inputs.run("measurement_invariance", output_dir) as run:
        optional_tables = map(inputs.optional_table, ("item_map", "lab_languages"))
        results = invariance.measurement_invariance(
            inputs.table("responses"), inputs.table("labs"), *optional_tables
        )
        run.report("pooled_groups", results.pooled)
        run.report("untested_groupings", results.untested)
        run.report("unconverged_fits", results.fits.where("chi_square IS NULL"))
    return results.fits
