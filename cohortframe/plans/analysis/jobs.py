"""Analysis jobs on roster participants and their resolved values.

A participant's resolved value for a column is the single distinct valid value across their rows, or null if there
is none or the values conflict. Each job reads only the phenotype tables that it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import (
    FIELDS,
    ID_FIELD,
    INTEGER_SCORES,
    NUMERIC_SCORES,
    PHENOTYPE_TABLES,
    ROSTER,
)
from cohortframe.model.instruments import BFI
from cohortframe.operators import (
    bootstrap,
    clustering,
    correlations,
    descriptives,
    meta_analysis,
    multivariate,
)
from cohortframe.operators.codebook import codebook
from cohortframe.operators.settling import (
    unpivot_scores,
    resolve_values,
    resolve_participants,
)
from cohortframe.sources.inputs import Inputs
from cohortframe.sources.study_files import write_dictionaries

N_PERSONALITY_PROFILES = 3


def _load_resolved_participants(
    spark: SparkSession,
    data_dir: str,
    dataset_root: str | None,
    scores: Sequence[str] = (),
) -> DataFrame:
    inputs = Inputs(spark, data_dir, dataset_root)
    tables = [table for table in PHENOTYPE_TABLES if set(table.columns) & set(scores)]
    roster = inputs.study([ROSTER])
    return (
        resolve_participants(roster, inputs.study(tables))
        if tables
        else resolve_values(roster)
    )


def analysis_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Write one typed row per participant, with descriptions in the column metadata and a JSON data dictionary."""
    data_dictionary = {
        field.name: field.entry for field in (ID_FIELD, *FIELDS.values())
    }
    columns_with_metadata = (
        F.col(name).alias(name, metadata={"comment": entry["Description"], **entry})
        for name, entry in data_dictionary.items()
    )
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("analysis_table", output_dir) as run:
        run.json("analysis_table.json", data_dictionary)
        participants = resolve_participants(
            inputs.study([ROSTER]), inputs.study(PHENOTYPE_TABLES)
        )
        return run.table("analysis_table", participants.select(*columns_with_metadata))


def publish_codebook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Write the data dictionaries and a ``codebook`` with the value labels and counts of each documented column."""
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("publish_codebook", output_dir) as run:
        study = inputs.study()
        write_dictionaries(run, study.tables)
        return run.table("codebook", codebook(study))


def demographics_rollup(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Summarize sex, handedness and age by lab, by sub-study and overall."""
    return descriptives.summarize_demographics(
        _load_resolved_participants(spark, data_dir, dataset_root)
    )


def rare_demographic_groups(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Find attribute combinations shared by fewer than five people, to check k-anonymity before roster publication."""
    return descriptives.find_rare_groups(
        _load_resolved_participants(spark, data_dir, dataset_root)
    )


def score_norms(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Build norm tables that map raw scores to percentile ranks by sex and age band."""
    return descriptives.score_norms(
        _load_resolved_participants(spark, data_dir, dataset_root, INTEGER_SCORES)
    )


def lab_standardized_scores(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Standardize each score within its lab, so that sites can be pooled."""
    return descriptives.standardize_within_labs(
        _load_resolved_participants(spark, data_dir, dataset_root, NUMERIC_SCORES)
    )


def lab_effects(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Compute the between-lab share of each score's variance."""
    return descriptives.compute_lab_effects(
        _load_resolved_participants(spark, data_dir, dataset_root, NUMERIC_SCORES)
    )


def pooled_lab_effect(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Pool each score's difference between women and men across labs in a random-effects meta-analysis."""
    participants = _load_resolved_participants(
        spark, data_dir, dataset_root, NUMERIC_SCORES
    )
    return meta_analysis.pool_effects(
        meta_analysis.compute_sex_differences(participants)
    )


def score_correlations(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between scores, to check that related scales agree."""
    return correlations.score_correlations(
        _load_resolved_participants(spark, data_dir, dataset_root, NUMERIC_SCORES)
    )


def bootstrap_score_means(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each sub-study's mean scores."""
    participants = _load_resolved_participants(
        spark, data_dir, dataset_root, NUMERIC_SCORES
    ).dropna(subset="replication")
    scores = unpivot_scores(participants, ["replication"], NUMERIC_SCORES)
    return bootstrap.bootstrap_means(scores, ["replication", "score_name"])


def score_moments_with_gaps(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Estimate personality score means and covariances from all participants with at least one non-null score."""
    return multivariate.estimate_moments_with_missing(
        _load_resolved_participants(spark, data_dir, dataset_root, BFI.scores),
        sorted(BFI.scores),
    )


def score_components(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Compute the first three principal components of the integer scores."""
    return multivariate.compute_principal_components(
        _load_resolved_participants(spark, data_dir, dataset_root, INTEGER_SCORES)
    )


def score_profile_outliers(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Flag multivariate outliers: participants whose scores are individually in range but jointly implausible."""
    return multivariate.detect_profile_outliers(
        _load_resolved_participants(spark, data_dir, dataset_root, INTEGER_SCORES)
    )


def personality_profiles(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Cluster the participants into three profiles by their five personality scores."""
    participants = _load_resolved_participants(
        spark, data_dir, dataset_root, BFI.scores
    )
    return clustering.cluster_profiles(participants, BFI.scores, N_PERSONALITY_PROFILES)


def predict_depression_score(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Predict missing depression scores from anxiety, affect and negative emotionality."""
    predictors = multivariate.DEPRESSION_PREDICTORS
    participants = _load_resolved_participants(
        spark, data_dir, dataset_root, ["ces_d", *predictors]
    )
    return multivariate.predict_score(participants, "ces_d", predictors)
