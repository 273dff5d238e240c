"""Test the operators with their production settings on a generated corpus."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from cohortframe.catalog import sql
from cohortframe.llm import queries
from cohortframe.scaling import scratch
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.llm import test_licenses, test_quality_rules, test_secret_scan, test_simhash
from tests.llm.corpora import collect_sorted_by_id


@pytest.fixture(scope="module")
def corpus(study_dir):
    docs, labels = (
        pd.read_parquet(f"{study_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").sort_values("doc_id", ignore_index=True)


@pytest.fixture
def run_natively(spark, study_dir, monkeypatch):
    """Return a query runner that asserts no physical plan uses a Python worker or a Cartesian or nested loop join."""
    plans, original_copy = [], scratch._copy
    monkeypatch.setattr(
        scratch,
        "_copy",
        lambda df, kept: plans.append(get_physical_plan(df)) or original_copy(df, kept),
    )

    def run_query(query):
        result = query(spark, study_dir)
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop",
            "".join([*plans, get_physical_plan(result)]),
        )
        return result.toPandas().sort_values("doc_id", ignore_index=True)

    return run_query


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "backoff_scores"]
)
def test_query_matches_reference_sql(spark, study_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, study_dir).toArrow(),
        run_sql(sql(name), study_dir),
    )


def test_licenses_match_brute_force(run_natively, corpus):
    expected = [
        ",".join(name for name, _ in test_licenses.brute_force(text))
        for text in corpus["text"]
    ]
    assert run_natively(queries.license_scan)["licenses"].tolist() == expected
    assert len(set(expected)) > 5


def test_quality_rules_match_brute_force_counts_and_reject_only_low_quality_text(
    run_natively, corpus
):
    actual = run_natively(queries.quality_verdicts)
    counts = list(
        actual[list(test_quality_rules.COUNT_COLUMNS)].itertuples(index=False)
    )
    assert counts == list(map(test_quality_rules.brute_force, corpus["text"]))
    pass_rate = (
        actual["kept"][~actual["base_failed"] & actual["risk_bound"].notna()]
        .groupby(corpus["quality"])
        .mean()
    )
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.98


def test_simhash_groups_match_brute_force(spark, study_dir, corpus):
    codes = np.array(list(map(test_simhash.fingerprint, corpus["text"])), np.uint64)
    expected = zip(
        corpus["doc_id"],
        (f"{code:016x}" for code in codes),
        corpus["doc_id"][test_simhash.components(codes, 3)],
    )
    assert collect_sorted_by_id(queries.simhash_groups(spark, study_dir)) == list(
        expected
    )


def test_grades_rank_low_quality_toxic_and_clean_text_in_order(
    spark, study_dir, corpus
):
    actual = (
        queries.quality_grades(spark, study_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    by_grade = actual.groupby(corpus["quality"] * (2 - corpus["toxic"]))[
        ["expected_grade", "kept"]
    ].mean()
    assert by_grade["expected_grade"].tolist() == pytest.approx([0, 1, 2], abs=0.2)
    assert by_grade["kept"].tolist() == pytest.approx([0, 0, 1], abs=0.1)


def test_grade_ranking_generalizes_to_held_out_documents(spark, corpus, tmp_path):
    held_out = corpus["doc_id"] % 4 == 0
    corpus.to_parquet(tmp_path / "documents.parquet")
    corpus[~held_out][["doc_id", "quality", "toxic"]].to_parquet(
        tmp_path / "labels.parquet"
    )
    actual = (
        queries.quality_grades(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    by_grade = (
        actual[held_out]
        .groupby(corpus["quality"] * (2 - corpus["toxic"]))[["expected_grade", "kept"]]
        .mean()
    )
    assert by_grade["expected_grade"].is_monotonic_increasing
    assert by_grade["kept"][0] < 0.1 and by_grade["kept"][2] > 0.9


def test_source_mix_approximates_weighted_targets(run_natively, corpus):
    actual = run_natively(queries.source_mix)
    source_stats = actual.groupby(corpus["source"]).agg(
        {"source_size": "max", "target": "max", "taken": "sum", "size": "max"}
    )
    weights = np.resize([3, 1, 2], len(source_stats))
    scale = (source_stats["target"] / weights).max()
    assert source_stats["target"].tolist() == pytest.approx(
        np.minimum(scale * weights, 2 * source_stats["source_size"]).tolist()
    )
    assert source_stats["target"].sum() == pytest.approx(
        1.5 * corpus["text"].str.split().str.len().sum()
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert set(actual["copies"]) == {0, 1, 2}


def test_predicts_held_out_languages_without_label_leakage(
    spark, study_dir, corpus, tmp_path
):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus["doc_id"]]
    )
    actual = collect_sorted_by_id(queries.document_languages(spark, study_dir))
    assert [row["held_out"] for row in actual] == held_out.tolist()
    assert (corpus["lang"] == [row["lang_pred"] for row in actual])[
        held_out
    ].mean() > 0.98
    corpus.assign(lang=corpus["lang"].mask(held_out, "xx"), source=None).to_parquet(
        tmp_path / "documents.parquet"
    )
    assert (
        collect_sorted_by_id(queries.document_languages(spark, str(tmp_path))) == actual
    )


def test_secret_digests_match_brute_force_with_few_tagger_false_positives(
    spark, study_dir, corpus
):
    actual = collect_sorted_by_id(queries.secret_findings(spark, study_dir))
    expected_spans = [
        ",".join(
            ":".join(map(str, span))
            for span in test_secret_scan.reference_pattern_spans(text)
        )
        for text in corpus["text"]
    ]
    assert [row["base_sha256"] for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [row[1:4] for row in actual] == [
        tuple(map(spans.count, ("assign", "access", "hex"))) for spans in expected_spans
    ]
    assert (
        sum(row["spans"] != spans for row, spans in zip(actual, expected_spans))
        <= 2
        < sum(map(bool, expected_spans))
    )


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, study_dir, corpus, tmp_path
):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in corpus["doc_id"]]
    )
    actual = collect_sorted_by_id(queries.toxicity_scores(spark, study_dir))
    assert [row["held_out"] for row in actual] == held_out.tolist()
    positive_rate = (
        pd.Series([row["predicted"] for row in actual])[held_out]
        .groupby(corpus["toxic"])
        .mean()
    )
    assert positive_rate[0] < 0.03 and positive_rate[1] > 0.6
    corpus.assign(lang=None, source=None).to_parquet(tmp_path / "documents.parquet")
    corpus.assign(toxic=corpus["toxic"].mask(held_out, 1))[
        ["doc_id", "toxic"]
    ].to_parquet(tmp_path / "labels.parquet")
    rescored = collect_sorted_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert [row["score"] for row in rescored] == pytest.approx(
        [row["score"] for row in actual], rel=1e-9
    )
