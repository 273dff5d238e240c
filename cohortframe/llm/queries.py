"""Queries that run each operator with production settings on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.expressions import with_optimizer_barrier, constant
from cohortframe.llm.backoff import score_by_backoff
from cohortframe.llm.decontamination import find_contamination
from cohortframe.llm.documents import word_count, words
from cohortframe.llm.id_lists import compute_id_list_digests
from cohortframe.llm.language_id import identify_languages, train_language_model
from cohortframe.llm.licenses import scan_licenses
from cohortframe.llm.mixing import assign_cyclic_weights, mix_sources
from cohortframe.llm.ordinal_quality import grade_documents, train_quality_model
from cohortframe.llm.prefix_trie import (
    NODE_KEY_COLUMNS,
    PrefixTrie,
    build_prefix_trie,
    number_turns,
)
from cohortframe.llm.quality_rules import apply_quality_rules
from cohortframe.llm.secret_scan import (
    SECRET_KINDS,
    TAGGED_KIND,
    find_secrets,
    train_secret_tagger,
)
from cohortframe.llm.simhash import near_duplicate_groups
from cohortframe.llm.suffix_trees import remove_repeats
from cohortframe.llm.toxicity import score_toxicity, train_toxicity_model
from cohortframe.llm.whitening import fit_whitening, whiten
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import spread
from cohortframe.sources.tables import read_table

JUNK, TOXIC, CLEAN = range(3)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MAX_COPIES = 2
N_COMPONENTS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few partitions to use all cores."""
    return spread(read_table(spark, data_dir, "documents"))


def build_production_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Run ``mix_sources`` with a target of 1.5x the total word count, weights of 3, 1 and 2, and at most two copies."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), size, MIX_RATIO, MAX_COPIES
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and the containment score of the best match."""
    matches = F.col("matches")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_licenses"),
        F.array_join(matches["license"], ",").alias("licenses"),
        F.array_max(matches["containment"]).alias("containment"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds calibrated for its language."""
    results = apply_quality_rules(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return results.select(
        "doc_id",
        *signal_columns,
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "risk_bound",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text, with a digest of the matched benchmark items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean. It is kept at a probability of 0.5 or more.

    Labels are mapped to three ordinal grades: junk, well-formed but toxic, and clean.
    """
    docs = read_documents(spark, data_dir)
    quality = F.col("quality")
    toxic = F.col("toxic")
    grade = F.when(quality == 0, JUNK).when(
        quality == 1, F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return grade_documents(docs, train_quality_model(docs, ratings), least_grade=CLEAN)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    mixed = build_production_mix(materialize(sizes), F.col("size"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "inclusion"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13+ word passages repeated from an earlier document, with a digest of the rest."""
    kept_digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    n_repeats = F.size("repeats").cast("long").alias("n_repeats")
    longest_repeat = F.zeroifnull(
        F.array_max(
            F.transform("repeats", lambda repeat: repeat["end"] - repeat["start"])
        )
    )
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        kept_digest,
        n_repeats,
        longest_repeat.alias("longest_repeat"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_by_backoff(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    n_languages = (
        F.size(F.array_distinct(F.col("spans")["lang"]))
        .cast("long")
        .alias("n_languages")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the pattern-matched spans."""
    docs = read_documents(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    *pattern_counts, n_tagged = map(count_spans, SECRET_KINDS)
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED_KIND)), 256
    ).alias("base_sha256")
    findings = find_secrets(docs, train_secret_tagger(docs))
    return findings.select(
        "doc_id",
        *pattern_counts,
        digest,
        format_spans(F.col("spans")).alias("spans"),
        n_tagged,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    abusive_matches = F.filter("matches", lambda match: match["abuse"] >= 0.5)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(
            F.array_sort(F.array_distinct(abusive_matches["term"])), ","
        ).alias("terms"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 whitened coordinates for each row of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors, fit_whitening(vectors, N_COMPONENTS)).select(
        "vec_id", "whitened"
    )


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Return one row per valid integer ``embedding`` and component, with its whitened coordinate and fit diagnostics.

    ``deviation`` is the exact squared distance from the mean multiplied by n squared, or null if it overflows a long.
    """
    model = fit_whitening(vectors, N_COMPONENTS)
    n = F.lit(model.n).cast("long")
    sums = [total if abs(total) < 1 << 63 else None for total in model.sums]
    scaled_diffs = F.zip_with(
        "embedding",
        constant(sums, "array<long>"),
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    return (
        whiten(vectors.select("vec_id", "embedding"), model)
        .select(
            "vec_id", "whitened", with_optimizer_barrier(deviation).alias("deviation")
        )
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("place", "whitened"),
        )
        .where(F.col("place").isNotNull())
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(constant(model.explained.tolist(), "array<double>"), "place").alias(
                "explained"
            ),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_trie_report`` on the prefix trie of the ``conversations`` table."""
    return build_trie_report(
        build_prefix_trie(
            materialize(number_turns(read_table(spark, data_dir, "conversations")))
        )
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node with its counts and a digest of the IDs of the conversations that end at it."""
    end_digests = compute_id_list_digests(trie.ends, NODE_KEY_COLUMNS, "conv_id")
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return (
        trie.nodes.join(end_digests, NODE_KEY_COLUMNS, "left")
        .withColumn("ends_sha256", digest)
        .drop("sha256", *NODE_KEY_COLUMNS)
    )
