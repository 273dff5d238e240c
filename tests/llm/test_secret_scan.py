"""Test secret detection and redaction. All credentials in these tests are fake."""

import re
import string
import sysconfig
from pathlib import Path
from random import Random

import pytest

from cohortframe.llm import secret_scan
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_secret_tagger,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
    add_colliding_columns,
)


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(16)
    prose = [
        ". ".join(generate_text(rng, 9).capitalize() for _ in range(8))
        for _ in range(50)
    ]
    return train_secret_tagger(
        add_colliding_columns(documents(spark, prose + EDGE_CASE_TEXTS))
    )


def reference_tagged_spans(tagger, text):
    """Return the tagged spans of an ASCII text using naive Viterbi decoding, with full paths and no chunking."""
    tokens, paths = (
        TokenizedTexts.of(
            [text.encode()], secret_scan._TOKEN_BYTES, secret_scan._PUNCTUATION_BYTES
        ),
        [],
    )
    bio_labels = {
        secret_scan._OUTSIDE: "O",
        secret_scan._BEGIN: "B",
        secret_scan._INSIDE: "I",
    }
    feature_groups = [
        (group.kinds, group.owners, group.slots)
        for group in secret_scan._featurize_tokens(tokens).features
    ]
    for position in range(len(tokens)):
        emission_scores = sum(
            tagger.weights[:, slots[owners == kinds[position]]].sum(1, float)
            for kinds, owners, slots in feature_groups
        )
        best_incoming = [
            max(
                (
                    (score + transition, path)
                    for transition, (score, path) in zip(transitions, paths)
                ),
                default=(0, ""),
            )
            for transitions in tagger.transitions.T
        ]
        paths = [
            (score + emission_scores[tag], path + bio_labels[tag])
            for tag, (score, path) in enumerate(best_incoming)
        ]
    spans = {
        (tokens.starts[match.start()], tokens.ends[match.end() - 1])
        for match in re.finditer("[BI]I*", max(paths)[1])
    }
    tagger_only_spans = spans - {span[1:] for span in reference_pattern_spans(text)}
    return sorted(
        (start, end)
        for start, end in tagger_only_spans
        if end - start >= secret_scan.MIN_TAGGED_LENGTH
    )


def test_tagged_spans_match_reference_viterbi_decoding(spark, tagger):
    rng = Random(5)
    templates = [
        "Authorization: Bearer {}",
        "the password is {} now",
        "name = {}",
        "pwd: '{}'",
    ]

    def generate_line():
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(4, 30))
        )
        return f"{generate_text(rng, 5)}\n{rng.choice(templates).format(value)}\n"

    texts = [
        "".join(generate_line() for _ in range(n_lines))
        for n_lines in [*range(1, 12), 300]
    ]
    actual = [
        [
            (span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] == secret_scan.TAGGED_KIND
        ]
        for row in collect_sorted_by_id(find_secrets(documents(spark, texts), tagger))
    ]
    assert (
        actual == [reference_tagged_spans(tagger, text) for text in texts]
        and len(actual[-1]) > 50
    )


def test_pattern_spans_match_brute_force_and_are_preserved(spark, tagger):
    rng = Random(17)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "Passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀é",
        "AKIA",
        "ABC1234",
        "0123abcd",
        "x.y/",
    ]
    texts = [
        "".join(
            rng.choices(
                fragments, [2, 2, 1, 1, 2, 4, 4, 1, 1, 1, 1, 1, 3, 6, 8, 2], k=40
            )
        )
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, "é " * 200_000 + "token=" + "f" * 16]
    actual = collect_sorted_by_id(find_secrets(documents(spark, texts), tagger))
    spans = [
        [tuple(span) for span in row["spans"] if span["kind"] != "tagged"]
        for row in actual
    ]
    assert spans == [reference_pattern_spans(text or "") for text in texts]
    assert {kind for doc_spans in spans for kind, *_ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_tagger_detects_unseen_secrets_missed_by_patterns(spark, tagger):
    rng = Random(18)

    def random_string(length):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    def generate_secrets():
        yield "", f"ghp_{random_string(36)}", ""
        yield "Authorization: Bearer ", f"eyJ{random_string(30)}.eyJ{random_string(40)}.{random_string(43)}", ""
        yield "DB_PASS=", random_string(14), ""
        yield 'signing_key: "', random_string(32), '"'
        yield "mongodb://admin:", random_string(16), "@cluster.example.net/shop"
        key = f"{random_string(64)}\n{random_string(64)}\n{random_string(22)}=="
        yield "-----BEGIN DSA PRIVATE KEY-----\n", key, "\n-----END DSA PRIVATE KEY-----"

    cases = [
        (
            f"{generate_text(rng, 30)} é {prefix}",
            secret,
            f"{suffix} {generate_text(rng, 30)}",
        )
        for _ in range(20)
        for prefix, secret, suffix in generate_secrets()
    ]
    actual = collect_sorted_by_id(
        find_secrets(documents(spark, map("".join, cases)), tagger)
    )
    exact_matches = [
        list(map(tuple, row["spans"]))
        == [("tagged", len(prefix), len(prefix + secret))]
        for row, (prefix, secret, _) in zip(actual, cases)
    ]
    assert sum(exact_matches) >= 0.9 * len(cases)


def test_precision_and_recall_on_real_code_with_unseen_secret_formats(spark, tagger):
    rng, texts, injected_offsets = Random(21), [], []

    def random_string(length):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    for i, file in enumerate(sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))):
        prefix, secret, suffix = [
            ('MAIL_KEY = "', f"SG.{random_string(22)}.{random_string(43)}", '"'),
            ("client.login(auth='", f"pypi-{random_string(50)}", "')"),
            ("headers = {'X-Shop-Auth': '", f"shpat_{random_string(32)}", "'}"),
            ("# deploy with ", f"dop_v1_{random_string(40)}", " for now"),
            ('BROKER = "amqp://worker:', random_string(18), '@queue.example.net/"'),
        ][i % 5]
        lines = file.read_text(encoding="utf-8").splitlines(keepends=True)
        head = "".join(lines[: len(lines) // 2]) + prefix
        texts.append(head + secret + suffix + "\n" + "".join(lines[len(lines) // 2 :]))
        injected_offsets.append(set(range(len(head), len(head + secret))))
    n_true_positives = n_false_positives = 0
    for row, secret in zip(
        collect_sorted_by_id(find_secrets(documents(spark, texts), tagger)),
        injected_offsets,
    ):
        tagged_offsets = [
            set(range(span["start"], span["end"]))
            for span in row["spans"]
            if span["kind"] == "tagged"
        ]
        n_true_positives += len(secret & set().union(*tagged_offsets)) >= 0.9 * len(
            secret
        )
        n_false_positives += sum(not span & secret for span in tagged_offsets)
    assert (
        n_true_positives >= 0.9 * len(texts)
        and n_false_positives <= 0.05 * n_true_positives
    ), (n_true_positives, n_false_positives, len(texts))


def test_clean_text_has_no_findings(spark, tagger):
    texts = [
        "The password policy is strict, and the key is under the mat. A token of thanks is no secret.",
        "Write to ana.41@mail3.example.com or call +1 (555) 555-0134 from 10.2.30.4 before 2024-05-06.",
        "def get_token(self):\n    password = None\n    return self.cache.read_value(key)\n",
        "request_id: 123e4567-e89b-12d3-a456-426614174000\nurl: https://example.org/docs/getting-started",
        generate_text(Random(19), 20_000),
    ]
    assert [
        row["spans"]
        for row in collect_sorted_by_id(find_secrets(documents(spark, texts), tagger))
    ] == [[]] * len(texts)


def test_redaction_merges_overlapping_spans_and_preserves_rows_and_columns(
    spark, tagger
):
    docs = make_edge_case_id_docs(
        spark, f'{"ab12" * 5} é😀 token = "{"0f" * 20}" end {"AKIA" + "Q7" * 8}'
    )
    redacted = redact_secrets(docs, tagger)
    assert redacted.columns == docs.columns
    assert sorted(row["text"] for row in redacted.collect()) == [
        '[REDACTED] é😀 token = "[REDACTED]" end [REDACTED]'
    ] * 4 + ["~ other"]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            redact_secrets(documents(spark, EDGE_CASE_TEXTS, n_partitions=8), tagger)
        )
    ] == EDGE_CASE_TEXTS


def test_training_and_scanning_handle_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_secrets(empty_df, train_secret_tagger(empty_df, n_examples=100)).collect()
        == []
    )
