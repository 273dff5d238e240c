"""Tests for roster membership and data coverage reports, checked against hand-computed results."""

from datetime import timedelta

from cohortframe.model.dictionary import FIELDS, INTEGER_SCORES
from cohortframe.plans.roster import jobs
from cohortframe.streaming.jobs import (
    stream_roster_membership,
    stream_unrecorded_visits,
)
from tests.comparison import collect_sorted_rows
from tests.tables import NOON, manifest_row, sheet, study_tables

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def make_roster_rows(*ids):
    return [{"participant_id": participant_id} for participant_id in ids]


def make_kss_rows(*rows):
    return [
        {"participant_id": participant_id, "table_name": "kss", "kss": value}
        for participant_id, value in rows
    ]


def build_requests(*rows):
    """Build change requests from (participant ID, change type, hours after noon) tuples, with change IDs from 1."""
    return [
        {
            "change_id": change_id,
            "participant_id": subject,
            "change_type": change_type,
            "requested_at": NOON + hour * HOUR,
        }
        for change_id, (subject, change_type, hour) in enumerate(rows, start=1)
    ]


def recording(subject, suffix="eeg.edf", task="rest"):
    return f"/{subject}/eeg/{subject}_task-{task}_{suffix}"


def test_reconcile_report_counts_duplicate_rows(spark, data_dir):
    input_dir = data_dir(
        participants=make_roster_rows("sub-A", "sub-b", "sub-b", "n/a"),
        phenotypes=[
            *make_kss_rows(
                ("sub-b", "1"), ("sub-B", None), ("sub-B", None), ("orphan", "1")
            ),
            {"participant_id": "sub-b", "table_name": "other"},
        ],
        file_manifest=[
            manifest_row("/sub-A/x"),
            manifest_row("/sub-B", is_file=False),
            manifest_row("/sub-C.zip"),
            manifest_row("/code/sub-b"),
        ],
    )
    assert collect_sorted_rows(jobs.reconcile_report(spark, input_dir)) == [
        ("sub-B", "add", 0, 2),
        ("sub-C.zip", "add", 0, 0),
        ("sub-b", "drop", 2, 1),
    ]


def test_misspelled_ids_match_on_normalized_id_preserving_leading_zeros(
    spark, data_dir
):
    subjects = [
        manifest_row(f"/{name}") for name in ("sub-A01", "sub-B1", "sub-C1", "sub-")
    ]
    input_dir = data_dir(
        participants=make_roster_rows(
            "sub-sub-a01 ", "B_1", "Sub-B1", "Sub-B1", "sub-C01", "sub"
        ),
        file_manifest=subjects,
    )
    assert collect_sorted_rows(jobs.misspelled_id_matches(spark, input_dir)) == [
        ("B_1", "sub-B1", False),
        ("Sub-B1", "sub-B1", False),
        ("sub-sub-a01 ", "sub-A01", True),
    ]


def test_duplicates_conflict_only_when_serialized_values_differ(spark, data_dir):
    rows = [
        ("a", "25", "NA"),
        ("a", "25.0", ""),
        ("b", "x", "f"),
        ("b", "30", "F"),
        ("c", "1", None),
        ("c", None, "m"),
        ("n/a", "1", "m"),
        ("n/a", "2", "f"),
    ]
    input_dir = data_dir(
        participants=[dict(zip(("participant_id", "age", "sex"), row)) for row in rows]
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(jobs.duplicate_participants(spark, input_dir))
    ] == [
        ("a", 2, 1, ""),
        ("b", 2, 2, "age,sex"),
        ("c", 2, 2, ""),
    ]


def test_coverage_counts_distinct_ids_and_total_rows(spark, data_dir):
    scores = make_kss_rows(
        ("a", None),
        ("a", "junk"),
        ("b", "n/a"),
        ("x", "1"),
        ("x", "1"),
        ("", "1"),
        (None, "1"),
    )
    actual = collect_sorted_rows(
        jobs.phenotype_coverage(
            spark,
            data_dir(
                participants=make_roster_rows("a", "b", "c", "c", None),
                phenotypes=scores,
            ),
        )
    )
    assert len(actual) == 7 and {
        ("kss", 7, 2, 1, 1, 1, 1),
        ("ces", 0, 0, 0, 3, 0, 0),
    } < set(actual)


def test_dictionary_violations_report_first_failed_check_per_value(spark, data_dir):
    scores = make_kss_rows(
        ("sub-2", "9.5"),
        ("sub-10", "9.5"),
        (None, "2.5"),
        ("a", "two"),
        ("a", "9.0"),
        ("a", "NA"),
    )
    input_dir = data_dir(
        participants=[{"participant_id": "a", "sex": "f ", "age": "120"}],
        phenotypes=scores,
    )
    assert collect_sorted_rows(jobs.dictionary_violations(spark, input_dir)) == [
        ("kss", "kss", "2.5", "not_whole", 1, None),
        ("kss", "kss", "9.5", "out_of_range", 2, "sub-10"),
        ("kss", "kss", "two", "not_a_number", 1, "a"),
        ("participants", "sex", "f ", "unknown_code", 1, "a"),
    ]


def test_leftover_files_match_exact_id_of_participants_whose_latest_request_is_drop(
    spark, data_dir
):
    changes = build_requests(
        ("sub-A1", "add", 0),
        ("sub-A1", "drop", 0),
        ("sub-A1", "hold", 5),
        ("sub-B", "add", 2),
        ("sub-B", "drop", 1),
    )
    files = [
        *map(
            manifest_row,
            ("/sub-A1/sub-A1_x", "/sub-A10/x", "/code/old_sub-A1.txt", "/sub-B/x"),
        ),
        manifest_row("/sub-A1", is_file=False),
    ]
    df = jobs.dropped_participant_leftovers(
        spark, data_dir(roster_changes=changes, file_manifest=files)
    )
    assert collect_sorted_rows(df) == [
        ("sub-A1", "/code/old_sub-A1.txt", NOON, 1),
        ("sub-A1", "/sub-A1/sub-A1_x", NOON, 1),
    ]


def test_withdrawn_participant_records_include_unparseable_files(spark, data_dir):
    # The second and third files are deliberately malformed.
    bodies = [
        "participant_id\nsub-A1\nsub-A1\nsub-A10",
        'participant_id\tx\nsub-A1\t"open\nsub-A1\tsub-A1\r\n',
        "ID,age\nsub-A1,30\nsub-A10,31",
        None,
    ]
    input_dir = data_dir(
        roster_changes=build_requests(("sub-A1", "drop", 0)),
        participants=make_roster_rows("sub-A1", "sub-A10"),
        responses=[sheet(1, participant_id="sub-A1", export_id=8)],
        tsv_files=[
            {"file_id": file_id, "file_name": "x.tsv", "body": body}
            for file_id, body in enumerate(bodies)
        ],
    )
    assert collect_sorted_rows(
        jobs.withdrawn_participant_records(spark, input_dir).select(
            "source", "holder", "n_rows"
        )
    ) == [
        ("delivered_file", "0", 2),
        ("delivered_text", "1", 2),
        ("delivered_text", "2", 1),
        ("export", "8", 1),
        ("study_table", "participants", 1),
    ]


def test_cohort_flow_excludes_one_participant_per_stage(spark, data_dir):
    complete = {"lab": "AAA", "age": 30, "sex": "f"} | {
        name: FIELDS[name].bounds[0] for name in INTEGER_SCORES
    }
    subjects = [f"sub-{number:05}" for number in range(6)]
    input_dir = data_dir(
        **study_tables(
            [complete] * 3
            + [complete | {"sex": "F"}, complete | {"kss": 10}, complete, {}]
        ),
        file_manifest=[
            manifest_row(recording(subject), size_bytes=size)
            for size, subject in enumerate(subjects[1:])
        ],
        sidecars=[
            {
                "path": recording(subject, "eeg.json"),
                "doc": "[]" if subject == subjects[2] else "{}",
            }
            for subject in subjects
        ],
    )
    assert collect_sorted_rows(jobs.cohort_flow(spark, input_dir)) == [
        (None, 1, 0, 0, 0, 0, 0),
        ("AAA", 6, 5, 4, 3, 2, 1),
    ]


def test_membership_counts_adds_after_latest_drop(spark, data_dir):
    changes = build_requests(
        ("a", "add", 0),
        ("b", "add", 5),
        ("b", "add", 1),
        ("b", "drop", 1),
        ("b", "add", 1),
        ("c", "drop", 0),
        ("e", "hold", 0),
        ("NA", "add", 0),
    )
    input_dir = data_dir(
        participants=make_roster_rows("a", "a", "b", "d", None),
        roster_changes=changes * 2,
    )
    assert collect_sorted_rows(stream_roster_membership(spark, input_dir)) == [
        ("a", True, 3, 1),
        ("b", True, 2, 2),
        ("c", False, 0, 6),
        ("d", True, 1, None),
    ]


def test_upload_matches_visit_from_one_day_before_to_one_week_after(spark, data_dir):
    delays = [
        -24 * HOUR,
        168 * HOUR,
        -24 * HOUR - MICROSECOND,
        168 * HOUR + MICROSECOND,
    ]
    files = [
        manifest_row(recording(f"sub-AAA{number}"), uploaded_at=NOON + delay)
        for number, delay in enumerate(delays)
    ]
    responses = [
        *map(sheet, range(5)),
        sheet(5, submitted_at=None),
        sheet(6, participant_id="n/a"),
    ]
    input_dir = data_dir(
        responses=responses * 2,
        file_manifest=[*files, manifest_row(recording("sub-AAA4", "eeg.json"))],
    )
    assert collect_sorted_rows(stream_unrecorded_visits(spark, input_dir)) == [
        (n, f"sub-AAA{n}", "AAA", NOON + 168 * HOUR) for n in (2, 3, 4)
    ]
