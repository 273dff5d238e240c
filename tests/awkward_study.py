"""Generate a small study dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed cells, files and JSON are intentional.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random

from cohortframe.model.dictionary import (
    FIELDS,
    PHENOTYPE_TABLES,
    ROSTER,
    SCORES,
    STUDY_TABLES,
    Field,
)
from cohortframe.model.instruments import BATTERY, ITEM_COLUMNS, Instrument
from tests.tables import LAB, NOON, make_template_rows

SUBJECTS = [
    "sub-AAA1",
    "sub-AAA10",
    "sub-AAA2",
    "sub-BBB01",
    "sub-BBB1",
    "sub-C",
    *(f"sub-DDD{n}" for n in range(14)),
]
EDGE_CASE_IDS = [
    None,
    "",
    "n/a",
    "NULL",
    " sub-AAA1",
    "SUB_bbb-01",
    "sub-sub-C",
    'sub-"q\t',
    "sub-é",
    "sub-\uffff",
    "sub-😀",
]
LAB_NAMES = ["AAA", "AAA", "AAA", "BBB", "CCC", "aaa", "ZZZ", "", None]
NON_NUMERIC_VALUES = [
    None,
    "",
    "n/a",
    "NaN",
    "#N/A N/A",
    " ",
    "2,5",
    "3d",
    "0x1p1",
    "1_0",
    "３",
    "2\n",
    "\t2",
    ".",
    "e1",
    "1e",
]
EXTREME_NUMBERS = [
    "inf",
    "-Infinity",
    " +INF ",
    "1e400",
    "999",
    "-1",
    "1e15",
    "999999999999999",
    "12345678901234567890",
]
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 24, 168, 192, -24)
    for micros in (-1, 0, 0, 1)
]
TEMPLATE = {
    "TaskName": 'Say "go"\\',
    "InstitutionName": "n/a",
    "SamplingFrequency": "REQUIRED",
    "PowerLineFrequency": "n/a",
    "EEGChannelCount": "n/a",
    "EEGReference": "REQUIRED",
    "RecordingDuration": "n/a",
}
JSON_VALUES = [
    *[
        "500",
        "500.0",
        "5e2",
        '"500"',
        "250",
        "0",
        "-1.5E-3",
        "false",
        "true",
        "null",
        '""',
        '" x "',
        '"n/a"',
    ],
    *[
        '"REQUIRED"',
        '"required"',
        '"\\u0052EQUIRED"',
        '["REQUIRED"]',
        '"a\\" b\\\\"',
        '"\\u0022 é\\n"',
        '"[1]"',
        "[]",
    ],
    *[
        '{"a": 1, "b": [2, "\\" "]}',
        '{"b": [2.0, "\\" "], "a": 1e0}',
        '{"a": {"Infinity": "Infinity"}}',
        '"null"',
    ],
]
INVALID_JSON = [
    None,
    "",
    " ",
    "{",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": 1} x',
    "{}{}",
    "\ufeff{}",
    '{"a": NaN}',
    "01",
    "Cz",
]
INVALID_JSON += [
    '{"a": "x\ty"}',
    '1,"value":2',
    '{}],"parts":[{}',
    '{"a": [1,,2], "b": 1}',
    '{"a":1}]',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all ten tables. Only their key and not-null constraints are guaranteed to hold."""
    rng = Random(seed)
    manifest = _random_manifest(rng)
    return {
        "labs": [
            LAB,
            {
                "lab": "BBB",
                "bisbas_order": "en-2",
                "bfi_order": "ger-1",
                "panas_order": "ger-1",
                "stai_order": "ger-1",
            },
            {
                "lab": "CCC",
                "bisbas_order": "General",
                "bfi_order": "en-1",
                "panas_order": "any",
                "stai_order": None,
            },
        ],
        "responses": _add_duplicates(rng, _random_responses(rng)),
        "participants": _add_duplicates(rng, _random_study_rows(rng, ROSTER.columns)),
        "phenotypes": [
            row | {"table_name": name}
            for name in [
                *(table.name for table in PHENOTYPE_TABLES),
                "KSS",
                "participants",
            ]
            for row in _random_study_rows(rng, SCORES)
        ],
        "roster_changes": _add_duplicates(
            rng, [_random_change_request(rng, change_id) for change_id in range(30)]
        ),
        "tsv_files": [_random_tsv_file(rng, file_id) for file_id in range(150)],
        "sidecars": [
            _random_sidecar(rng, row["path"])
            for row in manifest
            if row["path"].endswith(".json")
        ],
        "sidecar_overrides": _add_duplicates(
            rng, [_random_override(rng, override_id) for override_id in range(150)]
        ),
        "sidecar_template": make_template_rows(TEMPLATE),
        "file_manifest": manifest,
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_participant_id(rng: Random) -> str | None:
    return rng.choice(rng.choice([SUBJECTS, SUBJECTS, SUBJECTS[:1], EDGE_CASE_IDS]))


def _random_timestamp(rng: Random) -> object:
    return NOON + rng.choice(TIME_OFFSETS)


def _random_number_string(rng: Random, number: float) -> str:
    return (
        rng.choice(["{}"] * 6 + [" {} ", "+{}", "0{}", "{:.1f}", "{}e0"])
        .format(number)
        .replace("+-", "-")
    )


def _answers(rng: Random, instrument: Instrument) -> list[str | None]:
    base_answer = rng.randint(instrument.low, instrument.high)
    resample_prob = rng.choice([0, 0.1, 1, 1])
    cells = [
        _random_number_string(
            rng,
            (
                rng.randint(instrument.low, instrument.high)
                if rng.random() < resample_prob
                else base_answer
            ),
        )
        for _ in instrument.items
    ]
    for edge_values, probability in (
        (NON_NUMERIC_VALUES, 0.3),
        ([str(instrument.low + 0.5)], 0.15),
        (EXTREME_NUMBERS, 0.04),
    ):
        if rng.random() < probability:
            cells[rng.randrange(len(cells))] = rng.choice(edge_values)
    return cells if rng.random() < 0.95 else [None] * len(cells)


def _random_responses(rng: Random) -> list[dict]:
    rows: list[dict] = []
    for response_id in range(120):
        items = {
            item: cell
            for instrument in BATTERY
            for item, cell in zip(instrument.items, _answers(rng, instrument))
        }
        items["lab"] = rng.choice(LAB_NAMES)
        if response_id >= 80:
            items = rows[rng.randrange(6)] | dict.fromkeys(
                rng.sample(ITEM_COLUMNS, rng.randint(0, 4))
            )
        ids = {
            "response_id": response_id,
            "export_id": rng.randrange(40),
            "participant_id": _random_participant_id(rng),
        }
        timestamps = {
            "submitted_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
            "received_at": _random_timestamp(rng),
        }
        rows.append(items | ids | timestamps)
    return rows


def _random_cell(rng: Random, field: Field) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(
            [
                *NON_NUMERIC_VALUES,
                *EXTREME_NUMBERS,
                "12.5",
                "-0",
                "F",
                'say "a"',
                "two\r\nlines",
            ]
        )
    if field.bounds:
        return _random_number_string(
            rng, rng.choice([*field.bounds, sum(field.bounds) // 2])
        )
    return rng.choice(list(field.codes) or ["AAA", "AAA", "BBB"])


def _random_study_row(rng: Random, columns: tuple[str, ...]) -> dict:
    return {"participant_id": _random_participant_id(rng)} | {
        name: _random_cell(rng, FIELDS[name]) for name in columns
    }


def _random_study_rows(rng: Random, columns: tuple[str, ...]) -> list[dict]:
    """Generate rows with duplicate ids, which mostly conflict, and rows with unique ids, which mostly resolve."""
    rows = [_random_study_row(rng, columns) for _ in range(90)]
    return rows[:30] + [
        row | {"participant_id": f"sub-DDD{number}"}
        for number, row in enumerate(rows[30:], start=5)
    ]


def _random_change_request(rng: Random, change_id: int) -> dict:
    field_names = rng.choices(
        [*FIELDS, "age", "Age", "panas_s_NA", "participant_id", None],
        k=rng.randrange(12),
    )
    cells = [
        {"name": name, "text": _random_cell(rng, FIELDS.get(name, FIELDS["age"]))}
        for name in field_names
    ]
    return {
        "change_id": change_id,
        "participant_id": _random_participant_id(rng) or "",
        "change_type": rng.choice(["add", "add", "add", "drop", "DROP", "add "]),
        "requested_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
        "cells": rng.choice([cells, cells, [*cells, None], None]),
    }


def _quote_cell(rng: Random, cell: str | None) -> str:
    text = cell or ""
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set("\t\n") or rng.random() < 0.1
        else text
    )


def _random_tsv_file(rng: Random, file_id: int) -> dict:
    table = rng.choice([ROSTER, ROSTER, *STUDY_TABLES])
    file_name = rng.choice(
        [table.file_name] * 6
        + ["phenotype/a b=c.tsv", "phenotype/.tsv", "phenotype/old/kss.tsv"]
    )
    header = list(table.header)
    rows = [
        list(_random_study_row(rng, table.columns).values())
        for _ in range(rng.randrange(5))
    ]
    if file_id % 4 == 0:
        file_name = "sourcedata/questionnaires.tsv"
        instruments = rng.sample(BATTERY, 3)
        header = [
            "participant_id",
            *(item.upper() for instrument in instruments for item in instrument.items),
        ]
        rows = [
            [
                row[0],
                *(
                    cell
                    for instrument in instruments
                    for cell in _answers(rng, instrument)
                ),
            ]
            for row in rows
        ]
    if rng.random() < 0.3:
        header[rng.randrange(len(header))] = rng.choice(
            [header[-1], header[-1].swapcase(), "", "n/a", "a\tb"]
        )
    records = [header, *(row[: rng.choice([999, 999, 999, 2, 1])] for row in rows)]
    text = rng.choice(["\n", "\r\n", "\n\n"]).join(
        "\t".join(_quote_cell(rng, c) for c in cells) for cells in records
    )
    suffix = rng.choice(
        ["", "\n", "\r\n"] * 3
        + ["\r", '\n""', '\nx"y\rz', '\n"open', '\n"a"b', "\t" * 200]
    )
    body = rng.choice(
        [rng.choice(["", "", "\ufeff", "\r\n"]) + text + suffix] * 30
        + [None, "", "\ufeff\n"]
    )
    metadata = {"lab": rng.choice(LAB_NAMES), "received_at": _random_timestamp(rng)}
    return {"file_id": file_id, "file_name": file_name, "body": body} | metadata


def _random_sidecar(rng: Random, path: str) -> dict:
    keys = [
        *TEMPLATE,
        "RecordingInstitution",
        "EEGReference ",
        "Task\\u004eame",
        "",
        " ",
        'a.b\\"',
    ]
    sampled_keys = [*rng.sample(list(TEMPLATE), 6), *rng.choices(keys, k=3)]
    members = (
        f'"{key}"{rng.choice([":", ": ", " :  "])}{rng.choice(JSON_VALUES)}'
        for key in sampled_keys
    )
    doc = rng.choice(
        [" {" + ",\n".join(members) + "}\r\n"] * 4
        + [rng.choice([*INVALID_JSON, "{}", "[{}]", "null"])]
    )
    return {
        "path": path,
        "lab": rng.choice(LAB_NAMES),
        "uploaded_at": _random_timestamp(rng),
        "doc": doc,
    }


def _random_override(rng: Random, override_id: int) -> dict:
    return {
        "override_id": override_id,
        "participant_id": _random_participant_id(rng) or "",
        "task": rng.choice(["rest", "rest", "go", "Rest"]),
        "key_name": rng.choice([*TEMPLATE, "RecordingInstitution", "taskname"]),
        "value_json": rng.choice(rng.choice([JSON_VALUES, JSON_VALUES, INVALID_JSON])),
        "issued_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
    }


def _random_manifest(rng: Random) -> list[dict]:
    suffixes = [
        "eeg.edf",
        "eeg.eeg",
        "eeg.vhdr",
        "eeg.vmrk",
        "eeg.fdt",
        "eeg.set",
        "channels.tsv",
        "eeg.EDF",
    ]
    stems = [
        "eeg/@_task-rest",
        "eeg/@_task-go",
        "ses-1/eeg/@_ses-1_task-go_acq-x_run-01",
        "ses-1/eeg/@_task-go",
    ]
    stems += ["eeg/@_ses-1_task-go", "eeg/@0_task-rest", "ses-1/eeg/@_ses-10_task-go"]
    metadata_files = [
        "@_scans.tsv",
        "@_sessions.json",
        "ses-1/@_ses-1_scans.tsv",
        "@_ses-1_scans.tsv",
    ]
    metadata_files += ["eeg/@_coordsystem.json"]
    paths = [
        "/README",
        "/README\n",
        "/code/a\nb",
        "/code/",
        "/phenotype/x.tsv",
        "/task-go_eeg.json",
        "/.DS_Store.txt",
    ]
    paths += [
        "/sub-",
        "/sub-NA",
        '/sub-"\t',
        "/sub-AAA1.zip",
        "/Sub-X/a",
        "sub-Y/../b.json",
    ]
    paths += [
        "/code/sub-AAA1sub-C/sub-C",
        "/sub-bbb01",
        "/sub-B_B_B01",
        "/sub-é/\uffff",
        "/sub-é/😀",
        "",
    ]
    for subject in SUBJECTS[:-3]:
        recording_files = [
            f"{stem}_{suffix}"
            for stem in stems
            for suffix in [*rng.sample(suffixes, 3), "eeg.json"]
        ]
        paths += (
            f"/{subject}/{name}".replace("@", subject)
            for name in rng.sample(recording_files + metadata_files, 25)
        )
    return [
        {
            "path": path,
            "is_file": rng.random() < 0.95,
            "lab": rng.choice(LAB_NAMES),
            "size_bytes": rng.choice([None, 0, -1, 5, 5, 5, 2**40]),
            "checksum": rng.choice([None, *"abcdefghijklmnopqA"]),
            "modified_at": rng.choice([_random_timestamp(rng)] * 5 + [None]),
            "uploaded_at": _random_timestamp(rng)
            + rng.choice([0, 1, 1, 1, 1]) * timedelta(hours=360),
        }
        for path in paths
    ]
