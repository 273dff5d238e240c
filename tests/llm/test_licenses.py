import re
from random import Random

import pytest

from cohortframe.llm import licenses
from cohortframe.llm.license_notices import NOTICES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_id_docs,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force(text):
    doc_shingles = shingles(text)
    candidates = [
        (name, shingles(notice) & doc_shingles, shingles(notice))
        for name, texts in NOTICES.items()
        for notice in texts
    ]
    matches = sorted(
        (len(overlap) / len(notice_shingles), len(overlap), name, overlap)
        for name, overlap, notice_shingles in candidates
    )
    best_scores = {
        name: containment
        for containment, overlap_size, name, overlap in matches
        if containment >= 0.8
        and not any(
            other[2] != name
            and other[:2] > (containment, overlap_size)
            and overlap <= other[3]
            for other in matches
        )
    }
    return sorted(best_scores.items())


def make_gnu_header(title, version):
    return f"""# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {title} Public License as
# published by the Free Software Foundation, either version {version} of the
# License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {title} Public License for more details.
"""


# Real-world notices, keyed by the license each one should match.
REAL_NOTICES = {
    "AGPL-3.0": [
        make_gnu_header("Affero General", "3"),
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in',
        "# SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
        "that the following conditions\nare met:\n1. Redistributions of source code must retain the above",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "<!-- SPDX-License-Identifier: CC-BY-4.0 -->",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under CC BY-NC 4.0",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "This work is licensed under CC BY-NC-ND 4.0",
        "SPDX-License-Identifier: CC-BY-NC-ND-4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0",
    ],
    "CC-BY-ND-4.0": [
        "This work is licensed under CC BY-ND 4.0",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under CC BY-SA 4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC0-1.0": [
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "GPL-2.0": [
        make_gnu_header("General", "2"),
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "/* SPDX-License-Identifier: GPL-2.0-only */",
    ],
    "GPL-3.0": [
        make_gnu_header("General", "3"),
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
        "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        make_gnu_header("Lesser General", "3"),
        make_gnu_header("Lesser General", "2.1"),
        make_gnu_header("Library General", "2"),
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        'documentation files (the "Software"), to deal\nin the Software without restriction, including',
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify,",
        "SPDX-License-Identifier: Unlicense",
    ],
    "all-rights-reserved": ["Copyright (c) 2020 Example Ltd. All Rights Reserved."],
}


def test_real_notices_match_only_expected_licenses(spark):
    cases = [([name], text) for name in NOTICES for text in REAL_NOTICES[name]]
    cases.append(
        (
            ["AGPL-3.0", "GPL-3.0"],
            make_gnu_header("General", "3") + make_gnu_header("Affero General", "3"),
        )
    )
    actual = collect_sorted_by_id(
        licenses.scan_licenses(documents(spark, [text for _, text in cases]))
    )
    assert [
        ([name for name, _ in row["matches"]], text)
        for row, (_, text) in zip(actual, cases)
    ] == cases


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_scan_matches_brute_force_at_every_offset(spark, rows_per_band):
    rng = Random(1)
    notices = [notice for texts in NOTICES.values() for notice in texts]
    texts = [
        f"{generate_text(rng, n)} {notice} {generate_text(rng, n % 3)}"
        for notice in notices
        for n in range(9)
    ]
    actual = collect_sorted_by_id(
        licenses.scan_licenses(
            documents(spark, texts + EDGE_CASE_TEXTS), rows_per_band=rows_per_band
        )
    )
    assert [list(map(tuple, row["matches"])) for row in actual] == list(
        map(brute_force, texts + EDGE_CASE_TEXTS)
    )
    assert all(row["matches"] for row in actual[: len(texts)])


def test_matches_reformatted_edited_and_embedded_notices_but_not_fragments(spark):
    rng = Random(2)
    mit_words = NOTICES["MIT"][-1].split()
    texts = [
        "/*\n * " + "\n * ".join(mit_words).upper() + "\n */",
        " ".join([*mit_words[:12], "altered", *mit_words[13:]]),
        f"{generate_text(rng, 20 * licenses.SECTION_WORDS - 9)} {' '.join(mit_words)} {generate_text(rng, 5000)}",
        " ".join(mit_words[:15]),
        "Licensed under CC BY-NC 4.0.",
    ]
    actual = [
        dict(row["matches"])
        for row in collect_sorted_by_id(licenses.scan_licenses(documents(spark, texts)))
    ]
    assert actual == [
        {"MIT": 1.0},
        {"MIT": 24 / 27},
        {"MIT": 1.0},
        {},
        {"CC-BY-NC-4.0": 1.0},
    ]


@pytest.mark.parametrize(("similarity", "rows"), [(1 / 12, 1), (0.3, 2), (0.8, 5)])
def test_num_bands_is_minimal_for_false_negative_bound(similarity, rows):
    n_bands = licenses.compute_num_bands(similarity, rows, 1e-4)
    assert (
        (1 - similarity**rows) ** n_bands
        <= 1e-4
        < (1 - similarity**rows) ** (n_bands - 1)
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    actual = collect_sorted_by_id(
        licenses.scan_licenses(make_edge_case_id_docs(spark, "All rights reserved."))
    )
    assert [(row["doc_id"], len(row["matches"])) for row in actual] == [
        (1, 1),
        (2, 1),
        (None, 1),
    ]
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "notices", [{}, {"short": ["MIT License"]}, {"long": ["word " * 60]}]
)
def test_rejects_invalid_notices(spark, notices):
    with pytest.raises(ValueError):
        licenses.scan_licenses(
            documents(spark, ["text"]), notices, most_template_words=50
        )
