from __future__ import annotations

from leadvalue.llm.licenses import scan_licenses
from tests.helpers import rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents

# The license notices are abridged, and the copyright holders are fictional.
BSD_LICENSE_PARTS = [
    "Copyright (c) 2001 Example Inc.\nAll rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright\n   notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither name may be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = """/* Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software.
 *
 * The above copyright notice and this permission notice shall be included in all copies. */"""

LICENSE_CASES = [
    ("\n".join(BSD_LICENSE_PARTS), ["BSD-3-Clause"], "permissive"),
    (
        "\n".join(BSD_LICENSE_PARTS[:4] + BSD_LICENSE_PARTS[5:]),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        "\n".join([BSD_LICENSE_PARTS[3], BSD_LICENSE_PARTS[2], BSD_LICENSE_PARTS[1]]),
        [],
        "unknown",
    ),
    (
        "\n".join(
            [*BSD_LICENSE_PARTS[1:3], "The weather was fine.", *BSD_LICENSE_PARTS[3:]]
        ),
        [],
        "unknown",
    ),
    (MIT, ["MIT"], "permissive"),
    ("words | without a stop\nReleased under the MIT Licence.", ["MIT"], "permissive"),
    (
        "# Licensed under the Apache License,\n# Version 2.0 (the 'License').",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under GPLv2. SPDX-License-Identifier: LGPL-2.1-only",
        ["GPL-2.0", "LGPL-2.1"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Some words here. " * 20_000 + "All rights reserved.",
        ["All-Rights-Reserved"],
        "reserved",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "She studied at MIT and reserved a table. Apache 2 is a helicopter.",
        [],
        "unmarked",
    ),
]


def test_detects_licenses_by_sentence_sequence(spark):
    result_df = scan_licenses(
        create_documents(
            spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(LICENSE_CASES)]
        )
    )
    assert rows_of(result_df.drop("sentence_ids")) == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(LICENSE_CASES)
    ]


def test_edge_case_rows_are_unmarked_and_empty_input_returns_no_rows(spark):
    assert rows_of(
        scan_licenses(create_documents(spark, EDGE_CASE_ROWS)).drop("doc_id")
    ) == [([], "unmarked", [])] * len(EDGE_CASE_ROWS)
    assert scan_licenses(create_documents(spark, [])).count() == 0
