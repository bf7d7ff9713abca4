"""Test license detection on valid notices and near misses. Copyright holders are fictional."""

import re

from rowmark.llm import scan_licenses
from rowmark.llm.license_rules import LicenseRule
from rowmark.llm.queries import document_licenses
from tests.llm.support import (
    INTERNAL_COLUMN_NAMES,
    by_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_folder

BSD_HEADER = """/*
 * Copyright (c) 1999 Example, Inc. and others.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = " * 3. All advertising materials mentioning features or use of this software say so.\n"
BSD_NO_ENDORSEMENT = " * 4. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of it. "

NOTICES = {
    "Released under the MIT Licence.": (["MIT"], "permissive"),
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (the 'License');": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": (
        ["CC-BY-NC-SA-3.0"],
        "noncommercial",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as"
    " published by the Free Software Foundation, either version 2 of the License, or (at your"
    " option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    "Licensed under the GNU Lesser General Public License v2.1.": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "Distributed under GPLv3": (["GPL-3.0-only"], "copyleft"),
    "// SPDX-License-Identifier: MIT\nint main": (["MIT"], "permissive"),
    BSD_HEADER + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_NO_ENDORSEMENT: (
        ["BSD-4-Clause"],
        "permissive",
    ),
    # BSD clauses must not match when reordered or separated by a custom clause.
    BSD_HEADER
    + BSD_BINARY
    + BSD_SOURCE: (["LicenseRef-All-Rights-Reserved"], "reserved"),
    BSD_HEADER
    + BSD_SOURCE
    + "You owe us money. "
    + BSD_BINARY: (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    MIT_GRANT
    + "The above copyright notice and this permission notice shall be included.": (
        ["MIT"],
        "permissive",
    ),
    MIT_GRANT + 'THE SOFTWARE IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    "Licensed under CC BY-NC 4.0. Well. Released under the MIT License."
    " Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Example Licence.": ([], "unknown"),
    "She studied at MIT and published a book.": ([], "none"),
    generate_text(1, 3000)
    + "\nAll rights reserved": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "x" * 200_000
    + " " * 200_000
    + "released into the public domain": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licenses_by_sentence_sequence(texts):
    scanned = scan_licenses(
        with_conflicting_columns(texts(*NOTICES, *NOTICES), "Licenses")
    )
    assert scanned.columns[2:] == [
        *INTERNAL_COLUMN_NAMES,
        "licenses",
        "license_terms",
        "license_sentences",
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned))
    rows = by_id(scanned)
    assert [(row["licenses"], row["license_terms"]) for row in rows] == [
        *NOTICES.values()
    ] * 2
    matched_sentences = next(
        row["license_sentences"] for row in rows if row["licenses"] == ["BSD-2-Clause"]
    )
    assert matched_sentences == [
        "copyright",
        "all_rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
    ]


def test_supports_custom_license_rules(texts):
    options = {
        "sentences": {"keep": "keep this notice", "beer": "buy me a beer"},
        "rules": [LicenseRule("Beerware", "permissive", ("keep", "beer"))],
        "keywords": ["beer", "notice"],
    }
    docs = texts("Keep this notice! Buy me a BEER.", "Buy me a beer. Keep this notice.")
    assert [row["licenses"] for row in by_id(scan_licenses(docs, **options))] == [
        ["Beerware"],
        [],
    ]
    assert scan_licenses(texts(), **options).count() == 0


def test_detects_all_licenses_in_sample_corpus(spark, sample):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        {
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in doc["text"]
        }
        for doc in by_id(sample("documents"))
    ]
    actual = by_id(document_licenses(spark, sample_folder("sf0.01")))
    assert any(expected) and [set(row["licenses"]) for row in actual] == expected
