"""Tests for license detection on public license notices. The copyright holders are fictional."""

from loadloom.llm.license_catalogue import (
    FALLBACK_RULE,
    LICENSES,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)
from loadloom.llm.license_scan import scan_licenses
from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows,
    documents,
    edge_case_rows,
    random_text,
)

BSD_GRANT = """ * Copyright (c) 2001 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
 *    and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NO_ENDORSEMENT = """ * 3. Neither the name of Example Works nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """ * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
 * PARTICULAR PURPOSE ARE DISCLAIMED.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");\r
# you may not use this file except in compliance with the License.\r
# You may obtain a copy of the License at\r
#\r
#     http://www.apache.org/licenses/LICENSE-2.0\r
"""
GPL = """// This program is free software: you can redistribute it and/or modify it under the terms of the GNU
// General Public License as published by the Free Software Foundation, either version 3 of the License, or
// (at your option) any later version.
"""
EXTRA_CLAUSE = " * Redistribution for profit is forbidden.\n"

CASES = [
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY + BSD_SOURCE + BSD_DISCLAIMER,
        ["LicenseRef-Proprietary"],
        "proprietary",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + EXTRA_CLAUSE + BSD_DISCLAIMER,
        ["LicenseRef-Proprietary"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (" ".join(MIT.split()), ["MIT"], "permissive"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (GPL + MIT + GPL, ["GPL-3.0", "MIT"], "copyleft"),
    ("a | b | c\nReleased under the MIT Licence.\nd | e", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        f"{random_text(1, 30_000)}\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC"],
        "restricted",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3. More.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}",
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    (
        "© 2020 Example Works, all rights reserved",
        ["LicenseRef-Proprietary"],
        "proprietary",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("The license of <names-MIT> [MIT]", [], "unknown"),
    ("Sie kam mit dem Apache an.", [], "none"),
]


def test_detects_licenses_from_ordered_sentences(spark):
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    results = scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [(row.licenses, row.terms) for row in results] == [
        case[1:] for case in CASES
    ]
    extra_clause_sentence_ids = (
        "copyright rights-reserved bsd-grant bsd-source bsd-binary unknown bsd-as-is"
    )
    assert results[3].sentence_ids == extra_clause_sentence_ids.split()
    assert [row.n_unknown for row in results[:8]] == [0, 0, 0, 1, 0, 0, 0, 0]


def test_edge_case_rows_have_no_license(spark):
    scanned_df = scan_licenses(documents(spark, edge_case_rows(), clashing=True))
    assert count_rows(scanned_df, "terms", "n_unknown") == {
        ("none", 0): len(edge_case_rows())
    }
    assert_columns_preserved(scanned_df, {"licenses"})
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_reference_only_known_sentences_and_licenses():
    for rule in (*LICENSE_RULES, FALLBACK_RULE):
        assert rule.license in LICENSES and set(
            rule.sentences.replace("?", "").split()
        ) <= set(SENTENCE_PATTERNS)
