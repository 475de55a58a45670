"""Tests for license detection. All projects, authors and files are synthetic."""

import math
import textwrap

import pytest

from ledgerwatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ledgerwatch.llm.licenses import scan_licenses, compute_template_similarities
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'


def build_license_text(name, prefix=""):
    body = max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )
    lines = [
        "Copyright (c) 2020 Pat Example.",
        "All rights reserved.",
        *textwrap.wrap(f"{body} {WARRANTY_DISCLAIMER}", 76),
    ]
    return "\n".join(prefix + line for line in lines)


def test_detects_license_notices_anywhere_in_file(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the GNU General Public Licence v2.0": "GPL-2.0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This text is licensed under CC BY 4.0.": "CC-BY-4.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Copyright 2020 Example Widgets and Gadgets Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "CC0 1.0 Universal": "CC0-1.0",
        "She lost her driving license under the seat.": None,
        "The new version of the software is out.": None,
        **{
            build_license_text(name, " * "): name
            for name in "MIT BSD-2-Clause BSD-3-Clause GPL-3.0 AGPL-3.0 ISC".split()
        },
        **{
            build_license_text(name, "# "): name
            for name in "Apache-2.0 MPL-1.1 BSL-1.0 Zlib LGPL-2.0 GFDL-1.3".split()
        },
    }
    rows = [
        (
            i,
            f"{i}/a.txt",
            f"{generate_prose(3000, i)}\n{notice}\n{generate_prose(40, 0)}",
        )
        for i, notice in enumerate(notices)
    ]
    results = index_by_id(scan_licenses(table(spark, rows, FILES_SCHEMA)))
    assert [results[i].license for i in range(len(rows))] == list(notices.values())


def test_files_inherit_from_nearest_licensed_directory(spark, like_a_cluster):
    code = "print(1)"
    files = [
        (
            "app/LICENSE",
            build_license_text("MIT"),
            "MIT",
            "license_file",
            "app/LICENSE",
        ),
        ("app/main.py", code, "MIT", "inherited", "app/LICENSE"),
        ("/app//./a/b/license.py", None, "MIT", "inherited", "app/LICENSE"),
        ("app/own.py", "# SPDX-License-Identifier: ISC", "ISC", "header", "app/own.py"),
        (
            "app/vendor/COPYING.txt",
            build_license_text("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "app/vendor/COPYING.txt",
        ),
        ("app/vendor/lib/x.c", code, "GPL-2.0", "inherited", "app/vendor/COPYING.txt"),
        ("app/vendor2/x.c", code, "MIT", "inherited", "app/LICENSE"),
        (
            "app/odd/LICENSE.md",
            "Ask Pat first.",
            "NOASSERTION",
            "license_file",
            "app/odd/LICENSE.md",
        ),
        ("app/odd/y.c", code, "NOASSERTION", "inherited", "app/odd/LICENSE.md"),
        (
            "dual/LICENSE-B",
            "Licensed under ISC",
            "ISC",
            "license_file",
            "dual/LICENSE-B",
        ),
        (
            "dual/LICENSE-A",
            "Licensed under MIT",
            "MIT",
            "license_file",
            "dual/LICENSE-A",
        ),
        ("dual/z.rs", code, "ISC", "inherited", "dual/LICENSE-B"),
        ("other/main.py", code, None, "none", None),
    ]
    results = index_by_id(
        scan_licenses(
            table(spark, [(i, *file[:2]) for i, file in enumerate(files)], FILES_SCHEMA)
        )
    )
    actual = [
        (row.license, row.origin, row.license_path)
        for _, row in sorted(results.items())
    ]
    assert actual == [file[2:] for file in files]


def test_lists_bundled_and_alternative_licenses_with_primary_license(spark):
    bundle = f"{build_license_text('BSD-3-Clause')}\n\nWe also ship libwidget.\n\nSPDX-License-Identifier: GPL-3.0"
    files = [
        ("a/LICENSE", bundle, "BSD-3-Clause", ["BSD-3-Clause", "GPL-3.0"]),
        ("a/x.c", "", "BSD-3-Clause", ["BSD-3-Clause", "GPL-3.0"]),
        ("b/LICENSE.APACHE", "Licensed under Apache-2.0", "Apache-2.0", ["Apache-2.0"]),
        ("b/MIT-LICENSE.txt", build_license_text("MIT"), "MIT", ["MIT"]),
        ("b/license_check.py", "", "Apache-2.0", ["Apache-2.0", "MIT"]),
        ("c/COPYING", "Ask Pat first.", "NOASSERTION", ["NOASSERTION"]),
        ("d/x.c", "", None, None),
    ]
    results = index_by_id(
        scan_licenses(
            table(spark, [(i, *file[:2]) for i, file in enumerate(files)], FILES_SCHEMA)
        )
    )
    assert [(row.license, row.licenses) for _, row in sorted(results.items())] == [
        file[2:] for file in files
    ]


def test_cosine_similarity_matches_manual_calculation(spark):
    templates = table(
        spark, [("A", "red fox"), ("B", "red")], "license string, text string"
    )
    similarities = compute_template_similarities(
        table(spark, [(1, "Red, red fox")], "passage_id long, text string"), templates
    )
    rare_idf = 1 + math.log(3 / 2)
    red_tf = 1 + math.log(2)
    # The passage contains "red" twice, the rare terms "fox" and "red fox", and the out-of-vocabulary "red red".
    norm = math.sqrt(red_tf**2 + 2 * rare_idf**2 + 1)
    expected = {
        "A": (red_tf + 2 * rare_idf**2) / norm / math.sqrt(1 + 2 * rare_idf**2),
        "B": red_tf / norm,
    }
    assert {
        row.license: row.similarity for row in similarities.collect()
    } == pytest.approx(expected, abs=1e-6)


def test_edge_case_files_inherit_root_license_unless_path_is_null(spark):
    rows = [(i, "a.txt", text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "x"),
        (None, None, "x"),
    ]
    files = with_conflicting_columns(
        table(spark, [*rows, (99, "LICENSE", "MIT License")], FILES_SCHEMA)
    )
    origin_counts = dict(scan_licenses(files).groupBy("origin").count().collect())
    assert origin_counts == {
        "inherited": len(EDGE_CASE_TEXTS),
        "none": 2,
        "license_file": 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).count() == 0
