from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest

from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import generate_text, with_clashing_columns
from tillstar.llm.filters.license_templates import LICENSE_TEMPLATES
from tillstar.llm.filters.licenses import scan_licenses

LICENSE_TEXTS = dict(LICENSE_TEMPLATES)


def files(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, doc_id="bigint", path="string", text="string")
    )


def test_headers_take_precedence_and_other_files_inherit_nearest_license(spark):
    apache_header = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["Apache-2.0"], 78), "# "
    )
    long_text = generate_text(90_000, 1)
    # The copyright holders and their license terms are fictional.
    cases = [
        (
            "a/LICENSE",
            f"Copyright Acme\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        ("a/main.py", "print(1)", "MIT", "inherited", "a/LICENSE"),
        ("/a/./x//y/empty.py", "", "MIT", "inherited", "a/LICENSE"),
        ("a/license.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/own.py", f"{apache_header}\nimport os", "Apache-2.0", "header", "a/own.py"),
        (
            "a/v/COPYING.txt",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "license_file",
            "a/v/COPYING.txt",
        ),
        ("a/v/z/lib.c", "int main;", "GPL-2.0", "inherited", "a/v/COPYING.txt"),
        (
            "a/vv/lib.c",
            "My driving licence has expired.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        (
            "a/w/LICENSE",
            "Ask Acme first.",
            "NOASSERTION",
            "license_file",
            "a/w/LICENSE",
        ),
        ("a/w/secret.c", "int x;", "NOASSERTION", "inherited", "a/w/LICENSE"),
        (
            "b/LICENSE-2",
            LICENSE_TEXTS["BSD-2-Clause"],
            "BSD-2-Clause",
            "license_file",
            "b/LICENSE-2",
        ),
        (
            "b/LICENSE-3",
            LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            "b/LICENSE-3",
        ),
        ("b/tied.c", "int y;", "BSD-2-Clause", "inherited", "b/LICENSE-2"),
        (
            "c/1",
            f"{long_text}\nLicensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "header",
            "c/1",
        ),
        (
            "c/2",
            "// SPDX-License-Identifier: LGPL-2.1\nint z;",
            "LGPL-2.1",
            "header",
            "c/2",
        ),
        ("c/3", generate_text(50, 2), None, "none", None),
        ("top", "", None, "none", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result_df = scan_licenses(
        files(spark, [(n, *case[:2]) for n, case in cases_with_ids])
    )
    assert_rows(
        result_df.drop("cosine"),
        [(n, case[0], *case[2:]) for n, case in cases_with_ids],
    )


def test_detects_license_notice_in_surrounding_text(spark):
    # The copyright holder and the text surrounding the notices are fictional.
    copyright_line = "Copyright (c) 2020 Acme Corp."
    unrelated_text = f"{generate_text(3000, 1)}\nThe weather conditions were poor on Tuesday.\n{generate_text(3000, 2)}"
    bsd_header = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["BSD-3-Clause"], 60), " * "
    )
    distractor_text = "You may use a copy of this file in the following form\n" * 3
    cases = [
        (f"{copyright_line}\nLicensed under the MIT License.", "MIT"),
        (f"{copyright_line} Licensed under the MIT License.", "MIT"),
        (f"// {copyright_line}\r\n// SPDX-License-Identifier: MIT", "MIT"),
        (f"{copyright_line}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (f"{unrelated_text}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is released under CC0 1.0 Universal.", "CC0-1.0"),
        (
            f"{distractor_text}Licensed\nunder CC\nBY-NC\n4.0.\n{distractor_text}",
            "CC-BY-NC-4.0",
        ),
        (
            f" * {copyright_line}\n * All rights reserved.\n *\n{bsd_header.replace('its', 'our')}",
            "BSD-3-Clause",
        ),
        (f"{copyright_line}\nAll rights reserved.", "LicenseRef-All-Rights-Reserved"),
    ]
    rows = [(n, f"a/{n}", text) for n, (text, _) in enumerate(cases)]
    rows += [
        (90, "a/LICENSE", f"{copyright_line}\nLicensed under the ISC License."),
        (91, "a/x", unrelated_text),
    ]
    expected = [(n, name, "header") for n, (_, name) in enumerate(cases)]
    expected += [(90, "ISC", "license_file"), (91, "ISC", "inherited")]
    assert_rows(
        scan_licenses(files(spark, rows)).select("doc_id", "license", "origin"),
        expected,
    )


def test_header_detection_uses_custom_template_terms(spark):
    templates_df = make_df(
        spark, [("A", "Frei nutzbar für alle")], license="string", text="string"
    )
    files_df = files(
        spark, [(1, "a", f"{generate_text(50, 1)}\nFrei nutzbar für alle!")]
    )
    assert_rows(
        scan_licenses(files_df, templates_df).select("license", "cosine"), [("A", 1.0)]
    )
    assert_rows(
        scan_licenses(files_df, templates_df.limit(0)).select("origin"), [("none",)]
    )


def test_cosine_similarity_matches_brute_force_and_ties_break_by_name(spark):
    templates = [
        ("B", "use it freely"),
        ("A", "use it freely"),
        ("C", "never use it, never sell"),
    ]
    notices = ["use it freely", "never ever use it", "you may use it freely, freely"]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:], strict=False)])

    def to_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * to_tfidf(right).get(term, 0)
            for term, weight in to_tfidf(left).items()
        )

    files_df = files(
        spark, [(n, f"{n}/LICENSE", notice) for n, notice in enumerate(notices)]
    )
    result_df = scan_licenses(
        files_df, make_df(spark, templates, license="string", text="string"), 0.1
    )
    assert [
        (row.license, row.cosine) for row in result_df.orderBy("doc_id").collect()
    ] == [
        (
            name,
            pytest.approx(cosine_similarity(notice, dict(templates)[name]), abs=1e-6),
        )
        for name, notice in zip("ACA", notices, strict=True)
    ]


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [])).collect() == []
