"""Tests for license detection. All files, names and copyright lines are synthetic."""

import random
import textwrap
from collections import Counter

import pytest

from hirelake.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hirelake.llm.licenses import MIN_SIMILARITY, TemplateIndex, scan_licenses
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id long, repository string, path string, text string"
INDEX = TemplateIndex(TEMPLATES, MIN_SIMILARITY)
MIT_FILE = (
    f"MIT License\n\nCopyright (c) 2031 Nobody\n\n{TEMPLATES['MIT'][1]}\n\nNo warranty."
)


@pytest.mark.parametrize("name", TEMPLATES)
def test_identifies_every_template_in_rewrapped_comment(name):
    for template in (f"SPDX-License-Identifier: {name}", *TEMPLATES[name]):
        lines = [
            "Copyright 2031 Nobody. All rights reserved.",
            "",
            *textwrap.wrap(template, 72),
        ]
        source = "".join(f"# {line}\n" for line in lines) + "\nimport os\n"
        assert INDEX.identify(source) == (name, pytest.approx(1.0))


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("This project is released under the MIT licence", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        ("(c) Nobody. ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED),
        ("You need permission and a driving license to work here.", None),
    ],
)
def test_identifies_notice_embedded_in_long_text(notice, name):
    filler = generate_text(random.Random(1), 20_000)
    assert INDEX.identify(f"{filler}\n{notice}\n{filler}")[0] == name


@pytest.mark.usefixtures("small_blocks")
def test_files_inherit_license_from_nearest_ancestor_directory(either_spark):
    cases = [
        ("r", "LICENSE", MIT_FILE, "MIT", "license_file", "LICENSE"),
        ("r", "a.py", "x = 1", "MIT", "inherited", "LICENSE"),
        ("r", "license.py", "x = 1", "MIT", "inherited", "LICENSE"),
        ("r", "own.py", TEMPLATES["ISC"][1], "ISC", "header", "own.py"),
        (
            "r",
            "v/COPYING",
            TEMPLATES["GPL-3.0"][1],
            "GPL-3.0",
            "license_file",
            "v/COPYING",
        ),
        ("r", "v/LICENSE.txt", "see COPYING", None, "license_file", "v/LICENSE.txt"),
        ("r", "./v//deep/er/b.c", None, "GPL-3.0", "inherited", "v/COPYING"),
        ("r", "vv/c.py", "", "MIT", "inherited", "LICENSE"),
        ("r", "x/licence.md", "Ask us first.", None, "license_file", "x/licence.md"),
        ("r", "x/d.py", "", None, "inherited", "x/licence.md"),
        ("other", "v/e.py", "", None, "none", None),
        (None, "LICENSE", MIT_FILE, "MIT", "license_file", "LICENSE"),
        (None, "f.py", "", None, "none", None),
        ("r", None, "", None, "none", None),
        *(
            ("r", "hot/g.py", text, "MIT", "inherited", "LICENSE")
            for text in EDGE_CASE_TEXTS
        ),
    ]
    files = either_spark.createDataFrame([(None, *row[:3]) for row in cases], SCHEMA)
    scanned = scan_licenses(with_conflicting_columns(files))
    actual = rows(scanned, "repository", "path", "license", "origin", "stated_in")
    assert Counter(actual) == Counter((*row[:2], *row[3:]) for row in cases)


def test_empty_input(spark):
    assert rows(scan_licenses(spark.createDataFrame([], SCHEMA))) == []
