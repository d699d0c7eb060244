"""Tests for license detection and inheritance. The projects and their notices are synthetic."""

import math
import textwrap

import pytest

from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.licenses import TemplateIndex, scan_licenses
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import table

pytestmark = pytest.mark.usefixtures("few_partitions")

FILE_SCHEMA = "path string, text string"
TEMPLATE_INDEX = TemplateIndex(TEMPLATES, 0.75)
MIT = "Released under the MIT License."
GPL = "Licensed under the GPLv3."


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_in_wrapped_code_comment(name):
    for template in TEMPLATES[name]:
        comment = textwrap.indent(textwrap.fill(template, 50), " * ")
        match = TEMPLATE_INDEX.best_match(
            f"import os\n/*\n{comment}\n */\nprint(os.name)"
        )
        assert (match.license, match.cosine) == (name, 1)


def test_cosine_similarity_uses_tf_idf_weights():
    index = TemplateIndex({"A": ["license alpha alpha"], "B": ["license beta"]}, 0.5)
    common_idf, rare_idf = math.log(2), math.log(3)
    norm_product = math.hypot(common_idf, 2 * rare_idf) * math.hypot(
        common_idf, rare_idf, rare_idf
    )
    cosine = (common_idf**2 + 2 * rare_idf**2) / norm_product
    assert index.best_match("Alpha licence, unheard")[1:] == (
        pytest.approx(cosine),
        "A",
    )


def test_full_license_text_takes_precedence_over_all_rights_reserved():
    license_text = TEMPLATES["BSD-3-Clause"][-1].replace(
        "the copyright holder", "Nobody Ltd"
    )
    match = TEMPLATE_INDEX.best_match(
        f"Copyright 2020 Nobody Ltd. All rights reserved.\n\n{license_text}"
    )
    assert match.license == "BSD-3-Clause"


@pytest.mark.parametrize(
    "text",
    [
        "Renew your driving license today.",
        "Released under pressure",
        "License",
        "MIT, 3",
    ],
)
def test_unrelated_text_matches_no_license(text):
    assert TEMPLATE_INDEX.best_match(text) is None


@pytest.mark.usefixtures("small_keys_are_hot")
def test_inherits_from_nearest_ancestor_license_file(spark):
    cases = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", None, "MIT", "a/LICENSE"),
        ("a/x/y/deep.py", None, "MIT", "a/LICENSE"),
        ("./a//x/odd.py", "", "MIT", "a/LICENSE"),
        ("a/x/license.py", "code\n" * 200_000 + GPL, "GPL-3.0", "a/x/license.py"),
        ("a/v/COPYING.txt", GPL, "GPL-3.0", "a/v/COPYING.txt"),
        ("a/v/LICENSE-MIT", MIT, "MIT", "a/v/LICENSE-MIT"),
        ("a/v/w/lib.c", "code", "GPL-3.0", "a/v/COPYING.txt"),
        ("a/own/LICENCE", "Ask us first.", "NOASSERTION", "a/own/LICENCE"),
        ("a/own/file", "code", "NOASSERTION", "a/own/LICENCE"),
        ("ab/file", "code", None, None),
        ("", "code", None, None),
        (None, MIT, "MIT", None),
        (None, None, None, None),
    ]
    files_df = table(
        spark, FILE_SCHEMA, [row[:2] for row in cases], "license", "directory", "own"
    )
    actual = to_sorted_tuples(
        scan_licenses(files_df), "path", "license", "license_path", "inherited", "own"
    )
    expected = [
        (path, name, source, source not in (None, path), "mine")
        for path, _, name, source in cases
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, FILE_SCHEMA, [])).collect() == []
