import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    read_rows,
    with_extra_columns,
)

EXPECTED_LICENSES = {
    "GNU General Public License, version 3": ("GPL-3.0", "copyleft"),
    "All rights reserved": ("All-Rights-Reserved", "reserved"),
    "CC BY-NC 4.0": ("CC-BY-NC-4.0", "restricted"),
    "the MIT License": ("MIT", "permissive"),
    "Apache License, Version 2.0": ("Apache-2.0", "permissive"),
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES)


@pytest.mark.parametrize("words_around", [0, 5, 200])
def test_each_template_matches_only_its_own_license(scanner, words_around):
    for seed, template in enumerate(TEMPLATES):
        prefix = generate_text(words_around, seed) + "\n"
        notices = scanner.notices(
            f"{prefix}{template.wording}\n{generate_text(words_around, -seed)}"
        )
        actual = [
            (notice["license"], notice["start"], notice["missing_words"])
            for notice in notices
        ]
        assert actual == [(template.license, len(prefix), [])]


@pytest.mark.parametrize(
    "notice", ["All rights reserved.", "Licensed under CC BY-NC 4.0."]
)
def test_detects_short_notice_regardless_of_surrounding_text(scanner, notice):
    for seed in range(300):
        padding = generate_text(seed % 60, seed, vocabulary=10**6)
        assert (
            len(scanner.notices(f"{padding}\n{notice}"))
            == len(scanner.notices(f"{notice}\n{padding}"))
            == 1
        )


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (" * LICENCED UNDER THE\n * APACHE LICENCE, v2", ["Apache-2.0"]),
        ("This is distributed under the MIT licence.", ["MIT"]),
        (
            "Licensed under CC BY 4.0." + " All rights reserved." * 2,
            ["CC-BY-4.0"] + ["All-Rights-Reserved"] * 2,
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("It is not released under the MIT License.", []),
        ("It isn't released under the MIT License.", []),
        ("It is no longer released under the MIT License.", []),
        (
            "// SPDX-License-Identifier: MIT AND (GPL-2.0-or-later OR Apache-2.0)",
            ["MIT", "GPL-2.0", "Apache-2.0"],
        ),
        ("SPDX-License-Identifier: MIT\nAsk ACM OR ISC.", ["MIT"]),
        ("This program is licensed under the GPLv3.", ["GPL-3.0"]),
        ("Released under the GNU LGPLv2.1", ["LGPL-2.1"]),
        ("Licensed under CC BY-SA 2.5.", ["CC-BY-SA-2.5"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 4.0;",
            ["CC-BY-SA-4.0"],
        ),
        ("She studied at MIT and has a driving license.", []),
        ("Some rights reserved.", []),
    ],
)
def test_identifies_licenses_from_wording(scanner, text, licenses):
    assert [notice["license"] for notice in scanner.notices(text)] == licenses


def test_reports_word_differences_and_rejects_negated_notice(scanner):
    grant = next(
        template.wording
        for template in TEMPLATES
        if template.wording.startswith("Permission is hereby")
    )
    (notice,) = scanner.notices(grant.replace("any person", "any kind soul"))
    assert (notice["missing_words"], notice["added_words"]) == (
        ["person"],
        ["kind", "soul"],
    )
    assert scanner.notices(grant.replace("hereby granted", "hereby not granted")) == []


def test_detects_all_notices_in_long_text(scanner):
    assert (
        len(scanner.notices(f"All rights reserved. {generate_text(20)}\n" * 300)) == 300
    )


def test_handles_edge_case_rows(spark):
    licensed_doc = (
        1,
        f"😀 {generate_text(50_000)} Released under the MIT License. Licensed under CC BY-NC 4.0",
    )
    rows = scan_licenses(
        with_extra_columns(
            create_df(spark, [*EDGE_CASE_ROWS, licensed_doc]), "notices", "family"
        )
    ).collect()
    assert [(row.family, row.notices) for row in rows if row.doc_id != 1] == [
        (None, [])
    ] * len(EDGE_CASE_ROWS)
    (row,) = (row for row in rows if row.doc_id == 1)
    assert row.family == "restricted"
    assert (
        row.text[row.notices[0].start : row.notices[0].end]
        == "Released under the MIT License"
    )
    assert scan_licenses(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cue word"):
        scan_licenses(
            create_df(spark, []), [Template("Own", "permissive", "Do as you please.")]
        )


def test_license_notices_query_matches_reference(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        expected.append(
            (
                doc_id,
                *next(
                    (
                        labels
                        for phrase, labels in EXPECTED_LICENSES.items()
                        if phrase in text
                    ),
                    ("", None),
                ),
            )
        )
    assert_rows_equal(
        queries.license_notices(spark, data_dir).drop("notices"), expected
    )
