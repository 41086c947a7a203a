"""Test licence detection on texts with known matches. The copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from hiremart.llm import license_catalog as texts
from hiremart.llm.licenses import catalog_digests, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

BSD_3 = texts.BSD.format(third_clause=texts.BSD_THIRD_CLAUSE)
REWRAPPED_MIT = textwrap.fill(
    texts.MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"), 31, subsequent_indent=" * "
)
BULLETED_BSD = re.sub(r"(?m)^\d\.", "  *", BSD_3).replace(
    "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")

CASES = {
    "as listed": (texts.MIT, [("MIT", "text")]),
    "title and holder": (
        f"The MIT Licence\r\n\r\nCopyright (c) 2031 Vey\r\n\r\n{texts.MIT}",
        [("MIT", "text")],
    ),
    "comment": (f"/* © Tandrix\n * {REWRAPPED_MIT}\n */", [("MIT", "text")]),
    "bullets": (
        f"Copyright 2030 Vey.\nAll rights reserved.\n\n{BULLETED_BSD}",
        [("BSD-3-Clause", "text")],
    ),
    "two clauses": (texts.BSD.format(third_clause=""), [("BSD-2-Clause", "text")]),
    "other scheme": (
        texts.APACHE_HEADER.replace("http:", "https:").replace(" and", " &"),
        [("Apache-2.0", "text")],
    ),
    "quoted": (
        f"{generate_text(1)}\n\n{texts.ZLIB}\n\n{generate_text(2)}",
        [("Zlib", "paragraph")],
    ),
    "notices": (
        f"Released under the MIT License.\n{LONG_TEXT}\nLICENSED!! UNDER CC-BY-NC 4.0\nAll rights reserved",
        [
            ("CC-BY-NC-4.0", "line"),
            (texts.ALL_RIGHTS_RESERVED, "line"),
            ("MIT", "line"),
        ],
    ),
    "version": (
        "x\nThis work is licensed under the GNU General Public License, version 3.",
        [("GPL-3.0", "line")],
    ),
    "short version": (
        "Distributed under the terms of the GPLv2",
        [("GPL-2.0", "text")],
    ),
    "tag": (
        "x = 1\n// SPDX-License-Identifier: LGPL-2.1-only",
        [("LGPL-2.1-only", "line")],
    ),
    "changed wording": (
        texts.MIT.replace("without restriction", "with restriction"),
        [],
    ),
    "denied": ("Not licensed under the MIT License.", []),
    "unknown version": ("Licensed under the Apache License, Version 20", []),
    "only a holder": ("Copyright 2030 Vey", []),
    "prose": (generate_text(3), []),
}


@pytest.fixture(scope="module")
def catalog(spark):
    return texts.load_builtin_licenses(spark)


@pytest.fixture(scope="module")
def scanned(spark, catalog):
    result_df = scan_licenses(
        make_documents_df(spark, [text for text, _ in CASES.values()]), catalog
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        get_physical_plan(result_df) + get_physical_plan(catalog),
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_licenses(scanned, case):
    row, (_, expected) = scanned[case], CASES[case]
    assert [(match.license, match.scope) for match in row.matches] == expected
    assert (row.has_license, row.licenses) == (
        bool(expected),
        [name for name, _ in expected],
    )


def test_catalog_digests_are_unique_and_non_null(catalog):
    assert (
        catalog_digests(catalog)
        .groupBy("digest")
        .count()
        .where("count > 1 OR digest IS NULL")
        .isEmpty()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(),
    reason="This system doesn't keep the texts of common licences.",
)
def test_long_licenses_match_on_full_text_not_sample_notices(spark, catalog):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3.0": "GPL-3",
        "LGPL-3.0": "LGPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    variants = []
    for name, file in files.items():
        text = (SYSTEM_LICENSES / file).read_text()
        respelled = textwrap.indent(
            text.replace("License", "Licence").replace("authoriz", "authoris").upper(),
            "# ",
        )
        terms_only = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        variants += [(name, variant) for variant in (text, respelled, terms_only)]
    result_df = scan_licenses(
        make_documents_df(spark, [text for _, text in variants]), catalog
    )
    expected = [
        (doc_id, (name,), ("text",)) for doc_id, (name, _) in enumerate(variants)
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses", "matches.scope"), expected)


def test_scans_edge_case_rows_with_custom_catalog(spark):
    catalog_df = make_df(
        spark,
        [("Own", generate_text(5).upper()), ("Blank", " "), ("Lost", None)],
        "license string, text string",
    )
    expected = {
        (doc_id, ("Own",) if text == generate_text(5) else ())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert_rows_equal(
        scan_licenses(make_edge_case_documents_df(spark), catalog_df).select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_reads_catalog_from_text_files(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nYou may organise\nthe programme.\n"
    )
    catalog_df = texts.read_licenses(spark, str(tmp_path))
    assert scan_licenses(
        make_documents_df(spark, ["you may organize the program"]), catalog_df
    ).first().licenses == ["Made-Up-1.0"]
