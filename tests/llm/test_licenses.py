"""Test that license detection ignores formatting but requires the full wording to match."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from starledger.llm import jobs, known_licenses, licenses
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Debian-based systems install the full texts of common licenses here.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_bundled_license(name):
    return (files("starledger.llm") / "license_texts" / f"{name}.txt").read_text()


def read_license_body(name):
    return read_bundled_license(name).split("\n\n", 2)[2]


@pytest.fixture(scope="module")
def built_in(spark):
    return known_licenses.built_in_digests(spark)


def test_matches_license_variants_and_rejects_altered_terms(spark, built_in):
    # The copyright holders are fictitious.
    british_mit = (
        read_license_body("MIT")
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
    )
    bulleted_bsd = (
        read_license_body("BSD-3-Clause")
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "iii)")
    )
    apache_header = textwrap.indent(
        "Copyright 2020 Some Body\n\n" + read_license_body("Apache-2.0"), "# ", bool
    )
    bsd_with_holder = read_license_body("BSD-3-Clause").replace(
        "the copyright holder", "Some Body, Inc."
    )
    bsd_with_holder = bsd_with_holder.replace(
        "THE COPYRIGHT HOLDERS", "SOME BODY"
    ).replace("COPYRIGHT HOLDER", "BODY")
    cases = [
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2015 A. Body\n\n{read_license_body('MIT')}",
            ["MIT"],
            "text",
        ),
        (
            f"Copyright Some Body and others\n\n{read_license_body('MIT')}",
            ["MIT"],
            "text",
        ),
        (f"BSD License\n\n{bsd_with_holder}", ["BSD-3-Clause"], "text"),
        (bsd_with_holder.replace("without specific", "even without"), [], None),
        (f"{read_license_body('MIT')}\nCopyright holders forbid any sale.", [], None),
        (
            read_bundled_license("MIT").replace(
                "<year> <copyright holders>", "1999 A. Body"
            ),
            ["MIT"],
            "text",
        ),
        (
            "\r\n".join(["© Some Body", *textwrap.wrap(british_mit.upper(), 31)]),
            ["MIT"],
            "text",
        ),
        (
            f"Copyright (C) Some Body\nAll rights reserved.\n\n{bulleted_bsd}",
            ["BSD-3-Clause"],
            "text",
        ),
        (" ".join(read_license_body("ISC").split()), ["ISC"], "text"),
        (f"{apache_header}\nprint(1)\n", ["Apache-2.0"], "paragraph"),
        (
            f"{generate_text(1, 50)}\nreleased under the MIT licence\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "MIT"],
            "line",
        ),
        ("All rights reserved.", [known_licenses.ALL_RIGHTS_RESERVED], "text"),
        (
            read_license_body("MIT").replace("without restriction", "with restriction"),
            [],
            None,
        ),
        ("This is not released under the MIT License.", [], None),
        ("Copyright 2020 Some Body", [], None),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)] + make_edge_case_rows()
    result_df = licenses.scan_licenses(make_documents_df(spark, rows), built_in)
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    expected += [(doc_id, [], None) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "licenses", "scope"), expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system keeps no licence texts"
)
def test_system_licenses_match_as_full_text(spark, built_in):
    license_by_file = {
        name: name for name in ("Apache-2.0", "GFDL-1.3", "LGPL-2.1", "MPL-2.0")
    }
    license_by_file |= {"BSD": "BSD-3-Clause", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"}
    license_by_text = {
        (SYSTEM_LICENSES_DIR / file).read_text(): name
        for file, name in license_by_file.items()
    }
    license_by_text[next(iter(license_by_text)).partition("APPENDIX:")[0]] = (
        "Apache-2.0"
    )
    result_df = licenses.scan_licenses(
        make_documents_df(spark, enumerate(map(str.upper, license_by_text))), built_in
    )
    expected = [(n, [name], "text") for n, name in enumerate(license_by_text.values())]
    assert collect_sorted_rows(result_df, "doc_id", "licenses", "scope") == expected


def test_loads_custom_licenses_from_directory(spark, tmp_path):
    # The license is fictitious.
    (tmp_path / "Own-1.0.txt").write_text(
        "Copyright <year>\n\nShare & enjoy.\n\nNo warranty.\n"
    )
    (tmp_path / "Blank.txt").write_text("\n")
    digests = licenses.license_digests(
        known_licenses.read_license_folder(spark, str(tmp_path))
    )
    documents_df = make_documents_df(
        spark, [(1, "share and enjoy; NO WARRANTY"), (2, "")]
    )
    result_df = licenses.scan_licenses(documents_df, digests)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        (1, ["Own-1.0"]),
        (2, []),
    ]
    assert licenses.scan_licenses(make_documents_df(spark, []), digests).isEmpty()


def test_detects_license_notices_in_sample_documents(spark, sample_tables):
    licenses_by_doc = dict(
        collect_sorted_rows(
            jobs.license_scan(spark, sample_tables), "doc_id", "licenses"
        )
    )
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        if "Released under the MIT License." in text.split("\n"):
            assert "MIT" in licenses_by_doc[doc_id]
        if "licensed" not in text.lower() and "reserved" not in text.lower():
            assert licenses_by_doc[doc_id] in ("", "MIT")
    assert {"Apache-2.0", "CC-BY-NC-4.0", "MIT"} <= set(licenses_by_doc.values())
    assert any(name.startswith("GPL") for name in licenses_by_doc.values())
