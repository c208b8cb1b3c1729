"""Test license detection by canonical hash. Copyright holders and surrounding text are synthetic."""

import hashlib
import textwrap

import pytest

from ledgerhouse.llm.known_licenses import (
    FULL_TEXTS,
    MIT,
    known_licenses,
    read_license_texts,
)
from ledgerhouse.llm.licenses import canonicalize_text, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, create_df, values


@pytest.mark.parametrize(
    "variant",
    [
        "THE COPYRIGHT\r\n   OWNER MAY SUB-LICENCE “IT” & MORE",
        "/*\n * Copyright (c) 2001-2020 Nobody, Inc.\n * All rights reserved.\n *\n"
        " * (a) The copyright holder may sublicense it\n * 2. and more\n */",
        "© Nobody\nCopyright [year] [name]\nＴhe copyright holder may sub license _it_, and more!",
    ],
)
def test_equivalent_variants_have_same_canonical_form(variant):
    assert (
        canonicalize_text(variant) == "the copyright holder may sub license it and more"
    )


def test_canonicalization_ignores_holder_name_but_preserves_terms():
    template = f"BSD 3-Clause License\n\n{FULL_TEXTS['BSD-3-Clause']}"
    license_text = (
        template.replace(
            "\n\n", "\n\nCopyright (c) 2020 Nobody\nAll rights reserved.\n\n", 1
        )
        .replace("the copyright holder", "Nöbody,\nInc.")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE TRUSTEES")
    )
    assert canonicalize_text(license_text) == canonicalize_text(template)
    assert canonicalize_text(
        license_text.replace("are permitted", "are barred")
    ) != canonicalize_text(template)


def test_reads_custom_licenses_from_folder(spark, tmp_path):
    for name in ("Made Up-1.0+.txt", "notes.md"):
        (tmp_path / name).write_text("Do as you like.\n\nBut not on Mondays.\n")
    licenses_df = read_license_texts(spark, str(tmp_path))
    result_df = scan_licenses(
        make_numbered_documents(spark, ["do as you like, but not on mondays"]),
        licenses_df,
    )
    assert values(result_df, "licenses", "is_license_text") == [
        (["Made Up-1.0+"], True)
    ]


def test_each_canonical_text_maps_to_one_license(spark):
    canonical_pairs = {
        (canonicalize_text(text), name) for name, text in values(known_licenses(spark))
    }
    assert len(canonical_pairs) == len(dict(canonical_pairs))


def test_detects_licenses_in_full_texts_paragraphs_and_lines(spark):
    commented_mit = textwrap.indent(textwrap.fill(MIT.upper(), 40), "# ")
    bsd = f"Copyright 2020 Nobody\nAll rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause']}"
    notices = "Copyright 2020 Nobody. Released under the MIT Licence\nLicensed under CC BY-NC 4.0."
    cases = [
        (
            f"MIT License\n\nCopyright (c) 2020 Nobody\n\n{commented_mit}",
            ["MIT"],
            True,
            1,
        ),
        (bsd, ["BSD-3-Clause"], True, 1),
        (f"{MIT}\n\nIt shall not be used on Mondays.", [], False, None),
        (
            f"{generate_text(1, 20_000)}\n{notices}\n{notices}",
            ["CC-BY-NC-4.0", "MIT"],
            False,
            2,
        ),
        (
            "a\n\n# Licensed under the Apache\n# License 2.0.\n\nb",
            ["Apache-2.0"],
            False,
            3,
        ),
        ("This is not released under the MIT License.", [], False, None),
    ]
    result_df = scan_licenses(
        make_numbered_documents(spark, [case[0] for case in cases]),
        known_licenses(spark),
    )
    assert_rows_equal(
        result_df.drop("canonical_sha256"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_handles_edge_cases_in_documents_and_licenses(spark):
    license_rows = [
        ("A", "One!"),
        ("A", "ONE"),
        ("B", "one"),
        ("C", "..."),
        ("D", None),
        (None, "one"),
    ]
    licenses_df = with_conflicting_columns(
        create_df(spark, "license string, text string", license_rows)
    )
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), licenses_df
    )
    assert result_df.count() == len(set(EDGE_CASE_ROWS))
    digest = hashlib.sha256(b"one").hexdigest()
    assert_rows_equal(
        result_df.filter("size(licenses) > 0"), [(4, ["A", "B"], True, 1, digest)]
    )
    assert scan_licenses(make_numbered_documents(spark, []), licenses_df).isEmpty()
    assert values(
        scan_licenses(make_numbered_documents(spark, ["one"]), licenses_df.limit(0)),
        "licenses",
    ) == [([],)]
