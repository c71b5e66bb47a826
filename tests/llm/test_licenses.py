from __future__ import annotations

import textwrap

import pytest

from saldo.llm.known_licenses import LICENSE_TEXTS
from saldo.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# The copyright holders are fictitious.
RESPELLED_MIT = (
    LICENSE_TEXTS["MIT"]
    .replace("sublicense", "sub-licence")
    .replace("HOLDERS", "OWNERS")
    .replace('"', "“")
)
COMMENTED_MIT = textwrap.indent(
    textwrap.fill(RESPELLED_MIT.replace(" and ", " & "), 37), " * "
)
RENUMBERED_BSD = (
    LICENSE_TEXTS["BSD-3-Clause"]
    .upper()
    .replace("1.", "*")
    .replace("2.", "(b)")
    .replace("\n", "\r\n")
)
CASES = {
    1: (LICENSE_TEXTS["MIT"], [("MIT", "text")]),
    2: (
        f"/* The MIT License\n * Copyright (c) 2019 Nobody\n * © Someone\n{COMMENTED_MIT}",
        [("MIT", "text")],
    ),
    3: (
        f"Copyright 1999-2004 Nobody\nAll rights reserved.\n{RENUMBERED_BSD}",
        [("BSD-3-Clause", "text")],
    ),
    4: (LICENSE_TEXTS["BSD-2-Clause"], [("BSD-2-Clause", "text")]),
    5: (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), []),
    6: (f"{LICENSE_TEXTS['MIT']} Not for military use.", []),
    7: (
        f"{generate_text(1, 50_000)}\nLicenced under CC BY-NC 4.0.",
        [("CC-BY-NC-4.0", "passage")],
    ),
    8: (
        f"{generate_text(2, 30)}\n \n{LICENSE_TEXTS['MPL-2.0']}\n\n// SPDX-License-Identifier: ISC\nint x;",
        [("ISC", "passage"), ("MPL-2.0", "passage")],
    ),
    9: ("It was never released under the MIT License.", []),
}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_matches_equivalent_wording_but_not_modified_terms(request, session):
    rows = [(doc_id, text) for doc_id, (text, _) in CASES.items()] + EDGE_CASE_ROWS
    actual = scan_licenses(documents(request.getfixturevalue(session), rows)).collect()
    assert len(actual) == len(set(rows))
    for doc_id, _, matches in actual:
        assert list(map(tuple, matches)) == (
            CASES[doc_id][1] if doc_id in CASES else []
        ), doc_id


def test_matches_custom_licenses_loaded_from_files(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as\nyou please.",
        "Twin": "do as you please",
        "Blank": " ... ",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs_df = documents(spark, [(1, "DO AS YOU PLEASE!"), (2, None)])
    matches_df = scan_licenses(docs_df, read_licenses(spark, str(tmp_path))).select(
        "doc_id", "matches.license"
    )
    assert dict(matches_df.collect()) == {1: ["Own-1.0", "Twin"], 2: []}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
