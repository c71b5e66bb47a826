from __future__ import annotations

import pytest

from saldo.llm.decontamination import (
    build_contamination_report,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_multisets_equal, to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = "{} walks {} {} to school and {} walks {} {}. How much further does {} walk than {} on the way there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 2, "miles", "Tom", "Ann"
)
PASSAGE = generate_text(1, 60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "What is the capital of Peru?"),
    (4, "Sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (5, "One"),
    (6, None),
    (7, ""),
]
CASES = {
    10: (
        f"{generate_text(2, 90)} {ORIGINAL_QUESTION}\n{generate_text(3, 40)}",
        (1, False),
    ),
    11: (ORIGINAL_QUESTION.upper(), (1, False)),
    12: (ORIGINAL_QUESTION.lower().replace(" ", " |\n"), (1, False)),
    13: (
        QUESTION_TEMPLATE.format(
            "Élodie", "1,200.5", "km", "Raj", 7, "km", "Élodie", "Raj"
        ),
        (1, True),
    ),
    14: (QUESTION_TEMPLATE.format("Bo", 4, "kg", "Cy", 4, "days", "Di", "Ed"), None),
    15: (" ".join(PASSAGE.split()[20:33]), (2, False)),
    16: (" ".join(PASSAGE.split()[20:32]), None),
    17: (
        " ".join([*PASSAGE.split()[:9], "slipped", "in", *PASSAGE.split()[9:18]]),
        (2, False),
    ),
    18: ("Quiz: what is the capital of Peru", (3, False)),
    19: ("What is the capital of Chad?", None),
    20: ("Total " + " ".join(map(str, range(50, 90))), None),
    21: (f"{generate_text(4, 50_000)} {PASSAGE}", (2, False)),
}
DOCS = [(doc_id, text) for doc_id, (text, _) in CASES.items()] + EDGE_CASE_ROWS


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_flags_only_contaminated_documents(request, session):
    spark = request.getfixturevalue(session)
    matches = find_contamination(
        documents(spark, DOCS), documents(spark, BENCHMARK, ITEMS_SCHEMA)
    ).collect()
    actual = sorted(
        (match.doc_id, (match.item_id, match.reparameterised)) for match in matches
    )
    assert actual == [(doc_id, match) for doc_id, (_, match) in CASES.items() if match]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, PASSAGE), (906, f"{ORIGINAL_QUESTION} {PASSAGE}")],
    )
    benchmark_df = documents(spark, BENCHMARK, ITEMS_SCHEMA)
    assert_multisets_equal(
        to_multiset(decontaminate(docs_df, benchmark_df)),
        to_multiset(documents(spark, EDGE_CASE_ROWS)),
    )

    report = build_contamination_report(docs_df, benchmark_df).collect()
    assert len(report) == len(EDGE_CASE_ROWS) + 2
    flagged = {tuple(row) for row in report if row.contaminated}
    assert flagged == {(None, True, 1, 0, 60, 2), (906, True, 2, 0, 83, 1)}


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        decontaminate(
            documents(spark, DOCS[:3]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 3
    )
