from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldo.llm.language_id import SuffixAutomaton, fit_languages, identify_languages
from tests.llm.corpus import EDGE_CASE_ROWS, documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": "ka ti mo ru",
    "bb": "ak it om ur",
    "cc": "жи ло да ну",
    "dd": "日 本 語 文",
}


def generate_sentence(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_phrase_count(sample: str, text: str) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end <= len(text) and text[start:end] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
def test_automaton_phrase_count_matches_substring_search(sample, text):
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(sample.encode()).phrases(padded_bytes).tolist() == [
        reference_phrase_count(sample, text)
    ]


def test_identifies_held_out_texts_and_edge_cases(spark):
    langs = ["aa"] * 9 + ["bb", "cc", "dd"]
    train_rows = [
        (n, generate_sentence(langs[n % 12], n, 80), langs[n % 12]) for n in range(240)
    ]
    train_rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (300, None, "ee"),
        (301, "12 34", "ee"),
    ]
    automata = fit_languages(
        documents(spark, train_rows, LABELLED_SCHEMA), passages=30, passage_chars=100
    )
    assert list(automata) == list(SYLLABLES)
    assert 2900 < automata["aa"].sample_bytes <= 30 * 101 + 1

    expected = {1000 + n: lang for n, lang in enumerate([*SYLLABLES] * 25)}
    rows = [
        (doc_id, generate_sentence(lang, doc_id, 6).upper())
        for doc_id, lang in expected.items()
    ]
    rows += [
        (1, "12 + 3 = 15 😀"),
        (2, f"{generate_sentence('aa', 1, 3000)} {generate_sentence('bb', 2, 30_000)}"),
        *EDGE_CASE_ROWS,
    ]
    expected |= {1: "und", 2: "bb", 901: "und", 902: "und", 903: "und"}
    predictions = identify_languages(documents(spark, rows), automata).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for doc_id, lang, score in predictions:
        assert lang == expected[doc_id] if doc_id in expected else lang in SYLLABLES
        assert score == 0 if lang == "und" else 0.25 <= score <= 1


def test_ties_are_broken_alphabetically(spark):
    automaton = SuffixAutomaton.of(b" same ")
    predictions_df = identify_languages(
        documents(spark, [(1, "text")]), {"zz": automaton, "yy": automaton}
    )
    assert tuple(predictions_df.first()) == (1, "yy", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    automata = fit_languages(documents(spark, [], LABELLED_SCHEMA))
    assert tuple(
        identify_languages(documents(spark, [(1, "text")]), automata).first()
    ) == (1, "und", 0)
    assert identify_languages(documents(spark, []), automata).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_languages(
            documents(spark, [(n, "text", str(n)) for n in range(3)], LABELLED_SCHEMA),
            max_languages=2,
        )
