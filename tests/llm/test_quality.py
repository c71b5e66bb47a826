from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from saldo.llm.additive_model import AdditiveModel
from saldo.llm.quality import (
    FEATURES,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_text(doc_id: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. Every third text is deliberately corrupted and labelled 0."""
    words = generate_text(doc_id, 30 + doc_id % 90).split()
    if doc_id % 3:
        return " ".join(words), 1
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 30)][
        doc_id // 3 % 3
    ], 0


def test_extracts_expected_features_from_short_text():
    empty_features, text_features = extract_text_features(
        pa.array(["", "Ab ab ab ab\n#1 long.\n#1 long."])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURES, text_features)) == pytest.approx(
        {
            "capitals": 1 / 29,
            "digits": 2 / 29,
            "spaces": 7 / 29,
            "punctuation": 2 / 29,
            "symbols": 2 / 29,
            "log_words": np.log(9),
            "log_word_length": np.log(1 + 22 / 8),
            "log_line_words": np.log(1 + 8 / 3),
            "short_words": 6 / 8,
            "distinct_words": 3 / 8,
            "commonest_word": 4 / 8,
            "doubled_words": 3 / 8,
            "repeated_trigrams": 1 / 6,
            "repeated_lines": 1 / 3,
        }
    )


def test_learns_pairwise_interaction_without_main_effects():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model: AdditiveModel) -> float:
        return np.mean(model.probabilities(features[2000:]).round() == labels[2000:])

    pairwise_model, baseline_model = (
        AdditiveModel.fit(features[:2000], labels[:2000], pairs=pairs)
        for pairs in (1, 0)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        held_out_accuracy(pairwise_model)
        > 0.95
        > 0.6
        > held_out_accuracy(baseline_model)
    )


def test_classifies_held_out_texts(spark):
    cases = {doc_id: make_labelled_text(doc_id) for doc_id in range(600)}
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()] + EDGE_CASE_ROWS
    )
    edge_case_labels = [(901, 0), (902, None), (906, 0), (906, 1), (None, 1), (5000, 1)]
    labels_df = documents(
        spark,
        [(n, label) for n, (_, label) in cases.items() if n < 400] + edge_case_labels,
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs_df, labels_df, sample_rows=300)

    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(cases) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out = [row for row in scores if row.doc_id in range(400, 600)]
    assert np.mean([row.predicted == cases[row.doc_id][1] for row in held_out]) > 0.98

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in scores if row.predicted
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(docs_df, documents(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
