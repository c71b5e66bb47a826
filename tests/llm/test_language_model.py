from __future__ import annotations

from collections import Counter
from math import log10
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saldo.llm.ngrams import trie
from saldo.llm.ngrams.elias_fano import EliasFano
from saldo.llm.ngrams.messages import (
    compress_matrix,
    compress_sorted_matrix,
    decompress_matrix,
)
from saldo.llm.ngrams.model import NgramModel, _answer_lookups
from saldo.llm.ngrams.sharding import Sharding
from saldo.llm.ngrams.vocabulary import WordFrequencies
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1)

# Skewed data: one bigram is followed by many distinct words, and one phrase is only ever followed by itself.
DOCS = [
    *((n, generate_text(n, 40 + n)) for n in range(60)),
    *(
        (100 + n, " ".join(f"Of the {word}" for word in generate_text(n, 300).split()))
        for n in range(20)
    ),
    (200, "la " * 9000),
    (203, "la la la unheard of the unheard la la bo"),
    *EDGE_CASE_ROWS,
]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, from bigrams up to `order`."""
    tokens = [b"", *tokenize(text)]
    return [
        [tuple(tokens[end - size : end]) for size in range(2, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(
    train_texts: list[str], docs: list[tuple], order: int
) -> list[tuple]:
    unigram_counts = Counter(token for text in train_texts for token in tokenize(text))
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    total = unigram_counts.total() + len(unigram_counts) + 1

    def quantize(probability: float) -> float:
        return probability and 10 ** -(
            (round(64 * abs(log10(probability)) ** 0.5) / 64) ** 2
        )

    rows = []
    for doc_id, text in docs:
        tokens, unigram_score, score = tokenize(text), 0, 0
        for token, ngrams in zip(tokens, extract_ngrams(text, order)):
            probability = (unigram_counts[token] + 1) / total
            unigram_score += log10(probability)
            for ngram in ngrams:
                if context_count := context_counts[ngram[:-1]]:
                    prior = 4 * context_count**0.75
                    probability *= quantize(prior / (context_count + prior))
                    probability += quantize(
                        ngram_counts[ngram] / (context_count + prior)
                    )
            score += log10(probability)
        rows.append(
            (
                doc_id,
                len(tokens),
                sum(token in unigram_counts for token in tokens),
                unigram_score,
                score,
            )
        )
    return rows


def assert_scores(actual, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: str(row[0]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@settings(deadline=None, database=None)
@given(NUMBERS.map(sorted), NUMBERS)
def test_elias_fano_lookups_match_plain_array(values, targets):
    sequence, targets = EliasFano.of(np.array(values)), np.array(targets + values)
    assert sequence.at(np.arange(len(values))).tolist() == values
    indices, is_equal = sequence.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == [value in values for value in targets]


def test_elias_fano_is_compact():
    sequence = EliasFano.of(np.arange(10_000) * 1000)
    assert 8 * (sequence.lows.nbytes + sequence.highs.nbytes) < 10_000 * (2 + 10)


@pytest.mark.parametrize(
    "numbers", [[[]], [[0, 0]], [[1, 255], [256, 2**40]], [[-1, 2**63 - 1]]]
)
def test_matrix_compression_round_trip(numbers):
    assert decompress_matrix(compress_matrix(np.array(numbers))).tolist() == numbers


def test_quantization_error_is_bounded():
    probabilities = np.logspace(-12, 0, 1000)
    assert trie.PROBABILITIES[trie.quantize(probabilities)] == pytest.approx(
        probabilities, rel=0.14, abs=0
    )


def test_skewed_prefix_is_spread_across_shards():
    sharding = Sharding(
        3, 1000, WordFrequencies([(30_000, 2), (1, 30_000)]), [([0, 1], 30_000)]
    )
    paths = np.array([[0] * 30_000, [1] * 30_000, range(2, 30_002)])
    assert np.bincount(sharding.shard_of(paths)).max() < 1200


@pytest.mark.parametrize(("blocks", "walks"), [(0, 0), (1, 1), (8, 2), (9, 3)])
def test_shard_batches_lookup_blocks_into_bounded_trie_walks(
    monkeypatch, blocks, walks
):
    """Lookups overlap between blocks and include unseen words and contexts."""
    monkeypatch.setattr("saldo.llm.ngrams.model._PATHS_PER_WALK", 200)
    rng = np.random.default_rng(0)
    all_paths = np.indices((6, 6, 6)).reshape(3, -1)
    unique_paths, inverse_indices = trie.deduplicate_paths(rng.integers(0, 5, (3, 60)))
    levels = trie.build_levels(
        unique_paths, np.bincount(inverse_indices), lambda _, counts: counts
    )
    lookup_paths = [
        all_paths[:, np.sort(rng.permutation(6**3)[:50])] for _ in range(blocks)
    ]
    expected = [
        (7, block, compress_matrix(trie.walk(levels, paths)))
        for block, paths in enumerate(lookup_paths)
    ]

    lookups = (
        (7, block, compress_sorted_matrix(paths))
        for block, paths in enumerate(lookup_paths)
    )
    with patch.object(trie, "walk", wraps=trie.walk) as walk_spy:
        assert [
            row
            for columns in _answer_lookups(7, levels, lookups)
            for row in zip(*columns)
        ] == expected
    assert walk_spy.call_count == walks
    assert all(call.args[1].shape[1] < 200 for call in walk_spy.call_args_list)


def test_elias_fano_reads_only_queried_buckets_once_each():
    sequence = EliasFano.of(np.append(np.arange(1000), np.arange(1000) + 10**9))
    with patch.object(
        EliasFano, "_low", autospec=True, side_effect=EliasFano._low
    ) as low_spy:
        assert sequence.successors(np.array([999, 3, 3, 1000]))[0].tolist() == [
            999,
            3,
            3,
            1000,
        ]
    assert [len(call.args[1]) for call in low_spy.call_args_list] == [1000]


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 3000), (4, 2000)])
def test_scores_match_brute_force_for_any_sharding(spark, order, shard_tokens):
    model, scores_df = NgramModel.train(
        documents(spark, DOCS),
        F.col("doc_id") % 7 != 0,
        order=order,
        shard_tokens=shard_tokens,
    )
    assert {len(prefix) for prefix, _ in model.sharding.crowded} == set(range(2, order))
    assert_scores(
        scores_df,
        reference_scores(
            [text for doc_id, text in DOCS if (doc_id or 0) % 7], DOCS, order
        ),
    )


def test_saved_model_scores_new_texts(shuffling_spark, tmp_path):
    model_dir = str(tmp_path / "a model")
    train_rows = DOCS[:30]
    test_rows = DOCS[25:40]
    NgramModel.train(documents(shuffling_spark, train_rows), F.lit(True), model_dir)
    scores_df = NgramModel.open(shuffling_spark, model_dir).score(
        documents(shuffling_spark, test_rows)
    )
    assert_scores(
        scores_df, reference_scores([text for _, text in train_rows], test_rows, 3)
    )


@pytest.mark.parametrize("docs", [[], DOCS[:2]])
def test_handles_empty_training_set(spark, docs):
    _, scores_df = NgramModel.train(documents(spark, docs), F.lit(False))
    assert_scores(scores_df, reference_scores([], docs, 3))
