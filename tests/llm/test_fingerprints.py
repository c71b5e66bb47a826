from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import floor, log
from operator import eq
from textwrap import wrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm.fingerprints import (
    fingerprint_terms,
    fingerprint_texts,
    estimate_similarity,
)
from saldo.operators.rows import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def hash_int64(value: int, seed: int = 42) -> int:
    return xxh64_intdigest((value % 2**64).to_bytes(8, "little"), seed)


def reference_samples(text: str | None, num_samples: int) -> list[tuple]:
    """Return the lowest-ranked (word, step) for each sample, by brute force using the paper's formulas."""
    counts = Counter((text or "").lower().encode().split())

    def rank_word(word: bytes, sample: int) -> tuple:
        hashes = (
            hash_int64(hash_int64(xxh64_intdigest(word, 42)) ^ 2 * sample + part)
            for part in (0, 1)
        )
        u1, u2, u3, u4 = (
            (half + 0.5) / 2**32
            for hash_value in hashes
            for half in divmod(hash_value, 2**32)
        )
        r, c = -log(u1 * u2), -log(u3 * u4)
        beta = -log(u2) / r
        step = floor(log(counts[word]) / r + beta)
        return log(c) - r * (step - beta + 1), word, step

    return [
        min((rank_word(word, sample) for word in counts), default=())[1:]
        for sample in range(num_samples)
    ]


def test_fingerprint_collisions_match_reference_samples(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n % 3, 30 * 2 ** (n % 7))) for n in range(24)),
    ]
    expected = {doc_id: reference_samples(text, 8) for doc_id, text in rows}
    actual = fingerprint_texts(documents(spark, rows), samples=8).collect()
    assert len(actual) == len(expected)
    for (left_id, left_fingerprint), (right_id, right_fingerprint) in combinations(
        actual, 2
    ):
        collisions = list(
            map(eq, wrap(left_fingerprint, 4), wrap(right_fingerprint, 4))
        )
        assert collisions == list(map(eq, expected[left_id], expected[right_id]))


def test_texts_with_same_id_are_fingerprinted_separately(spark):
    actual = fingerprint_texts(
        documents(spark, [(1, "one text"), (1, "another")]), samples=8
    ).collect()
    assert len({row.fingerprint for row in actual}) == 2


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rng, rows, similarity = random.Random(0), [], {}
    for pair in range(1200):
        left = [rng.expovariate(0.5) for _ in range(12)]
        right = [[3 * w for w in left], left[:6] + [0.0] * 6, [1.0] * 12, left[::-1]][
            pair % 4
        ]
        similarity[pair] = sum(map(min, left, right)) / sum(map(max, left, right))
        for side, weights in enumerate((left, right)):
            rows.append(
                (
                    pair,
                    side,
                    [
                        {"term": f"{pair}/{n}", "weight": w}
                        for n, w in enumerate(weights)
                    ],
                )
            )
    terms_df = create_local_df(
        spark,
        rows,
        "pair int, side int, terms array<struct<term: string, weight: double>>",
    )
    fingerprints_df = fingerprint_terms(terms_df, ["pair", "side"], samples=16)
    pairs_df = (
        fingerprints_df.groupBy("pair")
        .pivot("side", [0, 1])
        .agg(F.first("fingerprint"))
    )
    estimates = dict(
        pairs_df.select("pair", estimate_similarity(F.col("0"), F.col("1"))).collect()
    )
    for variant in range(4):
        errors = [
            estimates[pair] - similarity[pair] for pair in range(variant, 1200, 4)
        ]
        assert np.mean(errors) == pytest.approx(0, abs=0.02)
        assert np.std(errors) < 0.14


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []
