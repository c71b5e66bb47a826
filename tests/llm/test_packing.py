from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from saldo.llm.packing import (
    SequenceCapacity,
    best_fit_decreasing,
    pack_pieces,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PIECES_SCHEMA = "doc_id bigint, piece int, size bigint"
TIGHT_CAPACITY = SequenceCapacity(
    tokens=100, documents=4, attention=4000, weights=(1.0, 0.3, 0.5)
)


def reference_packing(
    lengths: list[int], capacity: SequenceCapacity
) -> list[list[int]]:
    """Pack by brute force, trying every existing sequence and a new one for each piece."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = []
        for sequence_id, current_lengths in enumerate([*sequences, []]):
            new_lengths = np.array([*current_lengths, length])
            remaining = (
                capacity.limits
                - [new_lengths.sum(), len(new_lengths), (new_lengths**2).sum()]
            ) / capacity.limits
            if remaining.min() >= 0:
                candidates.append(
                    ((remaining**2 * capacity.weights).sum(), sequence_id)
                )
        best_id = min(candidates)[1]
        sequences += [[]] * (best_id == len(sequences))
        sequences[best_id].append(length)
    return sequences


def get_sequence_lengths(rows: list) -> list[list[int]]:
    """Return the piece lengths in each sequence, or None for a missing sequence ID. Offsets must be contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return [sequences.get(sequence_id) for sequence_id in range(len(sequences))]


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(tokens=64),
        TIGHT_CAPACITY,
        SequenceCapacity(tokens=50, documents=1),
    ],
)
@pytest.mark.parametrize("seed", range(3))
def test_histogram_packing_matches_brute_force(capacity, seed):
    rng = random.Random(seed)
    lengths = [
        max(1, round(capacity.longest_piece * rng.random() ** (1 + seed)))
        for _ in range(150)
    ]
    sequences = defaultdict(list)
    for placement in best_fit_decreasing(
        sorted(Counter(lengths).items(), reverse=True), capacity
    ):
        for i in range(placement.sequences):
            sequences[placement.first_sequence + i] += [
                placement.length
            ] * placement.each
    assert list(sequences.values()) == reference_packing(lengths, capacity)


def test_packing_plan_stays_small_for_large_corpus():
    histogram = [
        (length, 10**8 + 977 * length**2 % 10**6) for length in range(1024, 0, -1)
    ]
    placements = best_fit_decreasing(histogram, SequenceCapacity())
    num_sequences = max(
        placement.first_sequence + placement.sequences for placement in placements
    )
    assert len(placements) < 20_000
    assert 1024 * num_sequences < 1.005 * sum(
        length * count for length, count in histogram
    )


def test_pack_pieces_matches_brute_force(shuffling_spark):
    lengths = [30] * 100 + [1 + n * n % 63 for n in range(200)]
    pieces_df = documents(
        shuffling_spark, [(7, 0, length) for length in lengths], PIECES_SCHEMA
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("length", pieces_df.size), TIGHT_CAPACITY
    )
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert get_sequence_lengths(packed_df.collect()) == reference_packing(
        lengths, TIGHT_CAPACITY
    )


def test_rejects_oversized_piece(spark):
    pieces_df = documents(spark, [(1, 0, 64)], PIECES_SCHEMA)
    with pytest.raises(Exception, match="from 1 to 63 tokens"):
        pack_pieces(pieces_df.withColumn("length", pieces_df.size), TIGHT_CAPACITY)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_token_ids_match_tokenizer_output(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(0)
    tokenizer.encode_special_tokens = True
    fragments = [*"   \n\t  　\x85\x1c'sé1.漢«", "'ll", "the", "<|endoftext|>"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (400, " a" * 1023),
        (401, " a" * 1024),
        (402, generate_text(1, 700)),
    ]

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        lengths = [(len(ids) - 1) % 1024 + 1] + [1024] * ((len(ids) - 1) // 1024)
        for piece, (start, length) in enumerate(
            zip(accumulate(lengths, initial=0), lengths)
        ):
            token_bytes = np.array(ids[start : start + length], "<u4").tobytes()
            expected[doc_id, piece, start, length, token_bytes] += 1

    packed = pack_documents(documents(spark, rows), path).collect()
    assert Counter(row[:5] for row in packed) == expected
    assert max(map(sum, get_sequence_lengths(packed))) == 1024
