"""Pack document pieces into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. In descending order of length, each piece is assigned to the sequence that
satisfies all three limits and is left with the smallest weighted norm of residual capacity (Panigrahy,
Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).

Pieces of equal length are interchangeable, so the algorithm runs on the length histogram and handles
whole runs of equally filled sequences at once. Its runtime is independent of corpus size, and the
result matches sequential packing on a single machine. A join then assigns each piece its placement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.numbering import Histogram, number_by_size_desc
from saldo.llm.tokenization import tokenize_documents
from saldo.operators.lookup import lookup_join
from saldo.operators.rows import create_local_df
from saldo.sources.scratch import Scratch


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the `weights` applied to the three residuals when choosing the best fit.

    `attention` defaults to the cost of a single piece that fills the sequence.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits[2]))


class Placement(NamedTuple):
    """Maps a range of equal-length pieces to consecutive sequences: `each` per sequence, starting at `offset`."""

    length: int
    first_piece: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    end_id: int = 2,
) -> DataFrame:
    """Split documents into pieces with `tokenize_documents` and assign them to sequences with `pack_pieces`."""
    pieces = tokenize_documents(
        docs, tokenizer_file, piece_tokens=capacity.longest_piece, end_id=end_id
    )
    return pack_pieces(pieces, capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    tiebreak_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` within it, both contiguous from 0.

    Equal lengths are ordered by input partition and then by `tiebreak_cols`, and duplicate rows are
    placed separately. Existing `sequence_id` and `offset` columns are overwritten; all others pass
    through. Empty input gives empty output. A length that is null, below 1 or too large for an empty
    sequence raises an error before any piece is placed.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    length_error = F.raise_error(
        F.lit(f"a piece must hold from 1 to {capacity.longest_piece} tokens")
    )
    validated_length = F.when(
        length.between(1, capacity.longest_piece), length
    ).otherwise(length_error)
    numbered, histogram = number_by_size_desc(
        pieces.withColumn("length", validated_length),
        "length",
        tiebreak_cols,
        Scratch(spark),
    )

    placements = best_fit_decreasing(histogram, capacity)
    joined = lookup_join(
        numbered.select("*", "row.length"),
        create_local_df(
            spark, placements, ", ".join(f"{name} bigint" for name in Placement._fields)
        ),
        "length",
        dimension_rows=len(placements),
        condition=F.expr("position - first_piece BETWEEN 0 AND sequences * each - 1"),
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (position - first_piece) DIV each")
        )
        .withField(
            "offset", F.expr("offset + (position - first_piece) % each * length")
        )
    )
    return joined.select(row.alias("row")).select("row.*")


def best_fit_decreasing(
    histogram: Histogram, capacity: SequenceCapacity
) -> list[Placement]:
    """Compute placements from a histogram of (length, count) pairs in descending order of length.

    A sequence that has just received a piece remains the best fit for the next piece of that length, so
    the best run is filled as far as possible. Each length adds at most two runs, which bounds the work.
    """
    limits = capacity.limits
    weights = np.array(capacity.weights)
    # Each run holds its first sequence id, its number of sequences, and their three residual capacities.
    runs = np.array([[0, sum(count for _, count in histogram), *limits]])
    placements, num_placed = [], 0
    for length, num_remaining in histogram:
        demand = np.array([length, 1, length**2])
        while num_remaining:
            slack = (runs[:, 2:] - demand) / limits
            norms = np.where(
                (slack >= 0).all(axis=1), (slack**2 * weights).sum(axis=1), np.inf
            )
            best_run = np.argmin(norms)
            first_sequence, run_size, residual = (
                *runs[best_run, :2].tolist(),
                runs[best_run, 2:],
            )
            per_sequence = min(int((residual // demand).min()), num_remaining)
            num_sequences = min(run_size, num_remaining // per_sequence)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    first_sequence,
                    num_sequences,
                    per_sequence,
                    int(limits[0] - residual[0]),
                )
            )
            split_runs = [
                [first_sequence, num_sequences, *(residual - per_sequence * demand)],
                [first_sequence + num_sequences, run_size - num_sequences, *residual],
            ]
            runs = np.vstack(
                [
                    runs[:best_run],
                    split_runs[: 1 + (num_sequences < run_size)],
                    runs[best_run + 1 :],
                ]
            )
            num_placed = num_placed + num_sequences * per_sequence
            num_remaining = num_remaining - num_sequences * per_sequence
    return placements
