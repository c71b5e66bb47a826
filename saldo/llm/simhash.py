"""SimHash near-duplicate detection using a grid join on segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. Points within distance d differ
on at most d axes. The axes are therefore partitioned into groups, and a unit grid is built for every
combination of all but d groups, so two nearby points share a cell in at least one grid. Candidate
pairs within a cell are filtered by Manhattan distance and then verified by Hamming distance. There
are no false negatives.

Fingerprints are deduplicated before the join, oversized cells are split into tiles of bounded size,
and each task emits only a spanning forest of the edges it finds rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm.corpus import key_by_content, text_or_empty, join_results
from saldo.llm.tasks import map_batches
from saldo.operators.components import connected_components
from saldo.operators.lookup import lookup_join
from saldo.sources.scratch import Scratch, temporary_scratch

FINGERPRINT_BITS = 64
SEED = 42

# Shuffling a point into one more grid costs about as much as this many comparisons within a cell.
_SHUFFLE_COST = 400
_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """SimHash configuration: texts match if their fingerprints differ in at most `max_distance` bits.

    Fingerprints are computed over shingles of `shingle_words` words. `segment_bits` and
    `block_points` only affect performance; a tile holds about two blocks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    block_points: int = 1024

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance < FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4, 8 or 16 bits and must outnumber the bits that may differ"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the shingle hashes as a signed integer, or 0 if there are no words."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        shingle_count = len(words) - width + 1
        for _ in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
            hash_bytes = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8").view(
                np.uint8
            )
            bit_counts += (
                np.unpackbits(hash_bytes)
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > shingle_count), "little", signed=True
        )

    def point(self, fingerprint_col: str) -> Column:
        """Pack the segment popcounts in unary, so the popcount of an XOR gives the Manhattan distance."""
        segment_mask = (1 << self.segment_bits) - 1
        unary_counts = (
            F.expr(
                f"((1L << bit_count({fingerprint_col} >>> {start} & {segment_mask})) - 1) << {start}"
            )
            for start in range(0, FINGERPRINT_BITS, self.segment_bits)
        )
        return reduce(lambda left, right: left.bitwiseOR(right), unary_counts)

    def grids(self, point_count: int) -> list[int]:
        """Return the axis bitmask of each grid. Larger inputs use more grids with finer cells."""
        width = self.segment_bits
        max_distance = self.max_distance
        axis_masks = [
            ((1 << width) - 1) << start for start in range(0, FINGERPRINT_BITS, width)
        ]
        collision_probability = (comb(2 * width, width) / 4**width) ** len(axis_masks)

        def estimate_cost(group_count: int) -> float:
            points_per_cell = point_count * collision_probability ** (
                1 - max_distance / group_count
            )
            return comb(group_count, max_distance) * (
                _SHUFFLE_COST + points_per_cell / 2
            )

        best_group_count = min(
            range(max_distance + 1, len(axis_masks) + 1), key=estimate_cost
        )
        group_masks = [
            sum(axis_masks[offset::best_group_count])
            for offset in range(best_group_count)
        ]
        grid_masks = [
            sum(subset)
            for subset in combinations(group_masks, best_group_count - max_distance)
        ]
        return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved, a group with only null ids has a null component, empty input gives empty
    output, and other columns are ignored.
    """

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["doc_id"],
                [simhash.fingerprint(text.as_py()) for text in batch["text"]],
            ]

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    texts = texts.withColumn("doc_id", F.col("doc_id").cast(id_type))
    fingerprints = map_batches(
        texts, compute_fingerprints, f"doc_id {id_type}, fingerprint bigint"
    )
    return group_fingerprints(fingerprints, simhash)


def group_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Like `find_near_duplicate_groups`, but for rows of `doc_id` and a precomputed `fingerprint`."""
    result_scratch = Scratch(fingerprints.sparkSession)
    doc_fingerprints = result_scratch.keep(fingerprints.select("doc_id", "fingerprint"))
    with temporary_scratch(fingerprints.sparkSession) as scratch:
        points, point_count = scratch.keep_and_count(
            doc_fingerprints.groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("point", simhash.point("fingerprint"))
        )
        tiles = _assign_tiles(points, point_count, simhash, scratch)
        edges = map_batches(
            tiles,
            partial(_build_spanning_forests, simhash.max_distance),
            "one bigint, other bigint",
        )
        labels, label_count = connected_components(edges, "one", "other", scratch)

        labels = labels.withColumnRenamed("node", "fingerprint")
        grouped, grouped_count = scratch.keep_and_count(
            lookup_join(
                points, labels, "fingerprint", dimension_rows=label_count, skewed=False
            )
            .filter("target IS NOT NULL OR copies > 1")
            .select(
                "fingerprint",
                "first_id",
                F.coalesce("target", "fingerprint").alias("target"),
            )
        )
        component_ids = grouped.groupBy("target").agg(
            F.min("first_id").alias("component_id")
        )
        components = result_scratch.keep(
            lookup_join(
                grouped, component_ids, "target", dimension_rows=grouped_count
            ).select("fingerprint", "component_id")
        )
    return lookup_join(
        doc_fingerprints, components, "fingerprint", dimension_rows=grouped_count
    ).withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the smallest id.

    Null ids sort first. Ties are broken by a hash of the text and then by the other columns.
    """
    duplicate_flags, metrics = Scratch(docs.sparkSession).keep_and_measure(
        find_near_duplicate_groups(key_by_content(docs), simhash)
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        size=F.count("*"),
        repeated=F.count_if("stays"),
    )
    flagged_docs = join_results(docs, duplicate_flags, metrics["size"])
    deduplicated = flagged_docs.filter("stays IS NULL").select("doc")
    if metrics["repeated"]:
        first_doc = F.min_by("doc", F.to_json("doc")).alias("doc")
        deduplicated = deduplicated.union(
            flagged_docs.filter("stays").groupBy("doc_id").agg(first_doc).select("doc")
        )
    return deduplicated.select("doc.*")


def _assign_tiles(
    points: DataFrame, point_count: int, simhash: SimHash, scratch: Scratch
) -> DataFrame:
    """Partition and sort points by `tile`: a whole cell, or one pair of blocks of an oversized cell."""
    cells = points.select(
        "*", F.explode(F.lit(np.array(simhash.grids(point_count)))).alias("grid")
    ).select(
        "fingerprint", "point", F.xxhash64("grid", F.expr("point & grid")).alias("cell")
    )
    oversized_cells, oversized_count = scratch.keep_and_count(
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / simhash.block_points).alias("blocks"))
        .filter("blocks > 1")
    )
    block_count = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), block_count)
    tile = F.xxhash64(
        "cell", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    return (
        lookup_join(cells, oversized_cells, "cell", dimension_rows=oversized_count)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .select(tile.alias("tile"), "point", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )


def _build_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield spanning forests of complete tiles. A batch's last tile is buffered, as it may continue in the next."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_tiles, buffer = np.hsplit(
            buffer, np.searchsorted(buffer[0], buffer[0, -1:])
        )
        yield _build_spanning_forest(*complete_tiles, max_distance)
    yield _build_spanning_forest(*buffer, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list:
    """Return spanning forest edges by comparing each row with later rows in its tile, vectorized over tiles."""
    indices = np.arange(len(tiles))
    max_offsets = np.searchsorted(tiles, tiles, "right") - indices - 1
    roots, left = indices.copy(), indices
    for offset in range(1, max_offsets.max(initial=0) + 1):
        left = left[max_offsets[left] >= offset]
        candidates = left[
            _hamming_distance(points, left, left + offset) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(fingerprints, candidates, candidates + offset)
            <= max_distance
        ]
        roots = _union_roots(roots, matches, matches + offset)
    children = np.flatnonzero(roots != indices)
    return [fingerprints[children], fingerprints[roots[children]]]


def _hamming_distance(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count((values[left] ^ values[right]).view(np.uint64))


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (left, right) pair and return every row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
