from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from saldo.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from saldo.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return signed(
        sum(
            1 << bit
            for bit, count in enumerate(bit_counts)
            if 2 * count > len(shingles)
        )
    )


def reference_components(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    """Find connected components by brute force, as the transitive closure of all pairs within `max_distance`."""
    bits = np.array([fingerprint for _, fingerprint in rows], np.int64).view(np.uint64)
    reachable = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    for k in range(len(rows)):
        reachable[reachable[k]] |= reachable[k]
    member_ids = [[rows[i][0] for i in np.flatnonzero(mask)] for mask in reachable]
    return [
        (*row, min((n for n in group if n is not None), default=None))
        for row, group in zip(rows, member_ids)
    ]


def generate_fingerprints() -> list[tuple]:
    """Generate pairs at Hamming distances 0 to 7, a long chain, and a dense cluster with many duplicates."""
    rng = random.Random(5)

    def flip_bits(bits: int, count: int, prefix_bits: int = 64) -> int:
        return bits ^ sum(
            1 << 63 - bit for bit in rng.sample(range(prefix_bits), count)
        )

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_bits(value, i % 8) for i, value in enumerate(values)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 4))
    values += [
        flip_bits(values[0], rng.choice([0, 0, 3, 6, 7]), prefix_bits=24)
        for _ in range(300)
    ]
    rng.shuffle(values)
    return list(enumerate(map(signed, values)))


@pytest.mark.parametrize(
    ("session", "method"),
    [
        ("shuffling_spark", SimHash(block_points=8)),
        ("spark", SimHash(max_distance=3, segment_bits=8)),
    ],
)
def test_groups_match_brute_force(request, session, method):
    spark = request.getfixturevalue(session)
    rows = generate_fingerprints()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups_df = group_fingerprints(
            documents(spark, rows, "doc_id bigint, fingerprint bigint"), method
        )
        assert_rows_equal(groups_df, reference_components(rows, method.max_distance))


@pytest.mark.parametrize("point_count", [0, 10**6, 10**9, 10**11])
def test_nearby_points_share_grid_cell_at_any_scale(point_count):
    grids = SimHash().grids(point_count)
    rng = random.Random(1)
    for _ in range(300):
        diff_mask = sum(3 << 2 * axis for axis in rng.sample(range(32), 4))
        assert any(not grid & diff_mask for grid in grids)


def test_edge_case_fingerprints_and_groups_match_brute_force(spark):
    text = generate_text(1, 2000)
    rows = [*EDGE_CASE_ROWS, (3, text), (2, f"{text} more"), (4, text.upper())]
    rows += [(5, "three short words"), (6, generate_text(2, 5))]
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert {component for doc_id, _, component in expected if doc_id in (2, 3, 4)} == {
        2
    }
    assert_rows_equal(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (906, "another text"), (7, "A row that has lost its ID")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [901, 904, 905, 906, 906, None, -(2**63)]
    )
