"""Test the payment graph algorithms against expected results computed in Python."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from saldo.flows.groups import find_connected_accounts
from saldo.flows.rank import compute_pagerank
from saldo.flows.trace import trace_funds
from tests.books import account, jan, make_ledger, make_posting
from tests.support import assert_rows_equal


def make_postings(spark, edges: list[tuple[int, int]]):
    return make_ledger(
        spark, postings=[make_posting(jan(1), debit=d, credit=c) for d, c in edges]
    ).postings


def test_connected_components_handle_long_chains_and_isolated_accounts(spark):
    chain = Random(0).sample(range(1000, 5000), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(8, 200)),
        (-1, -1),
        (-1, -1),
    ]
    expected = [(key, min(chain), 1500) for key in chain] + [
        (key, 7, 193) for key in range(7, 200)
    ]
    assert_rows_equal(
        find_connected_accounts(make_postings(spark, edges)), [*expected, (-1, -1, 1)]
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_pagerank_matches_power_iteration(request, session):
    rng, num_nodes = Random(0), 30
    edges = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(2, num_nodes))
        for _ in range(900)
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for payer, payee in edges:
        weights[payer, payee] += payer != payee
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(20):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = compute_pagerank(
        make_postings(request.getfixturevalue(session), [*edges, (99, 99)])
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(enumerate(expected)), abs=1e-14
    )


def test_trace_funds_respects_date_order_and_computes_min_hops_independently(spark):
    transfers = [
        (9, 1, 1),
        (1, 2, 1),
        (2, 3, 2),
        (9, 3, 20),
        (3, 4, 5),
        (4, 1, 6),
        (4, 5, 4),
        (8, 9, 1),
    ]
    postings = [
        make_posting(jan(day), debit=d, credit=c, amount=100_000)
        for d, c, day in transfers
    ]
    postings.append(make_posting(jan(9), debit=4, credit=6, amount=99_999.99))
    ledger = make_ledger(
        spark, accounts=[account(key) for key in range(1, 7)], postings=postings
    )
    assert_rows_equal(
        trace_funds(ledger),
        [(1, jan(1), 1), (2, jan(1), 2), (3, jan(2), 1), (4, jan(5), 4)],
    )
