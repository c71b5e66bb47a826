"""Tests that sketches and samples match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from saldo import tables
from saldo.estimates import queries, sampling, sketches
from saldo.plain_sql import load_sql
from tests.books import DOLLAR, LONG_AGO, jan, make_posting, make_small_bank
from tests.support import assert_rows_equal, to_multiset, run_sql, get_sample_folder


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, odd_books) -> str:
    return get_sample_folder("sf0.01") if request.param == "sample" else odd_books


@pytest.fixture(scope="module")
def legs(folder) -> list[dict]:
    return run_sql(load_sql("counted_legs"), folder).to_pylist()


def test_distinct_counts(spark, folder, legs):
    groups = defaultdict(list)
    for leg in legs:
        day = leg["oper_date"]
        for grain, start in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("all", None),
        ):
            groups[leg["ledger_account"], grain, start].append(leg)
    estimates = queries.approx_active_accounts(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        assert row.legs == len(groups[row[:3]])
        for estimate, column in (
            (row.accounts, "account_rk"),
            (row.counterparties, "other_account_rk"),
        ):
            assert estimate == pytest.approx(
                len({leg[column] for leg in groups[row[:3]]}), rel=0.05, abs=2
            )


def assert_quantiles_within_tolerance(row, amounts: list) -> None:
    amounts = sorted(amounts)
    assert row.legs == len(amounts) and row.p50 <= row.p90 <= row.p99
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect_left(amounts, row[name]) + 1
        max_rank = bisect_right(amounts, row[name])
        tolerance = 0.001 * len(amounts) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
        )


def test_quantiles(spark, folder, legs):
    groups = defaultdict(list)
    for leg in legs:
        if leg["amount_rub"] is not None:
            groups[leg["ledger_account"], leg["side"]].append(leg["amount_rub"])
    estimates = queries.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        assert_quantiles_within_tolerance(row, groups[row[:2]])


def test_quantiles_when_group_size_exceeds_sketch_capacity(spark):
    postings_df = spark.range(0, 600_000, numPartitions=70).selectExpr(
        "DATE '2018-01-09' AS oper_date",
        "2L AS credit_account_rk",
        "99L AS debet_account_rk",
        "DOUBLE(id) AS credit_amount",
        "0D AS debet_amount",
    )
    (row,) = sketches.estimate_amount_quantiles(
        make_small_bank(spark).with_table(tables.POSTINGS, postings_df)
    ).collect()
    assert_quantiles_within_tolerance(row, list(range(600_000)))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_quantiles_preserve_decimal_precision(request, session):
    ledger = make_small_bank(
        request.getfixturevalue(session),
        postings=[make_posting(jan(9), debit=99, credit=3, amount=98765432109.87)],
        rates=[(LONG_AGO, None, DOLLAR, 57.600213, "840")],
    )
    expected = Decimal("98765432109.87") * Decimal("57.600213")
    assert_rows_equal(
        sketches.estimate_amount_quantiles(ledger),
        [("40702", "credit", 1, expected, expected, expected)],
    )


def test_busiest_accounts(spark, folder):
    legs = run_sql(load_sql("all_legs"), folder).to_pylist()
    counts = Counter(
        (leg["oper_date"].replace(day=1), leg["side"], leg["account_rk"])
        for leg in legs
    )
    totals = Counter(key[:2] for key in counts.elements())
    estimates = {
        row[:3]: row for row in queries.approx_busiest_accounts(spark, folder).collect()
    }
    assert {key for key, n in counts.items() if 200 * n >= totals[key[:2]]} <= set(
        estimates
    )
    for key, row in estimates.items():
        assert row.month_postings == totals[key[:2]] <= 250 * counts[key]
        assert abs(row.postings - counts[key]) <= 0.001 * row.month_postings


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    postings_df = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "DATE '2018-01-09' AS oper_date",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END AS credit_account_rk",
        "id AS debet_account_rk",
        "1D AS credit_amount",
        "1D AS debet_amount",
    )
    (row,) = sketches.estimate_busiest_accounts(postings_df).collect()
    assert row.account_rk == -1 and abs(row.postings - 2000) <= 400


def test_sample_includes_all_large_legs_and_draws_others_proportionally_to_amount(
    spark, folder, legs
):
    population = Counter(
        (
            leg["oper_date"],
            leg["account_rk"],
            leg["other_account_rk"],
            leg["amount_rub"],
        )
        for leg in legs
        if leg["side"] == "debit" and leg["amount_rub"]
    )
    probability_by_leg = {leg: min(1.0, abs(float(leg[3])) / 1e6) for leg in population}
    rows = queries.audit_sample(spark, folder).collect()
    sample = Counter(row[:4] for row in rows)
    assert not sample - population
    assert all(
        sample[leg] == n
        for leg, n in population.items()
        if probability_by_leg[leg] == 1
    )
    assert all(
        row.weight == pytest.approx(1 / probability_by_leg[row[:4]]) for row in rows
    )
    probabilities = [probability_by_leg[leg] for leg in population.elements()]
    assert abs(len(rows) - sum(probabilities)) <= 2 + 5 * math.sqrt(
        sum(p * (1 - p) for p in probabilities)
    )


def test_sample_draws_duplicates_independently_and_is_deterministic_per_seed(spark):
    duplicates = [
        make_posting(jan(day), debit=1, credit=2, amount=250_000)
        for day in range(1, 21)
    ] * 200
    ledger = make_small_bank(spark, postings=duplicates)
    repartitioned_ledger = ledger.with_table(
        tables.POSTINGS, ledger.postings.repartition(13)
    )
    sample = to_multiset(sampling.draw_audit_sample(ledger, seed=1))
    assert len(sample) == 20 and all(20 < n < 80 for n in sample.values())
    assert (
        to_multiset(sampling.draw_audit_sample(repartitioned_ledger, seed=1)) == sample
    )
    assert to_multiset(sampling.draw_audit_sample(ledger, seed=2)) != sample
