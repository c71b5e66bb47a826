"""Test the ML models for holdout accuracy and leakage of future data."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from saldo import Ledger, Period
from saldo.learning import forecast, overdrafts, queries, segments, unusual
from saldo.marts.fill import fill_account_marts
from saldo.plain_sql import load_sql
from tests.books import JANUARY, RUBLE, account, jan, make_ledger, make_posting
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    get_sample_folder,
)

MARCH = Period.of_month(date(2018, 3, 1))


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def without_march(folder, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("without_march")
    for name in ("ft_balance_f", "md_account_d", "md_exchange_rate_d"):
        shutil.copyfile(
            Path(folder) / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    train_postings = pq.read_table(
        f"{folder}/ft_posting_f.parquet", filters=[("oper_date", "<", MARCH.first)]
    )
    pq.write_table(train_postings, output_dir / "ft_posting_f.parquet")
    return str(output_dir)


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, folder):
    result_df = queries.learn_account_segments(spark, folder)
    assert_matches_sql(result_df.drop("segment"), load_sql("account_usage"), folder)
    accounts = result_df.toPandas()
    log_measures = np.log1p(accounts[list(segments.MEASURES)].to_numpy(float))
    features = (log_measures - log_measures.mean(axis=0)) / log_measures.std(axis=0)
    centroids = np.array(
        [features[accounts.segment == n].mean(axis=0) for n in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.95
    assert (
        squared_distances[accounts.index, accounts.segment].sum()
        <= 0.2 * (features**2).sum()
    )


def test_accounts_with_identical_features_get_same_segment(spark):
    postings = [
        make_posting(jan(1), debit=key, credit=(key + 1) % 7, amount=0.1)
        for key in range(7)
    ]
    usage_df = segments.account_usage(
        make_ledger(spark, accounts=[*map(account, range(7))], postings=postings)
    )
    segmented_df = segments.assign_segments(usage_df, segments.fit_segments(usage_df))
    assert to_multiset(segmented_df.select("segment")) == {(0,): 7}


def test_overdraft_risk_meets_auc_threshold_without_data_leakage(
    spark, folder, without_march
):
    result_df = queries.learn_overdraft_risk(spark, folder)
    assert_matches_sql(result_df.drop("risk"), load_sql("overdraft_candidates"), folder)
    scored = result_df.toPandas()
    pos_scores, neg_scores = (
        scored.risk[scored.went_negative == label].to_numpy() for label in (True, False)
    )
    assert scored.risk.between(0, 1).all()
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.78
    no_march_df = queries.learn_overdraft_risk(spark, without_march)
    assert to_multiset(no_march_df.select("account_rk", "risk")) == to_multiset(
        result_df.select("account_rk", "risk")
    )


def test_overdraft_candidates_are_built_from_stored_marts(spark, warehouse):
    accounts = [account(key) for key in (1, 2, 3, 4)]
    period = Period(jan(1), date(2018, 2, 3))
    postings = [
        make_posting(jan(31), debit=2, credit=4, amount=10),
        make_posting(jan(31), debit=3, credit=4, amount=11),
        make_posting(date(2018, 2, 1), debit=1, credit=4, amount=15),
        make_posting(date(2018, 2, 2), debit=4, credit=1, amount=15),
    ]
    opening_balances = [(JANUARY.eve, key, RUBLE, 10.0) for key in (1, 2, 3, 4)]
    ledger = make_ledger(
        spark, accounts=accounts, postings=postings, balances=opening_balances
    )
    fill_account_marts(ledger, warehouse, period, first=True)

    balances_df = overdrafts.read_daily_balances(
        make_ledger(spark, accounts=accounts), warehouse, period
    )
    result_df = overdrafts.build_candidate_features(balances_df, JANUARY).select(
        "account_rk", "balance_out", "went_negative"
    )
    assert_rows_equal(result_df, [(1, 10, True), (2, 0, False), (4, 31, False)])


def test_forecast_outperforms_mean_baseline_without_data_leakage(
    spark, folder, without_march
):
    result_df = queries.learn_turnover_forecast(spark, folder)
    assert_matches_sql(
        result_df.drop("forecast_rub"), load_sql("forecast_actuals"), folder
    )
    no_march_df = queries.learn_turnover_forecast(spark, without_march)
    assert to_multiset(no_march_df.drop("actual_rub")) == to_multiset(
        result_df.drop("actual_rub")
    )

    forecast_df = forecast.forecast_turnovers(
        Ledger.from_extracts(spark, folder), Period(jan(1), MARCH.eve), MARCH
    )
    overall_errors = (
        forecast.compute_forecast_errors(forecast_df)
        .where("ledger_account IS NULL")
        .first()
    )
    assert overall_errors.forecast_error_rub <= 0.8 * overall_errors.baseline_error_rub


def test_injected_anomalies_rank_highest_with_expected_score_component(spark):
    rng = Random(0)
    tuesdays = [jan(2), jan(9), jan(16), jan(23)]
    normal_postings = [
        make_posting(
            rng.choice(tuesdays),
            debit=key,
            credit=key + 1,
            amount=rng.uniform(900, 1100),
        )
        for key in range(20)
        for _ in range(50)
    ]
    anomalies = {
        "amount_score": make_posting(jan(9), debit=1, credit=2, amount=1_000_000),
        "day_score": make_posting(jan(14), debit=2, credit=3, amount=1000),
        "pair_score": make_posting(jan(9), debit=3, credit=17, amount=1000),
    }
    ledger = make_ledger(
        spark,
        accounts=[*map(account, range(21))],
        postings=[*normal_postings, *anomalies.values()],
    )
    scored_rows = (
        unusual.score_postings(ledger).orderBy("score", ascending=False).collect()
    )
    assert len(scored_rows) == 1003
    top_by_component = {
        max(anomalies, key=row.__getitem__): row[:3] for row in scored_rows[:3]
    }
    assert top_by_component == {
        component: posting[:3] for component, posting in anomalies.items()
    }


@pytest.mark.parametrize(
    ("query", "learned"),
    [
        (queries.learn_account_segments, "segment"),
        (queries.learn_overdraft_risk, "risk"),
        (queries.learn_turnover_forecast, "forecast_rub"),
        (queries.learn_unusual_postings, "score"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    shuffling_spark, odd_books, query, learned
):
    predictions = query(shuffling_spark, odd_books).toPandas()[learned]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
