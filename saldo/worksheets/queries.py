"""Worksheet queries that run against a folder of Parquet extracts.

Each query returns one intermediate step of the loads or marts as a standalone DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo import tables
from saldo.concurrency import get_task_count_for_rows
from saldo.defaults import MONTH, QUARTER
from saldo.feeds.formats import BALANCE_FEED, CURRENCY_FEED, FEEDS, POSTING_FEED
from saldo.feeds.landing import LandingZone
from saldo.functions.accounts import first_character, signed_movement
from saldo.functions.dates import explode_days, month_start
from saldo.functions.money import convert_to_rubles, sum_money, to_money
from saldo.functions.text import truncate_text
from saldo.marts.fill import fill_account_marts
from saldo.marts.setup import EXTRACTED_TABLES
from saldo.operators.constraints import count_violations
from saldo.operators.lookup import lookup_join
from saldo.operators.rows import collect_distinct_values, latest_per_key, union_all
from saldo.period import Period
from saldo.plans import balances, legacy, turnovers
from saldo.plans.form101 import sum_by_currency_class
from saldo.plans.legs import AMOUNT_COLUMNS, with_decimal_amounts
from saldo.plans.rates import rate_or_default, with_rate
from saldo.schema import Table
from saldo.sources.csv import cast_to_strings
from saldo.sources.files import read_extract
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse

# Table extracts


def account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full account history with its declared schema."""
    return read_extract(spark, folder, tables.ACCOUNTS)


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each required column of the extracts. Any null fails the initial load."""
    return _count_extract_violations(spark, folder, "required", EXTRACTED_TABLES)


def key_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the primary key values that are duplicated in each extract."""
    return _count_extract_violations(
        spark, folder, "key", (table for table in EXTRACTED_TABLES if table.key)
    )


def overlong_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that exceed the declared length in each string column of the extracts."""
    tables_with_lengths = (
        t for t in EXTRACTED_TABLES if any(field.length for field in t.fields)
    )
    return _count_extract_violations(spark, folder, "length", tables_with_lengths)


def _count_extract_violations(
    spark: SparkSession, folder: str, rule: str, source_tables: Iterable[Table]
) -> DataFrame:
    return union_all(
        count_violations(read_extract(spark, folder, table), table, [rule]).select(
            F.lit(table.name).alias("table_name"), "column_names", "violations"
        )
        for table in source_tables
    )


# Feed files


def delivery_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count that loading each non-empty file would log, including superseded lines."""
    landing_zone = LandingZone.from_extracts(spark, folder)
    lines_df = union_all(
        landing_zone.lines(feed).select("feed", "delivery_no") for feed in FEEDS
    )
    return lines_df.groupBy("feed", "delivery_no").agg(F.count("*").alias("line_count"))


def delivered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per business day in each balance and posting file; unparseable dates are null."""
    landing_zone = LandingZone.from_extracts(spark, folder)
    days_df = union_all(
        feed.read_fields(landing_zone.sound_lines(feed))
        .filter("line_fault IS NULL")
        .select("feed", "delivery_no", F.col(date_column).alias("day"))
        for feed, date_column in (
            (BALANCE_FEED, "on_date"),
            (POSTING_FEED, "oper_date"),
        )
    )
    return days_df.groupBy(*days_df.columns).agg(F.count("*").alias("line_count"))


def winning_balance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each balance file as an upsert would, keeping the last valid line per key."""
    table = BALANCE_FEED.table
    valid_df = (
        LandingZone.from_extracts(spark, folder)
        .parsed(BALANCE_FEED)
        .filter("fault IS NULL")
    )
    lines_df = valid_df.select("delivery_no", "line_no", *table.columns)
    return latest_per_key(lines_df, ["delivery_no", *table.key], ["line_no"])


def clipped_currency_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alphabetic currency code before and after truncation, with its account version count."""
    lines_df = CURRENCY_FEED.parse(
        LandingZone.from_extracts(spark, folder).sound_lines(CURRENCY_FEED), clip=False
    )
    version_counts_df = (
        read_extract(spark, folder, tables.ACCOUNTS).groupBy("currency_rk").count()
    )
    code_field = tables.CURRENCIES.field("code_iso_char")
    return (
        lines_df.filter(F.isnull("fault") & CURRENCY_FEED.is_named(code_field.name))
        .join(version_counts_df, "currency_rk", "left")
        .select(
            "delivery_no",
            "line_no",
            "currency_rk",
            F.col(code_field.name).alias("sent_code"),
            truncate_text(F.col(code_field.name), code_field.length).alias(
                "loaded_code"
            ),
            F.zeroifnull("count").alias("account_versions"),
        )
    )


# Postings


def day_journal(spark: SparkSession, folder: str, day: date = MONTH.last) -> DataFrame:
    """Return the postings for one business day."""
    return period_journal(spark, folder, Period.of_day(day))


def period_journal(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the postings for a period, including its start and end dates."""
    return read_extract(spark, folder, tables.POSTINGS).filter(
        period.contains("oper_date")
    )


def exact_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return all postings with their amounts cast to decimals."""
    return with_decimal_amounts(read_extract(spark, folder, tables.POSTINGS))


def journal_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return all postings as strings in export format: ISO dates and amounts with eight decimal places."""
    return cast_to_strings(exact_journal(spark, folder))


def completed_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return all postings with missing amounts imputed from the other leg, or 0 if both are null."""
    credit_col, debit_col = AMOUNT_COLUMNS
    return exact_journal(spark, folder).withColumns(
        {
            credit_col: F.coalesce(credit_col, debit_col, F.lit(0)),
            debit_col: F.coalesce(debit_col, credit_col, F.lit(0)),
        }
    )


def day_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a caption, posting count and unconverted sums per day, to reconcile with the source."""
    caption = F.concat(F.lit("Journal of "), F.col("oper_date").cast("string")).alias(
        "caption"
    )
    return (
        exact_journal(spark, folder)
        .groupBy("oper_date")
        .agg(
            F.count("*").alias("postings"),
            *(sum_money(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .select(caption, "*")
    )


def dated_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily control totals with a timestamp, since late-arriving postings will change them."""
    return day_control_totals(spark, folder).withColumn("taken_at", F.localtimestamp())


def legacy_day_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single exchange rate that the legacy rules apply to each day's postings, and its currency."""
    ledger = Ledger.from_extracts(spark, folder)
    days = collect_distinct_values(ledger.postings, "oper_date")
    return (
        ledger.postings.groupBy(F.col("oper_date").alias("on_date"))
        .agg(F.count("*").alias("postings"))
        .join(legacy.select_one_rate_per_day(ledger.rates, days), "on_date", "left")
        .select("on_date", "postings", "currency_rk", rate_or_default().alias("rate"))
    )


# Accounts


def valid_account_versions(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Return the account versions whose explicit date range contains `day`; an account may have several."""
    accounts = Ledger.from_extracts(spark, folder).accounts
    return accounts.without_open_ends().valid_on(day).select(*tables.ACCOUNTS.columns)


def charted_account_versions(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Return the account versions valid on `day` with a current or open-ended chart of accounts entry."""
    ledger = Ledger.from_extracts(spark, folder)
    chart_df = ledger.chart.valid_on(day).select("ledger_account")
    return lookup_join(
        ledger.accounts.valid_on(day),
        chart_df,
        "ledger_account",
        dimension_rows=ledger.chart.size,
        how="semi",
    ).select(*tables.ACCOUNTS.columns)


def period_account_versions(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the account versions that overlap a period, which are the candidates for Form 101."""
    accounts = Ledger.from_extracts(spark, folder).accounts
    return accounts.overlapping(period).select(*tables.ACCOUNTS.columns)


def latest_account_versions(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's latest version in a period, which Form 101 uses to classify it."""
    accounts = Ledger.from_extracts(spark, folder).accounts
    return accounts.latest_in(period).select(*tables.ACCOUNTS.columns)


def version_handover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account version's opening balance date and the date its successor must start."""
    return read_extract(spark, folder, tables.ACCOUNTS).select(
        "account_rk",
        "data_actual_date",
        F.date_sub("data_actual_date", 1).alias("takes_over_from"),
        F.date_add("data_actual_end_date", 1).alias("hands_over_on"),
    )


def open_account_days(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart's keys: one row per account and day on which it is open in the period."""
    intervals_df = Ledger.from_extracts(spark, folder).accounts.timeline([], period)
    return intervals_df.select(
        explode_days("valid_from", "valid_to").alias("on_date"), "account_rk"
    )


def account_currency_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each account version is reported in the ruble or foreign-currency columns."""
    versions_df = Ledger.from_extracts(spark, folder).accounts.versions
    return versions_df.select(
        "account_rk", "data_actual_date", "currency_code", "is_ruble"
    )


def ledger_account_sizes(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Count the accounts that roll up to each ledger account in a period's report."""
    accounts_df = Ledger.from_extracts(spark, folder).accounts.latest_in(period)
    return accounts_df.groupBy("ledger_account").agg(F.count("*").alias("accounts"))


def account_chapters(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Look up each account's reporting chapter for a period, based on its account number."""
    ledger = Ledger.from_extracts(spark, folder)
    return lookup_join(
        ledger.accounts.latest_in(period).select("account_rk", "ledger_account"),
        ledger.chart.latest_in(period).select("ledger_account", "chapter"),
        "ledger_account",
        dimension_rows=ledger.chart.size,
    )


def legacy_chart_multipliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count account versions and chart rows per first digit, showing the join fan-out in legacy reports."""
    ledger = Ledger.from_extracts(spark, folder)
    first_digit = first_character("ledger_account").alias("first_digit")
    version_counts_df = ledger.accounts.versions.groupBy(first_digit).agg(
        F.count("*").alias("account_versions")
    )
    chart_counts_df = ledger.chart.versions.groupBy(first_digit).agg(
        F.count("*").alias("chart_rows")
    )
    return version_counts_df.join(chart_counts_df, "first_digit", "left").fillna(0)


# Reported balances


def latest_reported_balances(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Return each account's latest reported balance as of `day`, with that date in `as_of`."""
    reported_df = read_extract(spark, folder, tables.REPORTED_BALANCES).filter(
        F.col("on_date") <= day
    )
    return latest_per_key(reported_df, ["account_rk"], ["on_date"]).select(
        F.lit(day).alias("as_of"),
        "account_rk",
        F.col("on_date").alias("reported_on"),
        "balance_out",
    )


def reported_balances_in_rubles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported balance with the exchange rate effective on its date and its ruble value."""
    ledger = Ledger.from_extracts(spark, folder)
    reported_df = ledger.reported_balances.withColumn(
        "balance_out", to_money("balance_out")
    )
    with_rate_df = with_rate(reported_df, ledger.rates, "on_date")
    return with_rate_df.withColumn("balance_out_rub", convert_to_rubles("balance_out"))


def reported_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the reported balances by month and currency; null currencies form their own group."""
    return (
        read_extract(spark, folder, tables.REPORTED_BALANCES)
        .groupBy(month_start("on_date").alias("month"), "currency_rk")
        .agg(sum_money(to_money("balance_out")).alias("balance_out"))
    )


def reconcilable_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report dates that have reported closing balances, with the period each one covers."""
    return (
        read_extract(spark, folder, tables.REPORTED_BALANCES)
        .groupBy(F.date_add("on_date", 1).alias("report_date"))
        .agg(F.count("*").alias("accounts"))
        .withColumns(
            {
                "from_date": F.add_months("report_date", -1),
                "to_date": F.date_sub("report_date", 1),
            }
        )
    )


def opening_by_ledger_account(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Compute the Form 101 opening balance columns, which can be checked before any postings are loaded."""
    ledger = Ledger.from_extracts(spark, folder)
    opening_df = balances.compute_opening_balances(ledger, period.eve)
    accounts_df = ledger.accounts.latest_in(period).join(
        opening_df, "account_rk", "left"
    )
    return sum_by_currency_class(
        accounts_df, ["ledger_account", "char_type"], {"balance_in": "balance_out_rub"}
    )


# Turnovers and computed balances


def posted_account_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the postings per account and day, before closed and unknown accounts are filtered out."""
    return turnovers.aggregate_postings(read_extract(spark, folder, tables.POSTINGS))


def currency_turnovers(spark: SparkSession, folder: str) -> DataFrame:
    """Sum open accounts' turnovers per day and currency, converting after aggregation to round only once."""
    ledger = Ledger.from_extracts(spark, folder)
    return (
        turnovers.with_account_rate(
            turnovers.aggregate_postings(ledger.postings), ledger
        )
        .groupBy("on_date", "currency_rk", "rate")
        .agg(*(sum_money(name).alias(name) for name in AMOUNT_COLUMNS))
        .withColumns(
            {f"{name}_rub": convert_to_rubles(name) for name in AMOUNT_COLUMNS}
        )
    )


def currency_net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net amount exchanged (debits minus credits) per day and currency, and its ruble value."""
    net_debit = to_money(F.col("debet_amount") - F.col("credit_amount"))
    return currency_turnovers(spark, folder).select(
        "on_date",
        "currency_rk",
        net_debit.alias("net_debit"),
        convert_to_rubles(net_debit).alias("net_debit_rub"),
    )


def accounts_with_previous_balance(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Join each day's open accounts to the previous day's mart balance, which is null if missing."""
    ledger = Ledger.from_extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    fill_account_marts(ledger, warehouse, period, first=True)
    previous_df = warehouse.read(tables.BALANCES).withColumn(
        "on_date", F.date_add("on_date", 1)
    )
    open_days_df = ledger.accounts.timeline(["char_type"], period).select(
        explode_days("valid_from", "valid_to").alias("on_date"),
        "account_rk",
        "char_type",
    )
    join_keys = list(tables.BALANCES.key)
    num_partitions = get_task_count_for_rows(spark, previous_df.count())
    return open_days_df.repartition(num_partitions, *join_keys).join(
        previous_df.repartition(num_partitions, *join_keys), join_keys, "left"
    )


def accounts_with_day_turnover(
    spark: SparkSession, folder: str, day: date = MONTH.last
) -> DataFrame:
    """Return the accounts open on `day` with that day's turnover, which is null if they had no activity."""
    return accounts_with_turnover_days(spark, folder, Period.of_day(day)).drop(
        "on_date"
    )


def accounts_with_turnover_days(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Join a period's accounts to their daily turnovers; an account with no activity gets one row with nulls."""
    ledger = Ledger.from_extracts(spark, folder)
    return _get_account_sides(ledger, period).join(
        turnovers.compute_daily_turnovers(ledger, period), "account_rk", "left"
    )


def daily_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each open account's daily balance change; null if its side (asset or liability) is unknown."""
    ledger = Ledger.from_extracts(spark, folder)
    daily_totals_df = turnovers.aggregate_postings(ledger.postings)
    movement = to_money(signed_movement("char_type", "debet_amount", "credit_amount"))
    return ledger.accounts.attach(
        daily_totals_df, "on_date", ["char_type"], how="inner", skewed=False
    ).select("on_date", "account_rk", "char_type", movement.alias("movement"))


def balances_after_turnover(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return each account's end-of-day running balance for every day on which it had turnover."""
    runs_df = balances.compute_balance_runs(Ledger.from_extracts(spark, folder), period)
    turnover_days_df = runs_df.filter("turnover_days = 1").withColumnRenamed(
        "from_date", "on_date"
    )
    return turnover_days_df.select(*tables.BALANCES.columns)


def _get_account_sides(ledger: Ledger, period: Period) -> DataFrame:
    return ledger.accounts.latest_in(period).select("account_rk", "char_type")
