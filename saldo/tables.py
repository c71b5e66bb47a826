"""Ledger table definitions: the detail layer `ds`, the data marts `dm` and the audit logs `logs`.

Column names, types and lengths match the bank's feeds and downstream report consumers, including
the spellings `debet` and `cource`.
"""

from saldo.functions.money import MONEY
from saldo.schema import Field, Table, by_day, partition_by_start_year

REPORTED_BALANCES = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", "double"),
    ),
    key=("on_date", "account_rk"),
    partitions=by_day("on_date"),
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", "double"),
        Field("debet_amount", "double"),
    ),
    partitions=by_day("oper_date"),
    scattered=True,
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, length=20),
        Field("char_type", "string", required=True, length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, length=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitions=partition_by_start_year("data_actual_date"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", length=3),
        Field("code_iso_char", "string", length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    partitions=partition_by_start_year("data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", "double"),
        Field("code_iso_num", "string", length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    partitions=partition_by_start_year("data_actual_date"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", length=16),
        Field("chapter_name", "string", length=255),
        Field("section_number", "int"),
        Field("section_name", "string", length=255),
        Field("subsection_name", "string", length=255),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", length=153),
        Field("ledger_account", "int", required=True),
        Field("ledger_account_name", "string", length=255),
        Field("characteristic", "string", length=1),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
    ),
    key=("ledger_account", "start_date"),
    partitions=partition_by_start_year("start_date"),
)

TURNOVERS = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=by_day("on_date"),
    scattered=True,
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=by_day("on_date"),
)

# Form 101 reports each of its four figures for ruble accounts, foreign-currency accounts and in total.
FORM101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM101_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in FORM101_FIGURES
    for suffix in ("rub", "val", "total")
)

FORM101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
        Field("chapter", "string", length=1),
        Field("ledger_account", "string", length=5),
        Field("characteristic", "string", required=True, length=1),
        *(Field(measure, MONEY, default="0") for measure in FORM101_MEASURES),
    ),
    partitions=by_day("from_date", "to_date"),
)

LOAD_LOG = Table(
    "logs",
    "etl_log",
    (
        Field("log_id", "bigint", required=True),
        Field("dag_id", "string"),
        Field("task_id", "string"),
        Field("start_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz"),
        Field("status", "string"),
        Field("records_processed", "bigint"),
    ),
    key=("log_id",),
)

PROCESS_LOG = Table(
    "logs",
    "process_log",
    (
        Field("log_id", "bigint", required=True),
        Field("process_name", "string", required=True),
        Field("log_date", "timestamp_ntz", required=True),
        Field("status", "string", required=True),
        Field("details", "string"),
    ),
    key=("log_id",),
)

DETAIL_TABLES = (REPORTED_BALANCES, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)
MART_TABLES = (TURNOVERS, BALANCES, FORM101)
LOG_TABLES = (LOAD_LOG, PROCESS_LOG)
LEDGER_TABLES = (*DETAIL_TABLES, *MART_TABLES, *LOG_TABLES)
