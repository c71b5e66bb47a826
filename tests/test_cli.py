from datetime import date

from saldo import tables
from saldo.cli import main
from saldo.feeds.formats import POSTING_FEED
from tests.books import jan, make_small_bank, write_delivery
from tests.support import assert_rows_equal, get_sample_folder


def test_close_export_and_import_two_months_end_to_end(spark, warehouse, tmp_path):
    delivery = write_delivery(tmp_path / "delivery")
    output_folder = str(tmp_path / "outbox")
    for command, *args in (
        [
            "close-from-feeds",
            "2018-01",
            delivery,
            "--to",
            output_folder,
            "--first-month",
        ],
        ["close", "2018-02"],
        ["export", output_folder],
        ["import", f"{output_folder}/dm_f101_round_f.csv", "--table", "filed"],
    ):
        assert main([command, warehouse.location, *args]) == 0
    imported_df = spark.table(f"{warehouse.prefix}dm.filed")
    assert_rows_equal(
        imported_df.select(
            "from_date", "ledger_account", "balance_in_total", "balance_out_total"
        ),
        [
            (jan(1), "20202", 500, 600),
            (jan(1), "40702", 500, 600),
            (date(2018, 2, 1), "20202", 600, 650),
            (date(2018, 2, 1), "40702", 600, 650),
        ],
    )


def test_individual_commands_and_exit_codes(warehouse, tmp_path):
    incomplete_delivery = write_delivery(tmp_path / "delivery", without=POSTING_FEED)
    assert main(["load", warehouse.location, incomplete_delivery]) == 1
    assert main(["close", warehouse.location, "2018-01"]) == 1
    accounts_path = tmp_path / "delivery" / "md_account_d.csv"
    accounts_path.write_bytes(accounts_path.read_bytes().decode().encode("cp1251"))
    for command, *args in (
        ["create"],
        [
            "load-feed",
            "md_account_d",
            f"{incomplete_delivery}/md_account_d.csv",
            "--encoding",
            "cp1251",
        ],
        ["opening", "2017-12-31"],
        ["turnovers", "2018-01-01", "2018-01-02"],
        ["balances", "2018-01-01", "2018-01-02", "--resume"],
    ):
        assert main([command, warehouse.location, *args]) == 0
    assert (
        warehouse.read(tables.BALANCES).filter("balance_out IS NOT NULL").count() == 6
    )


def test_stream_ingests_available_files(spark, warehouse, tmp_path):
    ledger = make_small_bank(spark)
    input_folder = str(tmp_path / "inbox")
    warehouse.append(tables.ACCOUNTS, ledger.read(tables.ACCOUNTS))
    ledger.postings.write.parquet(input_folder)
    assert main(["stream", warehouse.location, input_folder]) == 0
    assert warehouse.read(tables.TURNOVERS).count() == 7


def test_queries_can_be_listed_and_run(spark, capsys):
    assert main(["list"]) == 0
    assert "dormant_accounts: Open accounts" in capsys.readouterr().out
    assert main(["query", "dormant_accounts", get_sample_folder("sf0.001")]) == 0
    assert "last_posting_date" in capsys.readouterr().out
