"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from saldo import tables
from saldo.catalog import get_registered_queries
from saldo.feeds import loads
from saldo.feeds.formats import FEEDS
from saldo.functions.text import UTF_8
from saldo.marts import closing, fill, report_files, setup
from saldo.operators.constraints import ConstraintError
from saldo.period import Period
from saldo.schema import Table
from saldo.session import build_session
from saldo.sources.csv import FileRejectedError
from saldo.sources.ledger import Ledger
from saldo.sources.scratch import released_scratch
from saldo.sources.warehouse import Warehouse
from saldo.streaming.batches import run_available_now, read_parquet_stream
from saldo.streaming.marts import (
    balance_mart_job,
    build_ledger_turnover_job,
    build_turnover_mart_job,
)

logger = logging.getLogger("saldo")

FEEDS_BY_NAME = {feed.table.name: feed for feed in FEEDS}
ENCODINGS = (UTF_8, "cp1251", "cp1252", "cp866", "koi8-r", "latin-1")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a file or a write was rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "last", None) and options.last < options.first:
        parser.error("the last day is before the first")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    exit_code = 0
    try:
        with released_scratch():
            options.run(options)
    except* (
        FileRejectedError,
        ConstraintError,
        fill.NotComputedError,
        FileExistsError,
    ) as error_group:
        for error in error_group.exceptions:
            logger.error("%s", error)
        exit_code = 1
    return exit_code


def _create(options: argparse.Namespace) -> None:
    """create the missing layers and tables"""
    warehouse = _build_warehouse(options)
    setup.create_tables(warehouse)
    if options.take_over:
        setup.take_over(warehouse, options.take_over)


def _load(options: argparse.Namespace) -> None:
    """load the six files of a delivery, stopping at the first that is refused"""
    load_fn = loads.resume_delivery if options.resume else loads.load_delivery
    result = load_fn(_build_warehouse(options), options.folder)
    if result.refusal:
        raise result.refusal


def _load_feed(options: argparse.Namespace) -> None:
    """load one file"""
    feed = FEEDS_BY_NAME[options.feed]
    feed_format = replace(feed, encoding=options.encoding or feed.encoding)
    line_count = loads.load_feed(_build_warehouse(options), feed_format, options.file)
    logger.info("loaded %d lines", line_count)


def _opening(options: argparse.Namespace) -> None:
    """open the balance mart with the reported balances of a day"""
    fill.fill_opening_balances(*_open_ledger_and_warehouse(options), options.day)


def _turnovers(options: argparse.Namespace) -> None:
    """fill the turnover mart for a day or a range of days"""
    fill.fill_turnovers(
        *_open_ledger_and_warehouse(options), _period_from_options(options).days
    )


def _balances(options: argparse.Namespace) -> None:
    """fill the balance mart for a day or a range of days"""
    fill_fn = closing.resume_balances if options.resume else fill.fill_balances
    fill_fn(*_open_ledger_and_warehouse(options), _period_from_options(options))


def _form101(options: argparse.Namespace) -> None:
    """build Form 101 for the month before each report date"""
    fill.fill_form101(*_open_ledger_and_warehouse(options), options.report_dates)


def _close(options: argparse.Namespace) -> None:
    """fill all three marts for a month"""
    closing.close_month(
        *_open_ledger_and_warehouse(options), options.month, first=options.first_month
    )


def _close_from_feeds(options: argparse.Namespace) -> None:
    """load every acceptable file of the deliveries, close a month and export Form 101"""
    errors = closing.close_month_from_feeds(
        _build_warehouse(options),
        options.deliveries,
        options.month,
        options.to,
        first=options.first_month,
    )
    if errors:
        raise ExceptionGroup("the month was closed without some files", errors)


def _restate(options: argparse.Namespace) -> None:
    """reopen a closed month with corrected deliveries and list the figures to refile"""
    restated_figures, errors = closing.restate_from_feeds(
        _build_warehouse(options),
        options.deliveries,
        options.month,
        first=options.first_month,
    )
    restated_figures.write.parquet(options.to)
    if errors:
        raise ExceptionGroup(
            "some files or reports were left out of the restatement", errors
        )


def _export(options: argparse.Namespace) -> None:
    """export a Form 101 table as CSV"""
    row_count = report_files.export_report(
        _build_warehouse(options), options.folder, options.table
    )
    logger.info("exported %d rows", row_count)


def _import(options: argparse.Namespace) -> None:
    """replace a Form 101 table with the rows of a CSV file"""
    row_count = report_files.import_report(
        _build_warehouse(options), options.file, options.table
    )
    logger.info("imported %d rows", row_count)


def _stream(options: argparse.Namespace) -> None:
    """keep a mart current from the Parquet files of postings that arrive in a folder"""
    ledger, warehouse = _open_ledger_and_warehouse(options)
    postings = read_parquet_stream(warehouse.spark, options.inbox, tables.POSTINGS)
    if options.balances:
        job = balance_mart_job(
            postings, ledger, warehouse, options.balances, first=options.first_month
        )
    elif options.by_ledger_account:
        job = build_ledger_turnover_job(postings, ledger, warehouse)
    else:
        job = build_turnover_mart_job(postings, ledger, warehouse)
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def _query(options: argparse.Namespace) -> None:
    """run a ready-made query on a folder of Parquet extracts"""
    result = get_registered_queries()[options.name](build_session(), options.extracts)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def _list(_options: argparse.Namespace) -> None:
    """list the ready-made queries"""
    for name, query in get_registered_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.prefix)


def _open_ledger_and_warehouse(options: argparse.Namespace) -> tuple[Ledger, Warehouse]:
    warehouse = _build_warehouse(options)
    return Ledger.from_warehouse(warehouse), warehouse


def _period_from_options(options: argparse.Namespace) -> Period:
    return Period(options.first, options.last or options.first)


def _parse_month(text: str) -> Period:
    try:
        return Period.of_month(date.fromisoformat(f"{text}-01"))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a month in the form yyyy-mm"
        ) from None


def _get_report_table(name: str) -> Table:
    return replace(tables.FORM101, name=name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="saldo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = date.fromisoformat

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.add_argument(
            "--prefix", help="put before the layer names in the Spark catalog"
        )
        return subparser

    add_job("create", _create).add_argument(
        "--take-over",
        metavar="EXTRACTS",
        help="fill new tables from a folder of Parquet extracts",
    )

    load_cmd = add_job("load", _load)
    load_cmd.add_argument("folder", help="holds one <table>.csv per feed")
    load_cmd.add_argument(
        "--resume", action="store_true", help="skip what the last run finished"
    )

    load_feed_cmd = add_job("load-feed", _load_feed)
    load_feed_cmd.add_argument("feed", choices=FEEDS_BY_NAME)
    load_feed_cmd.add_argument("file")
    load_feed_cmd.add_argument(
        "--encoding", choices=ENCODINGS, help="if it is not the feed's usual one"
    )

    add_job("opening", _opening).add_argument("day", type=parse_date)
    turnovers_cmd = add_job("turnovers", _turnovers)
    balances_cmd = add_job("balances", _balances)
    for cmd in (turnovers_cmd, balances_cmd):
        cmd.add_argument("first", type=parse_date)
        cmd.add_argument("last", type=parse_date, nargs="?")
    balances_cmd.add_argument(
        "--resume", action="store_true", help="start at the first stale day"
    )
    add_job("form101", _form101).add_argument(
        "report_dates", type=parse_date, nargs="+"
    )

    close_cmd = add_job("close", _close)
    from_feeds_cmd = add_job("close-from-feeds", _close_from_feeds)
    restate_cmd = add_job("restate", _restate)
    for cmd in (close_cmd, from_feeds_cmd, restate_cmd):
        cmd.add_argument("month", type=_parse_month, help="as yyyy-mm")
    for cmd in (from_feeds_cmd, restate_cmd):
        cmd.add_argument("deliveries", nargs="+", help="delivery folders, oldest first")
        cmd.add_argument("--to", required=True, help="the folder to export to")

    export_cmd = add_job("export", _export)
    import_cmd = add_job("import", _import)
    export_cmd.add_argument("folder")
    import_cmd.add_argument("file")
    for cmd in (export_cmd, import_cmd):
        cmd.add_argument("--table", type=_get_report_table, default=tables.FORM101)

    stream_cmd = add_job("stream", _stream)
    stream_cmd.add_argument("inbox")
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example "5 minutes"'
    )
    target = stream_cmd.add_mutually_exclusive_group()
    target.add_argument(
        "--balances",
        type=_parse_month,
        metavar="MONTH",
        help="keep a month's balances too",
    )
    target.add_argument(
        "--by-ledger-account", action="store_true", help="keep monthly totals instead"
    )

    for cmd in (close_cmd, from_feeds_cmd, restate_cmd, stream_cmd):
        cmd.add_argument(
            "--first-month", action="store_true", help="open with the reported balances"
        )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=get_registered_queries(), metavar="name")
    query_cmd.add_argument("extracts")
    query_cmd.add_argument(
        "--to", help="write the result there as Parquet instead of showing its top"
    )
    add_command("list", _list)
    return parser
