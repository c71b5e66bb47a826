"""CSV export and import of Form 101, for regulatory filing, archiving and manual corrections."""

from __future__ import annotations

from saldo import tables
from saldo.schema import Table
from saldo.sources.csv import CsvFormat, accepted_file, write_csv
from saldo.sources.logs import LoadLog
from saldo.sources.warehouse import Warehouse


def get_export_path(folder: str, table: Table = tables.FORM101) -> str:
    """Return the table's export path in `folder`. Exports never overwrite anything else there."""
    return f"{folder}/{table.name}.csv"


def export_report(
    warehouse: Warehouse, folder: str, table: Table = tables.FORM101
) -> int:
    """Export a full report table, overwriting its previous export, and return the row count."""
    return LoadLog(warehouse, "export_report").run_transfer(
        "export_to_csv",
        lambda: write_csv(warehouse.read(table), get_export_path(folder, table)),
    )


def import_report(
    warehouse: Warehouse,
    path: str,
    table: Table = tables.FORM101,
    multiline: bool = False,
) -> int:
    """Overwrite a report table from a CSV file and return the row count, or raise `FileRejectedError`.

    Empty fields are read as null, while measures missing from the header default to 0. Set
    `multiline` to restore an export whose text fields may contain line breaks.
    """

    def overwrite_table() -> int:
        csv_format = CsvFormat(
            table, separator=",", short_lines=False, multiline=multiline
        )
        with accepted_file(warehouse.spark, path, csv_format) as file:
            warehouse.overwrite(table, file.as_rows_of(table))
            return file.line_count

    return LoadLog(warehouse, "import_report").run_transfer(
        "import_from_csv", overwrite_table
    )
