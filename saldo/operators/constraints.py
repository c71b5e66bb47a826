"""Validate rows against a table's declared constraints before writing them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.rows import union_all
from saldo.schema import Table

CONSTRAINT_RULES = ("required", "length", "key")


class ConstraintError(Exception):
    """Raised when rows violate table constraints. `violations` maps (rule, columns) to a count."""

    def __init__(self, table: Table, violations: Mapping[tuple[str, str], int]):
        summary = ", ".join(
            f"{rule}({columns}): {n}" for (rule, columns), n in violations.items()
        )
        super().__init__(f"{table} refuses the rows: {summary}")
        self.violations = violations


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of `key` that occur more than once, with their row count in `copies`."""
    return df.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")


def count_violations(
    df: DataFrame, table: Table, rules: Sequence[str] = CONSTRAINT_RULES
) -> DataFrame:
    """Return one row per table constraint with its `rule`, `column_names` and `violations` count.

    The not-null and length checks share a single scan.
    """
    column_checks = [
        *(("required", f.name, F.isnull(f.name)) for f in table.fields if f.required),
        *(
            ("length", f.name, F.length(f.name) > f.length)
            for f in table.fields
            if f.length
        ),
    ]
    check_groups = [(df, [check for check in column_checks if check[0] in rules])]
    if table.key and "key" in rules:
        check_groups.append(
            (
                find_duplicate_keys(df, table.key),
                [("key", ",".join(table.key), F.lit(True))],
            )
        )

    def build_check_result(rule: str, columns: str, is_violated: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(columns).alias("column_names"),
            F.count_if(is_violated).alias("violations"),
        )

    return union_all(
        input_df.select(
            F.inline(F.array(*(build_check_result(*check) for check in checks)))
        )
        for input_df, checks in check_groups
        if checks
    )


def enforce_constraints(
    df: DataFrame, table: Table, rules: Sequence[str] = CONSTRAINT_RULES
) -> None:
    """Raise `ConstraintError` if `df` violates any of the table constraints selected by `rules`."""
    failed_checks = (
        count_violations(df, table, rules).filter("violations > 0").collect()
    )
    if failed_checks:
        raise ConstraintError(
            table, {(rule, columns): n for rule, columns, n in failed_checks}
        )
