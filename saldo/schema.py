"""Table schema definitions: columns, constraints, keys and partitioning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. `length` is the maximum number of characters; `default` is a SQL literal."""

    name: str
    type: str
    required: bool = False
    length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class Partition:
    """A partition column: either a table column or a hidden column derived from `expression`."""

    name: str
    type: str
    expression: str | None = None


@dataclass(frozen=True)
class Table:
    """A table in a warehouse layer. Parquet has no constraints, so jobs validate them before writing.

    Set `scattered` when each task holds only a few rows per partition. The rows are then
    repartitioned before writing to avoid producing many small files.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitions: tuple[Partition, ...] = ()
    scattered: bool = False

    def __post_init__(self) -> None:
        if not (self.layer.isidentifier() and self.name.isidentifier()):
            raise ValueError(f"{self} is not a valid table name")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def key_in_partition(self) -> list[str]:
        """The key columns that uniquely identify a row within a partition."""
        return [
            name
            for name in self.key
            if all(name != partition.name for partition in self.partitions)
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def leading_partition(self) -> str:
        """The SQL expression for the first partition column."""
        return self.partitions[0].expression or self.partitions[0].name

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


def by_day(*columns: str) -> tuple[Partition, ...]:
    """Define date partitions for facts and marts, which are read and overwritten by business day."""
    return tuple(Partition(column, "date") for column in columns)


def partition_by_start_year(column: str) -> tuple[Partition, ...]:
    """Partition a history table by the year in which each version starts.

    New versions have recent start dates, so older partitions are never rewritten.
    """
    return (Partition("start_year", "int", f"year({column})"),)
