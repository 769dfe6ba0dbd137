"""Access to named tables in a warehouse directory, including the event and employee tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tokentrail import schemas
from tokentrail.sources import files
from tokentrail.sources.tables import read_table, table_exists

_SUFFIX = ".parquet"
_KNOWN_SCHEMAS = {
    schemas.EVENTS_TABLE: schemas.EVENTS,
    schemas.EMPLOYEES_TABLE: schemas.EMPLOYEES,
}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<folder>/<name>.parquet``. Reads are uncached and return current data."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}{_SUFFIX}"

    def table(self, name: str) -> DataFrame:
        """Read the named table, raising an error if it does not exist."""
        return read_table(self.spark, self.path(name))

    def table_or_empty(self, name: str) -> DataFrame:
        """Like :meth:`table`, but return an empty event or employee table before its first load."""
        return read_table(self.spark, self.path(name), _KNOWN_SCHEMAS.get(name))

    def events(self) -> DataFrame:
        """Return the event table, or an empty DataFrame if it has not been loaded."""
        return self.table_or_empty(schemas.EVENTS_TABLE)

    def employees(self) -> DataFrame:
        """Return the employee table, or an empty DataFrame if it has not been loaded."""
        return self.table_or_empty(schemas.EMPLOYEES_TABLE)

    def main_tables(self) -> dict[str, DataFrame]:
        """Return the event and employee tables, keyed by table name."""
        return {name: self.table_or_empty(name) for name in _KNOWN_SCHEMAS}

    def list_tables(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        paths = files.find(self.spark, self.folder, f"*{_SUFFIX}")
        table_paths = [path for path in paths if table_exists(self.spark, path)]
        return [posixpath.basename(path).removesuffix(_SUFFIX) for path in table_paths]

    def list_columns(self, name: str) -> list[str]:
        """Return a table's column names in schema order."""
        return self.table_or_empty(name).columns
