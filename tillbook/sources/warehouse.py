"""A warehouse of named tables under one root directory. Only its location is needed to reopen it."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import ACCOUNTS, FEATURES, SALES, SCHEMAS, STORES
from tillbook.sources.core_tables import CoreTable, SalesTable
from tillbook.sources.folders import Folder
from tillbook.sources.layouts import Layout
from tillbook.sources.tables import Table

# The four tables in every warehouse. Corrections and restatements mostly affect recent weeks, so
# the two tables that grow over time are partitioned by month.
CORE_TABLES = {
    SALES: Layout.MONTH,
    FEATURES: Layout.MONTH,
    STORES: Layout.FLAT,
    ACCOUNTS: Layout.FLAT,
}

PENDING_CORRECTIONS = "pending_corrections"

_NAME = re.compile(r"[a-z][a-z0-9_]*")


class Warehouse:
    """A table catalog with case-insensitive names. The constructor performs no writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._tables: dict[str, Table] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse, creating any missing core tables and preserving existing data."""
        warehouse = cls(spark, location)
        for name in CORE_TABLES:
            warehouse.core_table(name)
        return warehouse

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        name = name.lower()
        if not _NAME.fullmatch(name):
            raise ValueError(f"Not a table name: {name!r}")
        if name not in self._tables:
            self._tables.setdefault(name, self._attach(name))
        return self._tables[name]

    def _attach(self, name: str) -> Table:
        location = self._folder.path(name)
        if name == SALES:
            return SalesTable(self.spark, location, self.table(PENDING_CORRECTIONS))
        return (CoreTable if name in CORE_TABLES else Table)(self.spark, location)

    def ensure(
        self, name: str, schema: StructType | str, layout: Layout = Layout.FLAT
    ) -> Table:
        """Return the named table, creating it empty if missing. ``schema`` may be a DDL string."""
        table = self.table(name)
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table.create(table_schema, layout, if_absent=True)
        return table

    def core_table(self, name: str) -> Table:
        """Return one of ``CORE_TABLES``, creating it with its declared schema if missing."""
        return self.ensure(name, SCHEMAS[name], CORE_TABLES[name])

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the names of existing tables in sorted order."""
        names = filter(_NAME.fullmatch, self._folder.names())
        return [name for name in names if self.table(name).exists()]

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories across all tables, including dropped ones."""
        names = filter(_NAME.fullmatch, self._folder.names())
        return [
            folder for name in names for folder in self.table(name).unused_folders()
        ]
