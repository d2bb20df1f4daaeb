"""The warehouse as tables and views in Spark's catalog.

Analysts read them by name from sessions of their own.  Every load is written
to a folder first and then becomes a partition (``load``) of its table in one
catalog change, so readers see all of a load or nothing, and the views over the
tables are current without being published again.  With a Hive metastore the
names outlast the application.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from formlake import schemas
from formlake.functions.frames import write_counted
from formlake.operators.conform import conform_schema
from formlake.operators.load import initial_options
from formlake.plans.views import VIEWS


class CatalogWarehouse:
    """The six warehouse tables of one catalog database, their data under ``root``.

    ``prefix`` stands before every table and view name.  One writer at a time
    is assumed.
    """

    def __init__(self, spark: SparkSession, database: str, root: str, prefix: str = ""):
        self.spark, self.database, self.root, self.prefix = spark, database, root.rstrip("/"), prefix

    def name(self, table: str) -> str:
        """The full name of a table or view, quoted for SQL."""
        return f"`{self.database}`.`{self.prefix}{table}`"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        """The table's rows without the load they came with."""
        return self.spark.table(self.name(table)).drop("load")

    def _write(self, table: str, df: DataFrame) -> tuple[str, int]:
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        return folder, write_counted(conform_schema(df, table), folder)

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows as a new load and return their number."""
        folder, rows = self._write(table, df)
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD PARTITION (load = {time.time_ns()}) "
                       f"LOCATION '{folder}'")
        return rows

    def replace_options(self, options: DataFrame) -> None:
        """Let the options table's only load point to new rows."""
        folder, _ = self._write("options", options)
        self.spark.sql(f"ALTER TABLE {self.name('options')} PARTITION (load = 0) SET LOCATION '{folder}'")

    def publish(self) -> DataFrame:
        """Create what is missing: the database, the tables, the options row, the views.

        Needed once; loads keep everything current.  Returns (name, kind, columns).
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for table, schema in schemas.TABLES.items():
            if not self.has(table):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
                self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}, load bigint) USING parquet "
                               f"PARTITIONED BY (load) LOCATION '{self.root}/{table}'")
                if table == "options":
                    folder, _ = self._write(table, initial_options(self.spark))
                    self.spark.sql(f"ALTER TABLE {self.name(table)} ADD PARTITION (load = 0) LOCATION '{folder}'")
        names = {table: self.name(table) for table in schemas.TABLES}
        for view, statement in VIEWS.items():
            names[view] = self.name(view)
            self.spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {statement.format(**names)}")
        return self.spark.createDataFrame(
            [(self.prefix + name, "view" if name in VIEWS else "table", ",".join(self.read(name).columns))
             for name in names], "name string, kind string, columns string")
