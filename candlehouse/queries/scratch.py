"""Scratch stores seeded with copies of the input tables."""

from functools import partial

from pyspark.sql import SparkSession

from candlehouse.functions.dates import build_calendar
from candlehouse.layouts import CALENDAR
from candlehouse.runtime import new_run_folder, run_concurrently
from candlehouse.sources.stores import Staging, Warehouse
from candlehouse.sources.table import Table, read_table


class ScratchWorkspace:
    """A new folder with an empty staging store and warehouse, for one job run on the tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, job_name: str):
        self._spark = spark
        self._data_dir = data_dir
        self.folder = new_run_folder(spark, job_name)
        self.staging = Staging(spark, f"{self.folder}/staging")
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")

    def copy_in(self, *tables: Table) -> None:
        """Seed each table from the input table of the same name. Calendar tables are generated instead."""
        run_concurrently(self._spark, *(partial(self._copy, table) for table in tables))

    def _copy(self, table: Table) -> None:
        if table.layout is CALENDAR:
            table.create(build_calendar(self._spark))
        else:
            table.create(read_table(self._spark, self._data_dir, table.layout))
