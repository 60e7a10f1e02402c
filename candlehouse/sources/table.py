"""A Parquet table with atomic writes.

Spark's append can expose a partial load, and its overwrite deletes the old rows before the new ones exist. Each
write therefore goes to its own numbered subfolder, and is committed once Spark writes the `_SUCCESS` marker there:

    fact_stock_prices_daily/load=00000001-replace/year=2024/...
    fact_stock_prices_daily/load=00000002-append/year=2025/...
    fact_stock_prices_daily/load=00000003-patch/year=2024/...     overwrites only the 2024 partition

An empty marker file named `<load>.<suffix>` is written next to each committed load, so a single listing identifies
the active loads. The suffix is either a random ID or `empty`, for a load that has no rows and can be skipped.

Files are never modified or deleted, so a DataFrame from `read` remains a stable snapshot across later writes.
Concurrent writers are not supported.
"""

import uuid
from bisect import bisect
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.layouts import Layout
from candlehouse.sources.files import Folder

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_EMPTY = "empty"
_MOST_BROADCAST_HASHES = 1_000_000


class Table:
    """The table described by `layout`, stored under its name in `root`. Before its first write it reads as empty."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.path = f"{root.rstrip('/')}/{layout.name}"
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_loads())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        loads = list(self._current_loads())
        if partitions is None and not any(load.endswith(_PATCH) for load in loads):
            return self._scan(loads)
        folders = _resolve_visible_folders(self._partition_folders(loads))
        selected_partitions = folders if partitions is None else map(str, partitions)
        return self._scan(
            [
                folder
                for partition in selected_partitions
                for folder in folders.get(partition, [])
            ]
        )

    def read_near(
        self, df: DataFrame, key_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the stored rows that match `df` on partition and key. `df` is evaluated twice.

        Other partitions are pruned. The partitions with the fewest rows in `df`, up to a million rows in total, are
        prefiltered with a broadcast semi join on key hashes. This keeps a few late-arriving rows from pulling whole
        years into the downstream join.
        """
        if not self.exists():
            return self.read()
        partition = F.expr(self.layout.partitioning.expression)
        row_counts = dict(df.groupBy(partition).count().collect())
        by_size = sorted(row_counts, key=row_counts.get)
        cutoff = bisect(
            list(accumulate(map(row_counts.get, by_size))), _MOST_BROADCAST_HASHES
        )
        typed_key_cols = (
            F.col(name).cast(self.layout.columns[name])
            for name in key_cols or self.layout.key
        )
        key_hash = F.xxhash64(partition, *typed_key_cols)
        hashes_df = F.broadcast(
            df.filter(partition.isin(by_size[:cutoff])).select(
                key_hash.alias("_wanted")
            )
        )
        filtered_df = self.read(by_size[:cutoff]).join(
            hashes_df, key_hash == F.col("_wanted"), "left_semi"
        )
        return (
            filtered_df.union(self.read(by_size[cutoff:]))
            if by_size[cutoff:]
            else filtered_df
        )

    def version(self) -> str | None:
        """Return the current version ID. Every write that changes the table produces a new one."""
        return max(self._current_loads().values(), default=None)

    def appended_since(self, version: str | None) -> DataFrame | None:
        """Return the rows appended since `version`, or None if it is unknown or a non-append write followed it."""
        loads = self._current_loads()
        newer = (
            [load for load in loads if loads[load] > version]
            if version in loads.values()
            else None
        )
        return (
            self._scan(newer)
            if newer is not None and all(load.endswith(_APPEND) for load in newer)
            else None
        )

    def highest(self, id_col: str) -> int:
        """Return the maximum stored ID, or 0 if there is none."""
        return self.read().agg(F.max(id_col)).first()[0] or 0

    def last_issued(self, id_col: str, default: int | None = 0) -> int | None:
        """Like `highest`, for IDs that increase with every append. Loads before the latest append are not scanned."""
        max_ids = []
        for load in reversed(self._current_loads()):
            max_id = self._scan([load]).agg(F.max(id_col)).first()[0]
            if max_id is not None:
                max_ids.append(max_id)
                if load.endswith(_APPEND):
                    break
        return max(max_ids, default=default)

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        if self.layout.partitioning is None:
            return None
        return [
            value
            for (value,) in df.selectExpr(self.layout.partitioning.expression)
            .distinct()
            .collect()
        ]

    def missing(self, df: DataFrame, partitions: Collection | None = None) -> DataFrame:
        """Return the rows whose key is not in the table. Pass their `partitions`, if known, to prune the scan."""
        key_cols = list(self.layout.key)
        return df.join(self.read(partitions).select(key_cols), key_cols, "left_anti")

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by table partition to avoid every task writing a small file to every partition."""
        if self.layout.partitioning is None:
            return df
        with_partition_df = df.withColumn(
            "_partition", F.expr(self.layout.partitioning.expression)
        )
        return with_partition_df.hint("rebalance", "_partition").drop("_partition")

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, populating it with `df` if given."""
        if not self.exists():
            self.replace(self.read() if df is None else df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the written rows."""
        return self._write(df, _APPEND)

    def insert_missing(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Deduplicate `df`, then insert and return the rows with new keys. Rows sharing a key must be identical."""
        return self.append(
            self.clustered(
                self.missing(df.dropDuplicates(list(self.layout.key)), partitions)
            )
        )

    def append_new(self, df: DataFrame) -> DataFrame:
        """Like `insert_missing`, for deduplicated rows in any partition. Checkpoint `df`: it is read repeatedly."""
        return self.append(
            self.clustered(
                df.join(self.read_near(df), list(self.layout.key), "left_anti")
            )
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, _REPLACE)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write(df, _PATCH if self.layout.partitioning else _REPLACE)

    def upsert(self, df: DataFrame) -> None:
        """Upsert by key, rewriting only the affected partitions. Checkpoint `df`: it is read repeatedly."""
        key_cols = list(self.layout.key)
        unchanged_df = self.read(self.partitions_of(df)).join(
            df.select(key_cols), key_cols, "left_anti"
        )
        self.replace_partitions(
            unchanged_df.unionByName(conform_to_layout(df, self.layout))
        )

    def compact(self) -> None:
        """Compact the table's accumulated small loads into a single load with evenly sized files."""
        partition_cols = (
            [F.expr(self.layout.partitioning.expression)]
            if self.layout.partitioning
            else []
        )
        self.replace(self.read().repartitionByRange(*partition_cols, *self.layout.key))

    def stale_folders(self) -> list[str]:
        """List uncommitted, empty and superseded loads with their marker files, and overwritten partitions.

        They are safe to delete while no job is running.
        """
        active_loads = self._current_loads()
        stale = [
            name
            for name in self._load_entries()
            if name.partition(".")[0] not in active_loads
        ]
        partition_folders = self._partition_folders(active_loads)
        visible = {
            folder
            for folders in _resolve_visible_folders(partition_folders).values()
            for folder in folders
        }
        return [
            f"{self.path}/{name}"
            for name in (*stale, *sorted(set(partition_folders) - visible))
        ]

    def _load_entries(self) -> list[str]:
        return [name for name in self._folder.entries() if name.startswith("load=")]

    def _current_loads(self) -> dict[str, str]:
        """Map each committed load to its version, oldest first, starting at the last full overwrite."""
        versions = {name.partition(".")[0]: name for name in self._load_entries()}
        active_loads = []
        for load, version in reversed(versions.items()):
            # Fall back to `_SUCCESS`: a writer that stopped just after Spark committed leaves no marker file.
            if not version.endswith(_EMPTY) and (
                version != load or self._folder.exists(f"{load}/_SUCCESS")
            ):
                active_loads.append(load)
                if load.endswith(_REPLACE):
                    break
        return {load: versions[load] for load in reversed(active_loads)}

    def _partition_folders(self, loads: Collection[str]) -> list[str]:
        with ThreadPoolExecutor() as pool:
            listings = pool.map(self._folder.entries, loads)
        return [
            f"{load}/{entry}"
            for load, entries in zip(loads, listings)
            for entry in entries
            if "=" in entry
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_layout(self.spark.sql("SELECT 1 LIMIT 0"), self.layout)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return (
            df.drop("load", self.layout.partitioning.name)
            if self.layout.partitioning
            else df.drop("load")
        )

    def _write(self, df: DataFrame, mode: str) -> DataFrame:
        if missing_key_cols := set(self.layout.key) - set(df.columns):
            raise ValueError(
                f"Rows for {self.layout.name} lack the key columns {sorted(missing_key_cols)}."
            )
        load_numbers = (
            int(name.removeprefix("load=").split("-")[0])
            for name in self._load_entries()
        )
        load = f"load={max(load_numbers, default=0) + 1:08d}-{mode}"
        active_if_empty = mode == _REPLACE or not self.exists()
        df = conform_to_layout(df, self.layout)
        if self.layout.partitioning:
            name, expression = self.layout.partitioning
            writer = df.withColumn(name, F.expr(expression)).write.partitionBy(name)
        else:
            writer = df.write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(f"{self.path}/{load}")
        written_df = self._scan([load])
        is_active = (
            active_if_empty
            or len(self._folder.entries(load)) > 1
            or not written_df.isEmpty()
        )
        self._folder.touch(f"{load}.{uuid.uuid4().hex if is_active else _EMPTY}")
        return written_df


def _resolve_visible_folders(partition_folders: list[str]) -> dict[str, list[str]]:
    """Map each partition to its visible folders. A patch supersedes earlier loads for the partitions it contains."""
    folders: dict[str, list[str]] = {}
    for folder in partition_folders:
        partition = folder.rpartition("=")[2]
        previous_folders = [] if f"{_PATCH}/" in folder else folders.get(partition, [])
        folders[partition] = [*previous_folders, folder]
    return folders


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select and cast the layout's columns. Missing columns get their default or null; existing nulls are kept."""
    input_cols = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in input_cols else layout.defaults.get(name, "NULL")
        for name in layout.columns
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in layout.columns.items()
        )
    )


def stale_folders(spark: SparkSession, root: str) -> list[str]:
    """List the stale folders of every table in `root`, for a retention job to delete."""
    tables = (
        Table(spark, root, Layout(name, columns={}))
        for name in Folder(spark, root).entries()
    )
    return [folder for table in tables for folder in table.stale_folders()]


def read_table(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read a table with its declared schema, from a plain `<name>.parquet` export or from a store in `folder`."""
    export_name = f"{layout.name}.parquet"
    if Folder(spark, folder).exists(export_name):
        return spark.read.schema(layout.schema).parquet(f"{folder}/{export_name}")
    table = Table(spark, folder, layout)
    if not table.exists():
        raise FileNotFoundError(f"{folder} holds no table {layout.name}")
    return table.read()


def find_missing_columns(spark: SparkSession, folder: str, layout: Layout) -> set[str]:
    """Return the declared columns missing from a plain export in `folder`, which `read_table` fills with null."""
    export_name = f"{layout.name}.parquet"
    if not Folder(spark, folder).exists(export_name):
        return set()
    return set(layout.columns) - set(
        spark.read.parquet(f"{folder}/{export_name}").columns
    )


def read_tables(spark: SparkSession, folder: str, *layouts: Layout) -> list[DataFrame]:
    """Read several tables from one folder."""
    return [read_table(spark, folder, layout) for layout in layouts]
