"""Relational databases as a source and a sink, through Spark's JDBC connector."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from candlehouse.runtime import is_local
from candlehouse.sources.relations import Relation, definition

SETTING_PREFIX = "spark.candlehouse.jdbc."
_MAX_REPLACE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as `user`, `password` and `driver`.

    At most `connections` tasks access the database concurrently. `prefix` is prepended to every table name.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_round_trip: int = 10_000
    prefix: str = ""

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self:
        """Read `url` and any connection properties from the session's `spark.candlehouse.jdbc.*` settings."""
        settings = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in settings:
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that all executors can reach."
            )
        return cls(settings.pop("url"), settings)

    @classmethod
    @contextmanager
    def for_trial(cls, spark: SparkSession, *tables: str) -> Iterator[Self]:
        """Yield a database isolated by a unique table prefix, and drop `tables` on exit.

        Uses the configured database. A local session without one falls back to in-memory Derby, which ships with
        Spark, needs no server and is visible only to its own process. Derby stores Spark strings as CLOBs, which
        it cannot compare, so predicate pushdown is disabled.
        """
        prefix = f"trial_{uuid.uuid4().hex[:16]}_"
        with ExitStack() as cleanup:
            if spark.conf.get(f"{SETTING_PREFIX}url", None) or not is_local(spark):
                database = replace(cls.from_settings(spark), prefix=prefix)
            else:
                # Derby would otherwise leave a log file in the working directory.
                spark._jvm.System.setProperty(
                    "derby.stream.error.method", "java.io.Writer.nullWriter"
                )
                database = cls(
                    f"jdbc:derby:memory:{prefix};create=true",
                    {"pushDownPredicate": "false"},
                    prefix=prefix,
                )
                cleanup.callback(_drop_in_memory_database, spark, prefix)
            for table in tables:
                cleanup.callback(database._drop, spark, table)
            yield database

    def create(self, spark: SparkSession, *relations: Relation) -> None:
        """Create any missing tables with their key constraints. Pass parent tables before their children."""
        with self._connection(spark) as connection:
            for relation in relations:
                if not _has_table(connection, self.prefix + relation.name):
                    ddl = definition(
                        relation, self.prefix, derby=self.url.startswith("jdbc:derby:")
                    )
                    connection.createStatement().execute(ddl)

    def read(self, spark: SparkSession, table: str, partition_col: str) -> DataFrame:
        """Read `table` in parallel by ranges of the integer column `partition_col`. Each row is read exactly once."""
        lower, upper = self._ask(
            spark,
            f'min("{partition_col}") AS low, max("{partition_col}") AS high',
            table,
        )
        reader = spark.read.format("jdbc").options(
            **self._options(), fetchsize=self.rows_per_round_trip
        )
        partition_options = {
            "partitionColumn": partition_col,
            "lowerBound": lower or 0,
            "upperBound": upper or 0,
        }
        return reader.load(dbtable=self.prefix + table, **partition_options)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite `table` with `df`. An existing table is truncated, not dropped, to preserve its constraints.

        Losing an executor just after it commits causes duplicate rows, so the row count is verified and the
        overwrite is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_MAX_REPLACE_ATTEMPTS):
            self._write(table, df, "overwrite")
            (actual_count,) = self._ask(df.sparkSession, "count(*) AS written", table)
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}."
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to `table`. The key constraints from `create` fail the job if a task writes duplicates."""
        self._write(table, df, "append")

    def _drop(self, spark: SparkSession, table: str) -> None:
        with self._connection(spark) as connection:
            if _has_table(connection, self.prefix + table):
                connection.createStatement().execute(f"DROP TABLE {self.prefix}{table}")

    def _ask(self, spark: SparkSession, aggregates: str, table: str) -> Row:
        subquery = f"(SELECT {aggregates} FROM {self.prefix}{table}) answer"
        return (
            spark.read.format("jdbc")
            .options(**self._options())
            .load(dbtable=subquery)
            .first()
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.format("jdbc").options(
            **self._options(), batchsize=self.rows_per_round_trip
        )
        writer.save(mode=mode, dbtable=self.prefix + table, truncate=True)

    def _connection(self, spark: SparkSession) -> closing[JavaObject]:
        """Open a raw JDBC connection via Spark's connection factory, for statements the connector cannot run."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "unused", **self.properties}
        )
        options = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return closing(dialect.createConnectionFactory(options).apply(-1))

    def _options(self) -> dict[str, str | int]:
        return {
            "url": self.url,
            "numPartitions": self.connections,
            "preferTimestampNTZ": "true",
            **self.properties,
        }


def _has_table(connection: JavaObject, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    return metadata.getTables(None, connection.getSchema(), stored_name, None).next()


def _drop_in_memory_database(spark: SparkSession, derby_database: str) -> None:
    # Derby signals a successful drop by raising an exception.
    with suppress(Py4JJavaError):
        spark._jvm.java.sql.DriverManager.getConnection(
            f"jdbc:derby:memory:{derby_database};drop=true"
        )
