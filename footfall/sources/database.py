"""JDBC and SQLite database backends that read and write data on the executors."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import NamedTuple, Protocol
from urllib.parse import urlparse

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_add, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, ShortType, StructType

from footfall.profiles import DatabaseSettings
from footfall.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from footfall.sources.files import FileSystem

_SQL_TYPES = {INT: "INTEGER", DOUBLE: "DOUBLE PRECISION", STRING: "VARCHAR(32672)"}
_INTEGER_BITS = {ShortType(): 16, INT: 32, LONG: 64}
_DECLARED_INTEGER_BITS = {"SMALLINT": 16, "INT": 32, "INTEGER": 32, "BIGINT": 64}
_BATCH_ROWS = 10_000
_LOCK_WAIT_SECONDS = 600


class MergeStatement(NamedTuple):
    """An upsert of `source` (aliased as `fresh`) into the target `table` (aliased as `held`).

    `same_key` is the merge condition. `updates` and `inserts` map target columns to the SQL
    expressions for their new values.
    """

    table: str
    source: str
    same_key: str
    updates: Mapping[str, str]
    inserts: Mapping[str, str]

    def assignments(self) -> str:
        return ", ".join(
            f"{column} = {value}" for column, value in self.updates.items()
        )


class Database(Protocol):
    """The interface a database backend must implement to support upserts."""

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL column type for a Spark data type."""

    def integer_bits(self, table: str) -> dict[str, int]:
        """Return the bit width of each integer column, keyed by lowercase column name."""

    def merging(self, merge: MergeStatement) -> list[str]:
        """Build the SQL statements that perform a merge."""

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""

    def load(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors with at-least-once semantics."""

    def read(
        self, table: str, schema: StructType, partition_column: str | None
    ) -> DataFrame:
        """Read a table on the executors, split on the integer `partition_column` if needed."""


class JdbcDatabase:
    """Backend for any database with a JDBC driver on Spark's classpath, such as PostgreSQL."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self._spark = spark
        self._settings = settings
        credentials = (
            {"user": settings.user, "password": settings.password}
            if settings.user
            else {}
        )
        self._options = {"url": settings.url, **credentials}

    def _reader(self):
        return self._spark.read.format("jdbc").options(
            **self._options, fetchsize=_BATCH_ROWS
        )

    def has_table(self, table: str) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers undefined objects; connection and auth errors use others.
            if (error.java_exception.getSQLState() or "").startswith("42"):
                return False
            raise
        return True

    def column_type(self, data_type: DataType) -> str:
        return _to_sql_type(data_type)

    def integer_bits(self, table: str) -> dict[str, int]:
        types = {
            field.name.lower(): field.dataType
            for field in self._reader().load(dbtable=table).schema
        }
        return {
            name: _INTEGER_BITS[data_type]
            for name, data_type in types.items()
            if data_type in _INTEGER_BITS
        }

    def merging(self, merge: MergeStatement) -> list[str]:
        return [
            f"MERGE INTO {merge.table} held USING {merge.source} fresh ON {merge.same_key} "
            f"WHEN MATCHED THEN UPDATE SET {merge.assignments()} WHEN NOT MATCHED THEN "
            f"INSERT ({', '.join(merge.inserts)}) VALUES ({', '.join(merge.inserts.values())})"
        ]

    def execute(self, *statements: str) -> None:
        manager = self._spark._jvm.java.sql.DriverManager
        settings = self._settings
        jdbc_connection = manager.getConnection(
            settings.url, settings.user or None, settings.password
        )
        with closing(jdbc_connection) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def load(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").options(**self._options, dbtable=table)
        writer.options(numPartitions=self._settings.connections, batchsize=_BATCH_ROWS)
        writer.mode("append").save()

    def read(
        self, table: str, schema: StructType, partition_column: str | None
    ) -> DataFrame:
        if partition_column is None:
            return _cast_to_schema(self._reader().load(dbtable=table), schema)
        bounds_query = f"SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        df = self._reader().load(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self._settings.connections,
        )
        return _cast_to_schema(df, schema)


class SqliteDatabase:
    """SQLite backend for trying the jobs without a server. All executors need the file's path."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        location = urlparse(settings.url.removeprefix("sqlite:"))
        if location.scheme not in ("", "file"):
            raise ValueError(
                f"SQLite needs a mounted file system, not {location.scheme}"
            )
        self._spark = spark
        self._file = location.path
        self._connections = settings.connections
        FileSystem(spark, f"file:{self._file}").make_folder(f"file:{self._file}/..")

    def _connect(self) -> closing[sqlite3.Connection]:
        return closing(sqlite3.connect(self._file, timeout=_LOCK_WAIT_SECONDS))

    def _ask(self, query: str, *parameters: object) -> object:
        with self._connect() as connection:
            return connection.execute(query, parameters).fetchone()[0]

    def has_table(self, table: str) -> bool:
        return self._ask("SELECT COUNT(*) FROM sqlite_master WHERE name = ?", table) > 0

    def column_type(self, data_type: DataType) -> str:
        return _to_sql_type(STRING if isinstance(data_type, DecimalType) else data_type)

    def integer_bits(self, table: str) -> dict[str, int]:
        """Return the declared bit widths. SQLite ignores them, but downstream readers may not."""
        with self._connect() as connection:
            query = "SELECT lower(name), upper(type) FROM pragma_table_info(?)"
            declared_types = connection.execute(query, [table]).fetchall()
        widths = (
            (name, _DECLARED_INTEGER_BITS.get(sql_type))
            for name, sql_type in declared_types
        )
        return {name: bits for name, bits in widths if bits}

    def merging(self, merge: MergeStatement) -> list[str]:
        return [
            f"UPDATE {merge.table} AS held SET {merge.assignments()} "
            f"FROM {merge.source} fresh WHERE {merge.same_key}",
            f"INSERT INTO {merge.table} ({', '.join(merge.inserts)}) "
            f"SELECT {', '.join(merge.inserts.values())} FROM {merge.source} fresh "
            f"LEFT JOIN {merge.table} held ON {merge.same_key} WHERE held.rowid IS NULL",
        ]

    def execute(self, *statements: str) -> None:
        with self._connect() as connection, connection:
            for statement in ("BEGIN IMMEDIATE", *statements):
                connection.execute(statement)

    def load(self, df: DataFrame, table: str) -> None:
        db_path = self._file
        placeholders = ", ".join("?" * len(df.columns))
        statement = (
            f"INSERT INTO {table} ({', '.join(df.columns)}) VALUES ({placeholders})"
        )

        def insert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(
                sqlite3.connect(db_path, timeout=_LOCK_WAIT_SECONDS)
            ) as connection:
                for batch in batches:
                    with connection:
                        connection.executemany(
                            statement, zip(*batch.to_pydict().values())
                        )
            return iter(())

        timestamp_columns = [
            field.name for field in df.schema if field.dataType == TIMESTAMP
        ]
        formatted_df = df.withColumns(
            {name: _format_utc_timestamp(col(name)) for name in timestamp_columns}
        )
        sqlite_df = _cast_to_schema(
            formatted_df, _to_sqlite_schema(df.schema)
        ).coalesce(self._connections)
        sqlite_df.mapInArrow(insert_batches, sqlite_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def read(
        self, table: str, schema: StructType, partition_column: str | None
    ) -> DataFrame:
        db_path = self._file
        sqlite_schema = _to_sqlite_schema(schema)
        arrow_schema = to_arrow_schema(sqlite_schema)
        statement = f"SELECT {', '.join(schema.names)} FROM {table} WHERE rowid > ? AND rowid <= ?"

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(
                sqlite3.connect(db_path, timeout=_LOCK_WAIT_SECONDS)
            ) as connection:
                for start in (
                    rowid for batch in batches for rowid in batch["id"].to_pylist()
                ):
                    rows = connection.execute(
                        statement, (start, start + _BATCH_ROWS)
                    ).fetchall()
                    if rows:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        max_rowid = self._ask(f"SELECT COALESCE(MAX(rowid), 0) FROM {table}")
        num_partitions = min(self._connections, max_rowid // _BATCH_ROWS + 1)
        batch_starts = self._spark.range(0, max_rowid, _BATCH_ROWS, num_partitions)
        return _cast_to_schema(
            batch_starts.mapInArrow(fetch_batches, sqlite_schema), schema
        )


def _to_sql_type(data_type: DataType) -> str:
    return _SQL_TYPES.get(data_type, data_type.simpleString().upper())


def _to_sqlite_schema(schema: StructType) -> StructType:
    """Map dates, timestamps and decimals to strings, since SQLite has no exact type for them."""

    def to_storage_type(data_type: DataType) -> DataType:
        return (
            STRING
            if data_type in (DATE, TIMESTAMP) or isinstance(data_type, DecimalType)
            else data_type
        )

    return build_schema(
        **{field.name: to_storage_type(field.dataType) for field in schema}
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return concat(utc_timestamp.cast("string"), lit("Z"))


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def connect(spark: SparkSession, settings: DatabaseSettings) -> Database:
    """Return the database backend for a `jdbc:` or `sqlite:` URL."""
    if settings.url.startswith("jdbc:"):
        return JdbcDatabase(spark, settings)
    if settings.url.startswith("sqlite:"):
        return SqliteDatabase(spark, settings)
    raise ValueError("a database address must start with jdbc: or sqlite:")
