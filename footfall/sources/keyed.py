"""Database tables that support upserts by key, including the daily report tables.

Executors load the rows into a staging table in parallel, using bound parameters. One transaction
then updates existing keys and inserts new ones. A task retry can only create duplicates in the
staging table, where they are harmless, and each run becomes visible to readers atomically.
The target table does not need a unique constraint.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from footfall.functions.logic import any_of, all_not_null
from footfall.operators.joins import join_null_safe
from footfall.schemas import INT, LONG, SUMMARY_RECORD_TYPE, STRING, Report
from footfall.session import cached
from footfall.sources.database import Database, MergeStatement
from footfall.sources.partitioned import PartitionedTable


class KeyedTable:
    """A table with arbitrary columns, upserted on `keys` and created with `schema` if missing.

    List the most selective key first: a write only touches that key's range in the incoming rows.
    String keys may be `nullable`. Null strings are staged as empty strings with a null flag, so the
    merge is a plain equi-join, which every database can run with an index or a hash join.
    """

    def __init__(
        self,
        database: Database,
        table: str,
        schema: StructType,
        keys: Sequence[str],
        nullable: Collection[str] = (),
    ):
        self.database = database
        self.table = table
        self.schema = schema
        self.keys = list(keys)
        self._nullable = nullable

    def read(self) -> DataFrame:
        self.create_if_missing()
        integer_keys = (
            key for key in self.keys if self.schema[key].dataType in (INT, LONG)
        )
        return self.database.read(self.table, self.schema, next(integer_keys, None))

    def create_if_missing(self) -> None:
        if not self.database.has_table(self.table):
            index_name = f"{self.table.rpartition('.')[2]}_key"
            self.database.execute(
                self._creating(self.table, self.schema),
                f"CREATE INDEX {index_name} ON {self.table} ({', '.join(self.keys)})",
            )

    def upsert(
        self,
        df: DataFrame,
        value_columns: Sequence[str],
        pre_statements: Sequence[str] = (),
    ) -> int:
        """Update `value_columns` in all matching rows, insert new keys, and return the key count.

        `df` must have one row per key. `pre_statements` run before the merge, in the same
        transaction.
        """
        self.create_if_missing()
        flagged_columns = [
            *self._nullable,
            *(name for name in value_columns if df.schema[name].dataType == STRING),
        ]
        null_flags = [
            isnull(name).cast("int").alias(f"no_{name}") for name in flagged_columns
        ]
        staged_df = df.select(*self.keys, *value_columns, *null_flags).fillna(
            "", flagged_columns
        )
        # Counting first materializes the cache on all executors, not in the few writer tasks.
        with cached(staged_df):
            row_count, valid_count = staged_df.select(
                count("*"), count_if(all_not_null(self.keys))
            ).first()
            if valid_count < row_count:
                raise ValueError(
                    f"{row_count - valid_count} rows for {self.table} have a null key"
                )
            with self._staging(staged_df.schema) as load_table, self._staging(
                staged_df.schema
            ) as source_table:
                self.database.load(staged_df, load_table)
                self.database.execute(
                    f"INSERT INTO {source_table} SELECT DISTINCT * FROM {load_table}",
                    *pre_statements,
                    *self.database.merging(
                        self._merge(source_table, value_columns, flagged_columns)
                    ),
                )
        return row_count

    def _creating(self, table: str, schema: StructType) -> str:
        columns = (
            f"{field.name} {self.database.column_type(field.dataType)}"
            for field in schema
        )
        return f"CREATE TABLE {table} ({', '.join(columns)})"

    @contextmanager
    def _staging(self, schema: StructType) -> Iterator[str]:
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        self.database.execute(self._creating(staging_table, schema))
        try:
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")

    def _merge(
        self,
        source_table: str,
        value_columns: Sequence[str],
        flagged_columns: Sequence[str],
    ) -> MergeStatement:
        inserts = {name: f"fresh.{name}" for name in [*self.keys, *value_columns]}
        inserts |= {
            name: f"CASE WHEN fresh.no_{name} = 0 THEN fresh.{name} END"
            for name in flagged_columns
        }
        updates = {name: inserts[name] for name in value_columns}
        target_exprs = {key: f"held.{key}" for key in self.keys}
        for key in self._nullable:
            target_exprs[key] = f"COALESCE(held.{key}, '')"
            target_exprs[f"no_{key}"] = (
                f"CASE WHEN held.{key} IS NULL THEN 1 ELSE 0 END"
            )
        lower_bound, upper_bound = (
            f"(SELECT {aggregate}(spanned.{self.keys[0]}) FROM {source_table} spanned)"
            for aggregate in ("MIN", "MAX")
        )
        conditions = [
            f"fresh.{column} = {expr}" for column, expr in target_exprs.items()
        ]
        range_condition = (
            f"{target_exprs[self.keys[0]]} BETWEEN {lower_bound} AND {upper_bound}"
        )
        return MergeStatement(
            self.table,
            source_table,
            " AND ".join([*conditions, range_condition]),
            updates,
            inserts,
        )


class DatabaseReport:
    """A report's database table, used as is if it exists and created otherwise.

    A measure that overflows its column would fail the whole transaction, so its row is quarantined
    in the `oversized` table until the same key is written with in-range values.
    """

    def __init__(
        self,
        database: Database,
        table: str,
        report: Report,
        oversized: PartitionedTable,
    ):
        leading_keys = ["traffic_date", "site_id"]
        keys = leading_keys + [key for key in report.keys if key not in leading_keys]
        nullable = [key for key in keys if key not in report.required_keys]
        self.rows = KeyedTable(database, table, report.schema, keys, nullable)
        self.database = database
        self.report = report
        self.oversized = oversized

    def read(self) -> DataFrame:
        return self.rows.read()

    def upsert(self, report_df: DataFrame) -> int:
        """Upsert the report rows by key and return the number of keys written."""
        return self._write(report_df)

    def replace_dates(self, report_df: DataFrame, first: dt.date, last: dt.date) -> int:
        """Replace all rows dated `first` through `last` and return the number of rows written."""
        date_filter = (
            f"traffic_date BETWEEN '{first.isoformat()}' AND '{last.isoformat()}'"
        )
        return self._write(
            report_df, f"DELETE FROM {self.rows.table} WHERE {date_filter}"
        )

    def _write(self, report_df: DataFrame, *pre_statements: str) -> int:
        self.rows.create_if_missing()
        widths = self.database.integer_bits(self.rows.table)
        overflow_conditions = [
            ~col(name).between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
            for name, bits in widths.items()
            if name in self.report.measures and bits < 64
        ]
        summary_df = report_df.withColumn("record_type_id", lit(SUMMARY_RECORD_TYPE))
        value_columns = [*self.report.measures, "record_type_id"]
        if not overflow_conditions:
            return self.rows.upsert(summary_df, value_columns, pre_statements)
        reason = when(any_of(overflow_conditions), "out_of_range")
        with cached(summary_df.withColumn("reason", reason)) as checked_df:
            self._set_aside(checked_df)
            return self.rows.upsert(
                checked_df.where(isnull("reason")), value_columns, pre_statements
            )

    def _set_aside(self, checked_df: DataFrame) -> None:
        version = self.oversized.finish_rewrites()
        existing_df = self.oversized.read(
            checked_df.select("traffic_date").distinct().collect()
        )
        unmatched_df = join_null_safe(
            existing_df, checked_df, self.report.keys, "left_anti"
        )
        quarantined_df = unmatched_df.union(
            checked_df.where(isnotnull("reason")).select(*unmatched_df.columns)
        )
        self.oversized.replace(existing_df.inputFiles(), quarantined_df, version)
