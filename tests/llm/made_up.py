"""Synthetic test documents and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri vo é ün ba de fi go hu ja".split()

# Names of intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = "row place variant bytes score found lines dropped new band key node rank a.b".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    return create_df(spark, rows, **{id_col: pa.int64(), "text": pa.string()})


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null IDs, and duplicate IDs and rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, generate_text("very long", 120_000)),
        (None, generate_text("no id", 40)),
        (None, None),
        (905, generate_text("one of two", 40)),
        (905, generate_text("the other of two", 40)),
        (906, generate_text("twice", 40)),
        (906, generate_text("twice", 40)),
        (-907, "É😀\0 ß"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("kept") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them by repr for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)
