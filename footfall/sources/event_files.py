"""Reader for Parquet event files that use either canonical column names or JSON field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from footfall.schemas import PAYLOAD_FIELDS, build_schema
from footfall.sources.files import read_parquet

_JSON_NAMES = {
    column: field for column, field in PAYLOAD_FIELDS.items() if column != field
}


def read_events(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read event files and normalize their column names to match `schema`.

    Each column is read under both names. A file has only one, and the missing one costs no I/O.
    """
    alias_types = {
        field: schema[column].dataType for column, field in _JSON_NAMES.items()
    }
    df = read_parquet(spark, paths, build_schema(schema, **alias_types), **options)
    coalesced_columns = {
        column: coalesce(column, field) for column, field in _JSON_NAMES.items()
    }
    return df.withColumns(coalesced_columns).select(*schema.names)
