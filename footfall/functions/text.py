"""Parsing and normalization of raw producer strings: ids, case and empty values."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, trim, when


def parse_id(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer ('007' is 7); return null for other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def normalize_campaign_code(code: Column) -> Column:
    """Trim and ASCII-lowercase a campaign code; return null if the result is empty."""
    return empty_to_null(ascii_lower(trim(code)))
