"""URL helpers. Referers are often malformed, so these use string operations, not a URL parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from footfall.functions.text import ascii_lower


def strip_query(url: Column) -> Column:
    """Remove the query string and fragment by truncating `url` at the first `?` or `#`."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` to the next `/ ? # :`; empty if absent."""
    return ascii_lower(regexp_extract(url, "://([^/?#:]*)", 1))


def page_url(host: Column, path: Column) -> Column:
    """Concatenate a request's host and path; return null if either is null or empty."""
    return when((host != "") & (path != ""), concat(host, path))


def referring_page(referer: Column) -> Column:
    """Convert a referer to `page_url` format by removing the HTTP(S) scheme, query and fragment."""
    return strip_query(regexp_replace(referer, r"\Ahttps?://", ""))
