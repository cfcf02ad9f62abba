"""Column expressions that extract delivery metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

# The two provenance columns of delivered rows, and the regex for a date in a path.
FILENAME = "filename"
SOURCE_DATE = "source_date"
DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def source_date(path: Column | str = FILENAME, pattern: str = DATE_PATTERN) -> Column:
    """Extract the first date match in ``path`` without validating it, or ``''`` if there is none."""
    return regexp_extract(path, pattern, 1)


def with_source_date(df: DataFrame) -> DataFrame:
    """Derive ``source_date`` from the filename, unless the reader has already added it."""
    return (
        df if SOURCE_DATE in df.columns else df.withColumn(SOURCE_DATE, source_date())
    )


def delivery_date() -> Column:
    """Parse ``source_date`` as a date, returning null if it is missing or invalid."""
    # Reject year 0, which Spark accepts although it is not a valid calendar year.
    return expr(f"try_to_date(replace({SOURCE_DATE}, '0000-', '?'))")


def path_sort_key(path: Column | str = FILENAME) -> Column:
    """Return a key that sorts paths by segment, so that ``a/z`` comes before ``a+late/b``."""
    return split(path, "/")


def parent_folder(path: Column | str = FILENAME) -> Column:
    """Return the name of the file's parent folder, or ``''`` for a top-level file."""
    return substring_index(substring_index(concat(lit("/"), path), "/", -2), "/", 1)


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded URI, preserving ``+``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)
