"""Normalization of string keys."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    char_length,
    coalesce,
    lit,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

PADDING = " \t\r\n"


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only single-byte characters."""
    return octet_length(text) == char_length(text)


def normalize_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization with a pandas UDF, since Spark has no built-in for it."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return normalize(text)


def trim_and_upper(text: Column) -> Column:
    """Trim surrounding whitespace and uppercase ASCII letters only."""
    trimmed = btrim(text, lit(PADDING))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


def normalize_text(text: Column) -> Column:
    """Apply NFKC normalization, convert to uppercase, and collapse and trim whitespace.

    ASCII strings are already in NFKC form, so the Python UDF receives null in their place.
    """
    normalized = coalesce(normalize_nfkc(when(~is_ascii(text), text)), text)
    return trim(regexp_replace(upper(normalized), r"\s+", " "))
