"""Count and sum helpers. Row counts are the same for raw and pre-aggregated input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import DecimalType

from ledgersieve.functions.columns import column
from ledgersieve.functions.types import MAX_PRECISION

# The number of source rows represented by each pre-aggregated row.
ROW_COUNT_COLUMN = "_tallied_rows"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def count_rows(df: DataFrame) -> Column:
    """Return an aggregate expression that counts the source rows in each group of ``df``."""
    return (
        coalesce_zero(F.sum(ROW_COUNT_COLUMN))
        if ROW_COUNT_COLUMN in df.columns
        else count("*")
    )


def widen_for_sum(df: DataFrame, name: str) -> Column:
    """Return a numeric column, casting decimals to maximum precision to avoid overflow in sums."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, DecimalType):
        return column(name).cast(DecimalType(MAX_PRECISION, data_type.scale))
    return column(name)


def all_dates_window() -> WindowSpec:
    """Return an unpartitioned window, safe at any data volume for tables with one row per date."""
    return Window.partitionBy()
