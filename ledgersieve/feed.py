"""Key resolution and version ordering for the rows of a feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from ledgersieve.functions.columns import column
from ledgersieve.functions.paths import FILENAME, SOURCE_DATE, delivery_date

log = logging.getLogger(__name__)

# The default key column, and the fallbacks tried in order when the requested key is missing.
DEFAULT_KEY = "transaction_id"
FALLBACK_KEYS = ("entry_id", "transaction_id")


def resolve_key(
    columns: Sequence[str],
    requested: str = DEFAULT_KEY,
    fallbacks: Sequence[str] = FALLBACK_KEYS,
) -> str:
    """Select the key from ``columns`` by exact name, logging a warning if a fallback is used."""
    key = next((name for name in (requested, *fallbacks) if name in columns), None)
    if key is None:
        raise ValueError(
            f"None of these columns can serve as the key: {sorted(columns)}"
        )
    if key != requested:
        log.warning(
            "There is no column %r; rows are keyed by %r instead.", requested, key
        )
    return key


@dataclass(frozen=True)
class Feed:
    """Column roles for a feed. Columns without a role are payload.

    Attributes:
        key: The record key. Values may be duplicated or null.
        line: Optional line number column. With ``filename`` it uniquely identifies a row.
        tie_break: Payload columns that order versions delivered on the same date.
        ignored: Columns that may differ between exact duplicates, such as an extraction timestamp.
    """

    key: str
    line: str | None = None
    tie_break: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()

    @property
    def locator(self) -> list[Column]:
        """The source filename column and, if configured, the line number column."""
        return [column(name) for name in (FILENAME, self.line) if name]

    def require_line(self) -> str:
        """Return the line column, needed to distinguish rows within a file. Raise if it is unset."""
        if self.line is None:
            raise ValueError(
                "This needs each row's position in its file; set Feed.line."
            )
        return self.line

    def payload(self, df: DataFrame) -> StructType:
        """Return the schema of the payload columns, in table order."""
        excluded = {self.key, self.line, FILENAME, SOURCE_DATE, *self.ignored}
        return StructType([field for field in df.schema if field.name not in excluded])

    def recency(self) -> list[Column]:
        """Return sort keys whose maximum is the latest version. Undated rows sort lowest."""
        return [delivery_date(), *map(column, self.tie_break), *self.locator]

    def seniority(self) -> Column:
        """Return a sort key whose minimum is the earliest version. Undated rows sort highest."""
        date, *tie_breakers = self.recency()
        return struct(date.isNull(), date.alias("_date"), *tie_breakers)
