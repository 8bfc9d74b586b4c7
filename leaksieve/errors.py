"""Custom exceptions raised by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataError(RuntimeError):
    """Raised when a job encounters invalid data in strict mode."""


class OutOfCredit(RuntimeError):
    """Raised when a hosted model rejects calls because the account is out of credit."""


def require_empty(invalid_df: DataFrame, description: str) -> None:
    """Raise ``DataError`` if ``invalid_df`` has rows. The message includes the row count, never row data."""
    count = invalid_df.count()
    if count:
        raise DataError(f"{description}: {count}")
