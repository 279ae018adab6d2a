"""Words and lines as column expressions: white space is the space and the controls 9 to 13."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words (null: none)."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE + "+")), F.lit(0)).cast("long")


def word_array(text: Column) -> Column:
    """The words in order (null: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def byte_blocks(data: bytes, limit: int = 2_000_000) -> Iterator[bytes]:
    """``data`` in blocks of about ``limit`` bytes that end at spaces, to bound lists of words."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + limit) + 1 or len(data)
        yield data[start:end]
        start = end
