"""Shared column expressions for processing document text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_REGEX = r"[^\x20\x09-\x0D]+"


def null_to_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # `lower` is several times faster, but would also change non-ASCII letters.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_REGEX), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
