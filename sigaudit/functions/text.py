"""Small text expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regex_trim(c: Column) -> Column:
    """Trim all leading and trailing whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def first_present(*cols: Column) -> Column:
    """The first argument that is neither NULL nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
