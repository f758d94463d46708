"""Reading fields of parsed JSON (``VARIANT``) values by key.

Keys may contain spaces or end in a space (``Signer ``), so every path is
written in bracket form.  Empty text counts as absent throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigaudit.functions.text import blank_to_null


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str, dtype: str = "string") -> Column:
    """One field as ``dtype`` (NULL when missing or not convertible)."""
    return F.try_variant_get(v, _path(key), dtype)


def raw_field(v: Column, key: str) -> Column:
    """One field as a ``VARIANT`` (SQL NULL only when the key is missing)."""
    return F.try_variant_get(v, _path(key), "variant")


def has_key(v: Column, key: str) -> Column:
    return raw_field(v, key).isNotNull()


def text(v: Column, key: str) -> Column:
    """A field as text, NULL when missing or empty."""
    return blank_to_null(field(v, key, "string"))


def first_text(v: Column, *keys: str) -> Column:
    """The first of ``keys`` whose value is present and not empty."""
    return F.coalesce(*[text(v, k) for k in keys])


def json_type(v: Column, key: str) -> Column:
    """The JSON type of a field (``BOOLEAN``, ``STRING``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(raw_field(v, key))


def strip_bom(text_col: Column) -> Column:
    """Text without a leading byte-order mark."""
    return F.regexp_replace(text_col, "^\ufeff", "")


def parse_json_text(text_col: Column) -> Column:
    """Parse text as JSON (NULL for invalid JSON or duplicate keys); a
    leading byte-order mark is ignored."""
    return F.try_parse_json(strip_bom(text_col))


def only_objects(parsed: Column) -> Column:
    """Keep a parsed value only when it is one JSON object.

    Apply it to a column that already holds the parsed value (a separate
    projection), so the text is parsed once.
    """
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
