"""Stable identities: fingerprints, document IDs and warehouse keys.

Every key is the upper-case SHA-1 hex of a natural key, so any engine that
can hash text reproduces it and reloading the same input gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigaudit.functions.text import blank_to_null


def sha1_upper(text: Column) -> Column:
    return F.upper(F.sha1(text.cast("binary")))


def stable_key(*parts: Column) -> Column:
    """Key of a composite natural key (parts joined by ``|``)."""
    return sha1_upper(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def normalized_fingerprint(supplied: Column) -> Column:
    """A supplied fingerprint without colons, upper case; NULL when empty."""
    return blank_to_null(F.upper(F.regexp_replace(supplied, ":", "")))


def file_fingerprint(supplied: Column, signer: Column, subject: Column, serial: Column) -> Column:
    """File-path signer fingerprint: supplied, else SHA-1 of ``signer|subject|serial``."""
    derived = sha1_upper(F.concat_ws("|", signer, subject, serial))
    return F.coalesce(normalized_fingerprint(supplied), derived)


def file_document_id(path: Column, event_ms: Column) -> Column:
    """``DOC-`` and 16 hex digits of SHA-1 of ``<path without file:>:<epoch ms>``."""
    plain = F.regexp_replace(path, "^file:", "")
    digest = sha1_upper(F.concat(plain, F.lit(":"), event_ms.cast("string")))
    return F.concat(F.lit("DOC-"), F.substring(digest, 1, 16))
