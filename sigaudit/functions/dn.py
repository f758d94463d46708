"""Splitting X.509 distinguished names into common name, organization, country.

Two rules exist because the two loaders read names differently:

* file rule: split on commas, trim the parts, keep ``key=value`` parts, keys
  ignore case and the last repeated key wins; defaults ``Unknown``,
  ``Personal`` and ``ID``;
* gateway rule: for ``CN``, ``O`` and ``C`` (case matters) the first part
  starting with exactly that key, its value trimmed up to the next comma;
  default ``Unknown``.  ``DC=`` never counts as ``C=``.

Escaped commas are not handled by either rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigaudit.functions.text import regex_trim

FILE_DEFAULTS = {"CN": "Unknown", "O": "Personal", "C": "ID"}
GATEWAY_DEFAULT = "Unknown"


def file_rule(dn: Column, key: str) -> Column:
    """Value of ``key`` by the file rule (NULL DN or ``None`` gives the default)."""
    parts = F.transform(F.split(F.coalesce(dn, F.lit("")), ","), lambda p: regex_trim(p))
    with_eq = F.filter(parts, lambda p: p.contains("="))
    matching = F.filter(with_eq, lambda p: F.upper(regex_trim(F.substring_index(p, "=", 1))) == key)
    last = F.element_at(matching, -1)
    value = regex_trim(F.substring(last, F.instr(last, "=") + 1, 1 << 30))
    return F.when(F.size(matching) > 0, value).otherwise(F.lit(FILE_DEFAULTS[key]))


def gateway_rule(dn: Column, key: str, default: str = GATEWAY_DEFAULT) -> Column:
    """Value of ``key`` by the gateway rule."""
    pattern = r"(?:^|,)\s*" + key + r"=([^,]+)"
    found = dn.rlike(pattern)
    return F.when(F.coalesce(found, F.lit(False)), regex_trim(F.regexp_extract(dn, pattern, 1))) \
        .otherwise(F.lit(default))
