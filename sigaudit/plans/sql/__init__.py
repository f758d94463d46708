"""Reference SQL for the runnable jobs, written for DuckDB.

Each ``<name>.sql`` states, over views named after the warehouse tables and
with the same default parameters as :mod:`sigaudit.plans.defaults`, what the
job of the same name returns.  The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL text; ``{other}`` placeholders expand to another file's query."""
    text = _raw(name)
    for other in reference_sql_names():
        marker = "{" + other + "}"
        if marker in text:
            body = "\n".join(l for l in reference_sql(other).splitlines() if not l.startswith("--"))
            text = text.replace(marker, body)
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
