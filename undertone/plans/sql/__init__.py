"""Reference implementations of the jobs in plain DuckDB SQL over the same tables. Tests compare the results.

The statements share none of the jobs' techniques and are only suitable for small datasets. A ``$name`` placeholder
expands to the statement in ``name.sql`` or ``parts/name.sql``. Fragments in ``parts`` resolve relations such as
``cleaned`` or ``lexicon`` from the enclosing statement, which may define its own. Timestamps are in UTC.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL for a job or fragment, with all placeholders expanded."""
    job_path = _FOLDER / f"{name}.sql"
    return expand_placeholders(
        (
            job_path if job_path.is_file() else _FOLDER / "parts" / f"{name}.sql"
        ).read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder in ``sql`` with its subquery."""
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_statement(match[1])})", sql)
