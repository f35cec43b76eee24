"""SQL statements that state what the batch jobs return, for cross-checking.

Each ``sql/<job>.sql`` file is written for DuckDB over the landed tables
registered as views under their own names.  The test suite runs them next to
the Spark jobs and compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Statements that state only some columns of a job's result: the verdict of
# each request, but not the free-form wording of its reject reason.
PARTIAL = {"payload_verdicts": "validate_payloads"}


def _read_all() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job whose whole result it states."""
    return {k: v for k, v in _read_all().items() if k not in PARTIAL}


def partial_statements() -> dict[str, tuple[str, str]]:
    """Statement name to (job name, SQL) for statements of some columns."""
    every = _read_all()
    return {k: (job, every[k]) for k, job in PARTIAL.items()}
