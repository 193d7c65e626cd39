"""Reference SQL (DuckDB dialect) for the queries whose result is fully determined.

Each query is a plain SQL statement over the source tables registered as views under
their own names. The statements are built from shared common table expressions and
are written independently of the Spark code: minutes come from a range join against a
1,440-row minute-of-day spine, report levels are four separate GROUP BYs, and rounding
is done in exact integer arithmetic. Tests compare every job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, read from the ``sql`` folder beside this module.

    Files whose name starts with ``_`` hold shared common table expressions; a line
    ``-- @name`` in a statement is replaced by the file ``_name.sql``.
    """
    return {f.stem: expand_fragments(f.read_text()) for f in sorted(_DIR.glob("*.sql"))
            if not f.stem.startswith("_")}


def expand_fragments(body: str) -> str:
    """Replace each ``-- @name`` line by the shared fragment ``_name.sql``."""
    for f in _DIR.glob("_*.sql"):
        body = body.replace(f"-- @{f.stem[1:]}\n", f.read_text().rstrip() + "\n")
    return body
