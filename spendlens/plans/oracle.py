"""DuckDB statements of what some queries return, for cross-checking.

Each ``<query>.sql`` file beside the operators holds one statement over views
named after the tables; ``{start}``-style fields take the job defaults.
"""

from __future__ import annotations

from pathlib import Path

from spendlens.plans import jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"

PARAMS = {"start": jobs.START, "end": jobs.END, "as_of": jobs.AS_OF, "history_start": jobs.HISTORY_START}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL with the default parameters filled in."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        out[path.stem] = path.read_text().format(**PARAMS)
    return out
