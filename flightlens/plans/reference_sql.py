"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect) what one job
returns, over views named like the input tables. Queries that read the
flight messages use the shared views of ``sql/shared_views.sql``: messages
parsed by the same documented rules, complete legs and cleaned requests.
The trip queries are written as brute-force all-pairs joins, the opposite of
the best-leg-first plan the jobs use, so the two check each other.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "shared_views"
# Queries that read only their own table and do not use the shared views.
_STANDALONE = {
    "clean_ontime_records",
    "raw_record_rejects",
    "publish_flight_messages",
    "compact_result_writes",
    "lookup_results_by_origin",
}


def _text(name: str) -> str:
    return resources.files("flightlens.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("flightlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != _SHARED)


def reference_sql(name: str) -> str:
    """The complete reference statement of one job."""
    body = _text(name).strip()
    if name in _STANDALONE:
        return body
    shared = "\n".join(line for line in _text(_SHARED).splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH"):
        return shared + ",\n" + body[4:].lstrip()
    return shared + "\n" + body
