"""Reference implementations of the jobs in DuckDB SQL over the four input tables. Tests compare the jobs against them.

The queries use full windows, self-joins and full-text ``DISTINCT``, and share none of the jobs' optimisations.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
# CTEs in shared/ that a statement may reference, in dependency order: each may reference earlier ones.
_SHARED_RELATIONS = (
    "file_records",
    "read_records",
    "text_pings",
    "loose_pings",
    "tidy_pings",
    "journey_pings",
    "stop_sequence",
    "mixed_departures",
    "own_departures",
    "stop_sites",
    "measured_days",
    "dated_archives",
    "series_points",
    "labelled_days",
    "differenced_points",
    "autocorrelations",
    "partial_autocorrelations",
)


def load_statement(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load ``<name>.sql`` and prepend the shared CTEs it depends on."""
    query = (sql_dir / f"{name}.sql").read_text()
    ctes = []
    for relation in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{relation}\b", query + "".join(ctes)):
            ctes.insert(
                0,
                f"{relation} AS (\n{(_SQL_DIR / 'shared' / f'{relation}.sql').read_text()})",
            )
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))
