"""Independent reference queries in DuckDB SQL, used to validate the Spark results.

Each is a file in the ``sql`` directory next to its Spark query. It runs against views of the input
tables and may use the common table expressions (CTEs) in ``plans/sql/_shared.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_expected_sql() -> dict[str, str]:
    """Load the full reference SQL for each deterministic query, keyed by query name."""
    sql_dirs = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")
    files = sorted(path for sql_dir in sql_dirs for path in sql_dir.glob("[!_]*.sql"))
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in files
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    shared_ctes = (_PACKAGE_DIR / "plans" / "sql" / "_shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"
