"""Independent reference implementations of the jobs in plain SQL, for DuckDB.

Each file is named for what it computes and reads the source tables as views. A first
line ``-- uses: a, b`` makes other files available to it as common table expressions.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively including its dependencies as CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        dep.strip() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{load_statement(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
