"""Reference implementations of the reports in plain DuckDB SQL, used as test oracles.

Each file contains one query over the input tables and is named after its result. The queries
favour clarity over scalability. A directive such as ``-- uses: yearly_rent, yearly_rate`` declares
the other files that a query reads as tables.
"""

from pathlib import Path

FOLDER = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_sql(name: str, sql_dir: Path = FOLDER) -> str:
    """Load the query in ``<sql_dir>/<name>.sql``, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = sql_dir / f"{cte_name}.sql"
        query = (path if path.exists() else FOLDER / path.name).read_text(
            encoding="utf-8"
        )
        for line in query.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, query)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
