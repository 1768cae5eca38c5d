"""Reference implementations of the analyses in DuckDB SQL, used as an independent check of the Spark jobs.

Each file in ``sql`` is one query over a study's tables. A ``-- uses: a, b`` line declares dependencies on
other files, which the query can then reference by name.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def build_query_sql(name: str, *extra_folders: Path) -> str:
    """Build the named query as one statement, with its dependencies as common table expressions."""
    files = {
        path.stem: path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            query = files[cte_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)", query, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = query

    add_cte(name)
    ctes_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
