"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark jobs.

Each package keeps its definitions in a `sql` directory, one file per relation. They favour readability
over scalability. A `-- uses: a, b` directive makes other files available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_relations(package: str) -> list[str]:
    """List the relations that a package defines in SQL."""
    return [
        name for name, path in _SQL_FILES.items() if path.parent.parent.name == package
    ]


def build_relation_sql(name: str, **overrides: str) -> str:
    """Build a single query for a relation over the input tables. `overrides` replace its SQL files by name."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = overrides.get(relation) or _SQL_FILES[relation].read_text(
            encoding="utf-8"
        )
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{sql})" for relation, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
