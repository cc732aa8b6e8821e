"""Reference DuckDB SQL for the queries, used as documentation and for independent validation.

Each definition is in the ``sql`` folder of its query's package and favors clarity over scale. A
``-- uses: a, b`` line declares the definitions it depends on, and a ``${a}`` placeholder inlines a
whole statement so it can be evaluated over different input. All definitions assume the default
settings and that the exports are registered as views under their table names.
"""

import re
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """List all definition names, including those used only as dependencies."""
    return sorted(_find_sql_files())


def render_sql_definition(name: str) -> str:
    """Render a definition as one executable statement, with its dependencies as CTEs."""
    files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(
            cte_name,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: render_sql_definition(match[1]), sql
            ),
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
