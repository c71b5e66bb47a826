"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark plans.

Each statement is stored in the `sql` folder of its query's package. They implement the business
rules literally (day-by-day recursion, OR joins, all-pairs joins) and are only suitable for small data.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\(\{([a-z][a-z0-9_]*)\}\)")


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql`, prepending the dependencies listed in its `-- uses:` line as CTEs.

    A `({other})` placeholder is replaced with an inline copy of that statement and its dependencies,
    so that it can run against different input tables.
    """
    sql_paths = {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_paths[cte_name].read_text(encoding="utf-8")
            for dependency_list in _USES_PATTERN.findall(sql):
                for dependency in dependency_list.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = _SUBQUERY_PATTERN.sub(
                lambda match: f"({load_sql(match[1], *extra_dirs)})", sql
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {cte_definitions}\nSELECT * FROM {name}"
