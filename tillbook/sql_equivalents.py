"""DuckDB SQL equivalents of the queries, used as reference implementations in tests.

Each statement is a file in the ``sql`` directory next to its query. A ``-- uses: a, b`` line declares
its dependencies: the other statements that it references as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql_equivalents(*extra_dirs: Path) -> dict[str, str]:
    """Load all statements by name, inlining dependencies as CTEs so each needs only the raw tables."""
    sql_files = (
        path
        for directory in (SQL_DIR, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text("utf-8") for path in sql_files}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        dependencies = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.MULTILINE)),
        )
        graph = {name: dependencies}
        for dependency in dependencies:
            graph |= build_dependency_graph(dependency)
        return graph

    def build_query(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
