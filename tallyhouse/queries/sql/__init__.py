"""What each query returns, stated plainly in DuckDB's SQL, for tests to compare the query with.

`NAME.sql` is the statement for the query NAME. The tables that several of them build on, such as
`typed_lines`, are defined once in `shared` and put in front where they are used.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Every complete statement, by the name of its query."""
    shared = {
        path.stem: path.read_text("utf-8") for path in _SQL_DIR.glob("shared/*.sql")
    }
    paths = sorted(_SQL_DIR.glob("*.sql"))
    return {path.stem: _prepend_ctes(path.read_text("utf-8"), shared) for path in paths}


def _prepend_ctes(body: str, shared: dict[str, str]) -> str:
    tables = ",\n".join(
        f"{name} AS MATERIALIZED (\n{shared[name]})"
        for name in _resolve_cte_dependencies(body, shared)
    )
    return f"WITH {tables}\nSELECT * FROM (\n{body})" if tables else body


def _resolve_cte_dependencies(body: str, shared: dict[str, str]) -> list[str]:
    """The shared tables that a body reads, each after those that it reads itself."""
    direct = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", body) if name in shared
    ]
    return list(
        dict.fromkeys(
            need
            for name in direct
            for need in [*_resolve_cte_dependencies(shared[name], shared), name]
        )
    )
