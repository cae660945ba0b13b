"""DuckDB SQL reference implementations of the queries, used to verify results in tests.

Each file holds one statement. Its ``-- uses:`` directive lists the queries it reads as tables.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL queries, including intermediate ones."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a single statement for query ``name`` that depends only on the input tables."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = " ".join(directives).split()
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql(name)), name]
        )
    )
