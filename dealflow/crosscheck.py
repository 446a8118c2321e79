"""Reference DuckDB SQL queries for cross-checking job results, written for clarity rather than scale.

Each query lives in a ``sql`` directory next to its job and reads the input tables as views. A
``-- uses: a b`` directive declares its dependencies; ``alias=name`` exposes a dependency under an alias.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("dealflow.jobs", "dealflow.streaming")
_USES_DIRECTIVE = "-- uses:"


def has_sql_query(name: str) -> bool:
    """Return whether a reference query exists for ``name``. Estimates, models and tokens have no SQL equivalent."""
    return _read_sql_file(name) is not None


def build_sql_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as common table expressions (CTEs)."""
    if not has_sql_query(name):
        raise KeyError(f"there is no SQL statement named {name!r}")
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str | None:
    paths = (resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((path.read_text("utf-8") for path in paths if path.is_file()), None)


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add ``name`` and its dependencies to ``ctes`` in topological order. Names with no SQL file are input tables."""
    sql = _read_sql_file(name)
    if sql is None or name in ctes:
        return
    for line in sql.splitlines():
        for dependency in (
            line.removeprefix(_USES_DIRECTIVE).split()
            if line.startswith(_USES_DIRECTIVE)
            else ()
        ):
            alias, _, source = dependency.rpartition("=")
            _collect_dependencies(source, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {source}"
    ctes[name] = sql.rstrip()
