"""Reference SQL for each query, used to cross-check results on a second engine (DuckDB).

Each package keeps ``sql/<query>.sql`` next to its code. A statement references source tables and
other queries by name; ``definition`` inlines those queries as CTEs. A ``{{name}}`` placeholder
expands to a query's full definition, so a statement can evaluate it against modified sources.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_statement_names() -> list[str]:
    return list(_load_statements())


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    direct_deps = [
        ref
        for ref in _RELATION_PATTERN.findall(_load_statements()[name])
        if ref in _load_statements()
    ]
    transitive_deps = [
        dep for ref in dict.fromkeys(direct_deps) for dep in resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*transitive_deps, name]))


def render_statement(name: str) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({definition(match[1])})", _load_statements()[name]
    )


def definition(name: str) -> str:
    """Build a self-contained SQL statement that depends only on the source tables."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{render_statement(dep)})"
        for dep in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
