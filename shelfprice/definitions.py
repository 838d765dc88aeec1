"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each ``.sql`` file sits next to the code whose result it defines. It favours clarity over
scalability, and the tests validate the Spark jobs against it. A ``-- uses: a, b`` line declares
the other definitions it reads as tables. An ``{a}`` placeholder expands to a full definition,
which lets a statement run it on different input.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables for the named definition."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_definition_sql(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
