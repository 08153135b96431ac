"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

Each ``NAME.sql`` is stored next to the job of that name. The statements favour readability over
speed: they document what a job returns, and the tests compare the two. Dependencies between
statements are declared with two comment directives::

    -- uses: a, b        the statements a and b can be queried like tables
    -- taking: c as d    substitute c wherever those dependencies use the statement d
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_TAKING_PATTERN = re.compile(r"^-- taking: (\w+) as (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _parts(name: str, overrides: Mapping[str, str]) -> dict[str, str]:
    """Return the named statement and its transitive dependencies, in dependency order."""
    if name in overrides:
        return {name: load(overrides[name])}
    statement = _load_statements()[name]
    dependencies = {}
    for line in _USES_PATTERN.findall(statement):
        for dependency in line.split(", "):
            dependencies |= _parts(dependency, overrides)
    return dependencies | {name: statement}


def exists(name: str) -> bool:
    """Return whether the named statement exists; estimates and open models have none."""
    return name in _load_statements()


def load(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    overrides = {
        alias: source
        for source, alias in _TAKING_PATTERN.findall(_load_statements()[name])
    }
    ctes = (
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _parts(name, overrides).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
