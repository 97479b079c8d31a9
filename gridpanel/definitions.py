"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

Each definition is a file in the ``sql`` directory next to its job, and can reference input tables and other
definitions by name. A ``-- a := b`` comment substitutes ``b`` for ``a`` in the definition and all its dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINITION_NAMES = frozenset(_SQL_FILES)

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_REPLACEMENT_PATTERN = re.compile(r"^-- (\w+) := (\w+)$", re.MULTILINE)


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single query over the input tables."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str, **replacements: str) -> str:
    """Recursively inline each definition referenced by the query as a subquery."""
    replacements |= dict(_REPLACEMENT_PATTERN.findall(sql))

    def expand_reference(match: re.Match) -> str:
        keyword, name = match.groups()
        if name in replacements:
            return expand_definitions(f"{keyword} {replacements[name]}")
        if name in _SQL_FILES:
            return f"{keyword} (\n{expand_definitions(_SQL_FILES[name].read_text(encoding='utf-8'), **replacements)})"
        return match.group()

    return _TABLE_REFERENCE_PATTERN.sub(expand_reference, sql)
