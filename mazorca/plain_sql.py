"""Single-node reference implementations of the jobs, in DuckDB SQL.

Each package keeps its statements in ``sql/<name>.sql``. They are written for clarity rather than
scale, read the inputs as views of the same names, and are used to validate the Spark jobs. A
``-- uses: a, b`` directive makes other statements available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_WHITE_SPACE_CLASS = r"[\s\x0B\x85\pZ]"
_NUMBER_PATTERN = rf"^{_WHITE_SPACE_CLASS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITE_SPACE_CLASS}*$"
_INTEGER_PATTERN = rf"^{_WHITE_SPACE_CLASS}*([+-]?[0-9]+){_WHITE_SPACE_CLASS}*$"
_PARSE_DOUBLE_SQL = f"TRY_CAST(regexp_extract(replace({{}}, ',', '.'), '{_NUMBER_PATTERN}', 1) AS DOUBLE)"
_PARSE_FINITE_SQL = (
    f"nullif(nullif({_PARSE_DOUBLE_SQL}, 'inf'::DOUBLE), '-inf'::DOUBLE)"
)

# Macros that statements can apply to a column. The argument must not contain parentheses.
_MACROS = {
    "trimmed": f"regexp_replace({{}}, '^{_WHITE_SPACE_CLASS}+|{_WHITE_SPACE_CLASS}+$', '', 'g')",
    "plain_number": _PARSE_FINITE_SQL,
    "grouped_number": _PARSE_FINITE_SQL.format("replace({}, '.', '')"),
    "whole_number": f"TRY_CAST(regexp_extract({{}}, '{_INTEGER_PATTERN}', 1) AS INT)",
    "unquoted": (
        """CASE WHEN regexp_full_match({0}, '"([^"]|"")*"') """
        """THEN replace(({0})[2:-2], '""', '"') ELSE {0} END"""
    ),
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the named SQL file as one self-contained statement."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs and expand macros."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": sql}.items()
    )
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\(([^()]*)\)",
        lambda match: _MACROS[match[1]].format(match[2]),
        f"WITH {ctes}\nSELECT * FROM result",
    )


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for names in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in names.split(", "):
            if name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(body, dependencies)
                dependencies[name] = body
