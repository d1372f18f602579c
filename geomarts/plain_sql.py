"""Reference SQL implementations used to validate query results.

Each package keeps them in its `sql` folder, in DuckDB's dialect, over views named after the raw
tables. They are intentionally brute force and only suit small data. A file declares its
dependencies with a `-- uses: name, name` line. The placeholder `{name WITH source AS table}`
expands to the result of another file, with `source` substituted for a raw table.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INPUT_OVERRIDE_PATTERN = re.compile(r"\{(\w+) WITH (\w+) AS (\w+)\}")


def _text(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in ctes:
                _collect_dependencies(_text(name), ctes)
                ctes[name] = _text(name)


def build_statement(name: str) -> str:
    """Build a self-contained statement for a SQL file, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(f"-- uses: {name}", ctes)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )

    def expand_input_override(match: re.Match) -> str:
        query_name, source, table = match.groups()
        return f"(WITH {table} AS (FROM {source}) FROM ({build_statement(query_name)}))"

    return _INPUT_OVERRIDE_PATTERN.sub(
        expand_input_override, f"WITH {clauses}\nSELECT * FROM {name}"
    )
