"""Reference SQL for cross-checking query results against a second engine.

Each query's spec is ``sql/<query>.sql`` next to its code, written for DuckDB against the input tables.
A ``{{name}}`` placeholder references the result of another spec.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SPEC_REFERENCE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql_spec(name: str) -> bool:
    return name in _SQL_FILES


def sql_spec(name: str) -> str:
    """Return the SQL for the named spec, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_spec(spec_name: str) -> str:
        if spec_name not in ctes:
            ctes[spec_name] = _SPEC_REFERENCE_PATTERN.sub(
                lambda match: resolve_spec(match[1]),
                _SQL_FILES[spec_name].read_text(encoding="utf-8"),
            )
        return f"spec_{spec_name}"

    final_cte = resolve_spec(name)
    definitions = ",\n".join(
        f"spec_{spec_name} AS (\n{sql})" for spec_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"
