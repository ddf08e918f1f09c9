"""Reference DuckDB SQL for the reports that have exact results.

The statements serve as short, readable specifications, and the tests compare the Spark output
against them. Each selects from the raw tables or references another statement by its file name.
"""

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies, ready to run on views of the raw tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(sql: str) -> str:
    """Prepend the statements that `sql` depends on as common table expressions."""
    definitions: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(query):
            sql_file = files(__name__) / f"{name}.sql"
            if name not in definitions and sql_file.is_file():
                body = sql_file.read_text(encoding="utf-8")
                collect_dependencies(body)
                definitions[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in definitions.items())
    return f"WITH {ctes}\n{sql}"
