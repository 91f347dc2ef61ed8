"""Reference implementations of the exact queries, in plain DuckDB SQL over the source tables.

The statements live in the `sql` directory next to each query's code. They favor simplicity over
scalability, and the tests compare the Spark jobs against them. A `-- uses: a, b` line declares the other
statements that a statement reads as tables.
"""

import re
from importlib.resources import files

# SQL macros for parsing and normalizing text. Each takes one column name.
_NUMBER_PATTERN = r"[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*"
SQL_MACROS = {
    "number": f"if(regexp_full_match(@, '{_NUMBER_PATTERN}') AND isfinite(try_cast(@ AS DOUBLE)), @, NULL)::DOUBLE",
    "whole_number": r"try_cast(regexp_extract(@, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)",
    "is_amount": r"coalesce(regexp_full_match(@, '[0-9]+(\.[0-9]+)?'), false)",
    "tidied": "nullif(upper(regexp_replace(trim(@, ' '), ' +', ' ', 'g')), '')",
}


def build_definition_sql(name: str) -> str:
    """Build the SQL for the named definition, including its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_definitions(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    return bool(_find_definition_files(name))


def _find_definition_files(name: str) -> list:
    candidates = (
        package / "sql" / f"{name}.sql" for package in files(__package__).iterdir()
    )
    return [file for file in candidates if file.is_file()]


def _collect_definitions(name: str, sql_by_name: dict[str, str]) -> None:
    (file,) = _find_definition_files(name)
    sql = file.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_definitions(dependency, sql_by_name)
    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    sql_by_name[name] = re.sub(
        macro_pattern, lambda match: SQL_MACROS[match[1]].replace("@", match[2]), sql
    )
