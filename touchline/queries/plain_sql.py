"""Reference implementations of the queries in DuckDB SQL, sharing no logic with the Spark jobs.

``sql/<query>.sql`` defines a query's expected result over views named after the exported tables. Tests
compare it with the Spark output. A file may select from any other by name and use four kinds of macro:

- ``json_integer(column, '$.path')`` and the other JSON macros below extract values;
- ``hashed_key(a, b)`` builds a surrogate key;
- ``afresh(name)`` re-evaluates a file against tables shadowed by a ``WITH`` clause;
- ``over_marts(name)`` does the same against shadowed marts.
"""

import re
from collections.abc import Collection
from pathlib import Path

from touchline.functions.keys import NULL_PLACEHOLDER
from touchline.schemas import MARTS

_SQL_DIR = Path(__file__).parent / "sql"

_JSON_STRING_TEMPLATE = "json_extract_string({json}, {path})"
_DATE_PATTERN = r"\d{{4}}-\d\d-\d\d"
_JSON_MACROS = {
    "json_integer": f"try_cast(regexp_extract({_JSON_STRING_TEMPLATE}, '^-?[0-9]+$') AS BIGINT)",
    "json_text": f"CASE WHEN json_type({{json}}, {{path}}) NOT IN ('OBJECT', 'ARRAY') THEN {_JSON_STRING_TEMPLATE} END",
    "json_date": f"try_cast(regexp_extract({_JSON_STRING_TEMPLATE}, '^{_DATE_PATTERN}$') AS DATE)",
    "json_time": rf"try_cast(regexp_extract({_JSON_STRING_TEMPLATE}, '^({_DATE_PATTERN}T([01]\d|2[0-3]):\d\d:\d\d)Z$', 1) AS TIMESTAMP)",
    "json_year": rf"try_cast(regexp_extract({_JSON_STRING_TEMPLATE}, '^\d{{{{4}}}}') AS BIGINT)",
    "json_items": "json_extract({json}, {path} || '[*]')",
    "json_at": "json_extract({json}, {path})",
    "json_sorted": "json_normalize(coalesce(json_extract({json}, {path}), 'null'))",
}


def exists(query: str) -> bool:
    """Return whether a query has reference SQL. Approximate queries and trained models have none."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def statement(query: str, existing_tables: Collection[str] = ()) -> str:
    """Render a query as one SQL statement, with a CTE for each dependency not in ``existing_tables``."""
    sql_files = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = sql_files[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if (
                dependency in sql_files
                and dependency not in ctes
                and dependency not in existing_tables
            ):
                add_cte(dependency)
        sql = re.sub(
            rf"({'|'.join(_JSON_MACROS)})\(([\w.]+), ('[^']*')\)",
            _expand_json_macro,
            sql,
        )
        sql = re.sub(r"hashed_key\(([^)]+)\)", _expand_hash_key_macro, sql)
        sql = re.sub(
            r"over_marts\((\w+)\)", lambda call: f"({statement(call[1], MARTS)})", sql
        )
        ctes[name] = re.sub(
            r"afresh\((\w+)\)", lambda call: f"({statement(call[1])})", sql
        )

    add_cte(query)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM {query}"
    )


def _expand_json_macro(call: re.Match) -> str:
    macro_name, column, path = call.groups()
    return _JSON_MACROS[macro_name].format(
        json=f"try_cast({column} AS JSON)", path=path
    )


def _expand_hash_key_macro(call: re.Match) -> str:
    key_exprs = (
        f"coalesce({column}::VARCHAR, '{NULL_PLACEHOLDER}')"
        for column in call[1].split(", ")
    )
    return "md5(" + " || '-' || ".join(key_exprs) + ")"
