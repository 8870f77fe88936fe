"""Extract typed columns from JSON string columns."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import (
    Field,
    allow_duplicate_keys,
    parse,
    struct_type,
    parse_typed_array,
)


def flatten(rows: DataFrame, /, **fields: Field) -> DataFrame:
    """Add or replace one column per field. The first segment of a field's path is the JSON column name.

    Each JSON column is parsed once, in a separate projection. Parsing is skipped if none of its
    fields is used downstream.
    """
    allow_duplicate_keys(rows.sparkSession)
    field_sources = {name: field.split() for name, field in fields.items()}
    paths: dict[str, list[str]] = {}
    for column, field in field_sources.values():
        paths.setdefault(column, []).append(field.path)
    aliases = {column: f"_parsed_{column}" for column in paths}
    parsed = rows.selectExpr(
        "*",
        *(f"{parse(col, struct_type(paths[col]))} AS {aliases[col]}" for col in paths),
    )
    columns_to_drop = [
        *aliases.values(),
        *(column for column in rows.columns if column in fields),
    ]
    return parsed.selectExpr(
        f"* EXCEPT ({', '.join(columns_to_drop)})",
        *(
            f"{field.read(aliases[column], column)} AS {name}"
            for name, (column, field) in field_sources.items()
        ),
    )


def explode_json_array(rows: DataFrame, column: str, /, **fields: Field) -> DataFrame:
    """Explode the JSON array in ``column`` into one row per element, with the element's fields as columns."""
    allow_duplicate_keys(rows.sparkSession)
    return rows.selectExpr(
        f"* EXCEPT ({column})", f"inline({parse_typed_array(column, **fields)})"
    )
