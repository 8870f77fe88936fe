"""Select the records to load and parse them into the raw table schemas."""

from pyspark.sql import DataFrame

from touchline.functions import json_values
from touchline.functions.json_values import canonicalize, parse, struct_type
from touchline.functions.keys import fingerprint
from touchline.ingest.resources import (
    PER_SEASON_RESOURCES,
    TOP_SCORERS_LIMIT,
    Resource,
    source_field,
)
from touchline.ingest.responses import explode_records
from touchline.ingest.scopes import filter_by_season
from touchline.operators.joins import join_on, semi_join, bloom_prefilter
from touchline.operators.versions import (
    first_per_key,
    last_per_key,
    filter_new_or_changed,
)
from touchline.schemas import JSON_TYPES, RAW

_SCALAR_FIELDS = {
    "bigint": json_values.integer,
    "string": json_values.text,
    "date": json_values.day,
    "timestamp_ntz": json_values.utc_time,
}

_MISSING_JSON_DEFAULTS = {"json": "null", "json_list": "[]"}


def filter_requested_responses(
    parsed_df: DataFrame, competitions_df: DataFrame, season: int | None = None
) -> DataFrame:
    """Filter responses to the given competitions and the seasons being loaded, and add ``competition_id``."""
    return join_on(
        filter_by_season(parsed_df, season), competitions_df, ["competition_code"]
    )


def get_planned_records(
    parsed_df: DataFrame,
    resource: Resource,
    competitions_df: DataFrame,
    season: int | None = None,
) -> DataFrame:
    """Return the records of a resource that are in scope for the load plan.

    ``competitions_df`` holds the planned codes and their IDs. Parsing is deferred when the key is
    available without it, so that only the records to be stored are fully parsed.
    """
    if resource.keyed_by_scope:
        competitions_df = competitions_df.where("competition_id IS NOT NULL")
    if resource.name in PER_SEASON_RESOURCES:
        parsed_df = filter_requested_responses(parsed_df, competitions_df, season)
    records_df = explode_records(parsed_df, resource.name)
    if resource.name == "competitions":
        return semi_join(
            shape(records_df, resource),
            competitions_df.selectExpr("competition_code AS code"),
        )
    return records_df


def get_keyed_records(planned_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the loadable records from :func:`get_planned_records`, with their key columns."""
    if resource.name == "standings":
        return shape(
            planned_df.withColumnRenamed("current_matchday", "matchday"), resource
        )
    keyed_df = planned_df.where("id IS NOT NULL")
    if resource.name == "top_scorers":
        return keyed_df.where(f"_place < {TOP_SCORERS_LIMIT}").withColumnRenamed(
            "id", "player_id"
        )
    return keyed_df


def shape(records_df: DataFrame, resource: Resource) -> DataFrame:
    """Replace the ``_record`` JSON with the raw table columns not yet present. Other JSON fields are dropped."""
    existing_columns = records_df.columns
    if "_record" not in existing_columns:
        return records_df
    missing_columns = {
        column: data_type
        for column, data_type in RAW[resource.table].items()
        if column not in existing_columns
    }
    nested_schema = ", ".join(
        f"`{source_field(column)}` string"
        for column, data_type in missing_columns.items()
        if data_type in JSON_TYPES
    )
    parsed_df = records_df.selectExpr(
        "*",
        f"{parse('_record', struct_type(map(source_field, missing_columns)))} AS _values",
        f"from_json(_record, '{nested_schema}') AS _texts",
    )
    column_exprs = (
        f"{_read(source_field(column), data_type)} AS {column}"
        for column, data_type in missing_columns.items()
    )
    return parsed_df.selectExpr("* EXCEPT (_record, _values, _texts)", *column_exprs)


def _read(field: str, data_type: str) -> str:
    if data_type in _SCALAR_FIELDS:
        return _SCALAR_FIELDS[data_type](field).read("_values", "_record")
    # Only the variant distinguishes missing from null and keeps string quotes; only the text preserves 2.0.
    variant = f"_values.`{field}`"
    return f"""CASE WHEN {variant} IS NULL THEN '{_MISSING_JSON_DEFAULTS[data_type]}'
        WHEN try_cast({variant} AS struct<>) IS NULL AND try_cast({variant} AS array<struct<>>) IS NULL
        THEN to_json({variant}) ELSE _texts.`{field}` END"""


def get_first_record_positions(records_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the position of the first record for each ID, without reading or shuffling JSON payloads."""
    return first_per_key(
        records_df.selectExpr("id", *resource.order), ["id"], resource.order
    )


def get_rows_at_positions(
    records_df: DataFrame, resource: Resource, positions_df: DataFrame
) -> DataFrame:
    """Return one raw row per key at the given positions. Only their payloads are shuffled for deduplication."""
    selected_df = semi_join(
        records_df, positions_df.selectExpr(*resource.key, *resource.order)
    )
    return shape(first_per_key(selected_df, resource.key, resource.order), resource)


def fingerprint_records(records_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the key, position and content fingerprint (``_content``) of each record."""
    return _with_content_fingerprint(
        shape(records_df, resource), resource, *resource.order
    )


def _with_content_fingerprint(
    df: DataFrame, resource: Resource, *passthrough_columns: str
) -> DataFrame:
    content_columns = {
        name: data_type
        for name, data_type in RAW[resource.table].items()
        if name not in (*resource.key, "_ingested_at")
    }
    content_exprs = (
        f"{canonicalize(name)} AS {name}" if data_type in JSON_TYPES else name
        for name, data_type in content_columns.items()
    )
    canonical_df = df.selectExpr(*resource.key, *passthrough_columns, *content_exprs)
    return canonical_df.selectExpr(
        *resource.key,
        *passthrough_columns,
        f"{fingerprint(content_columns)} AS _content",
    )


def get_latest_rows(records_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest record for each key."""
    return shape(last_per_key(records_df, resource.key, resource.order), resource)


def get_changed_rows(
    latest_df: DataFrame, resource: Resource, stored_df: DataFrame
) -> DataFrame:
    """Return the rows that are new, or both newer than and different from the stored version.

    ``latest_df`` is :func:`get_latest_rows` applied to :func:`fingerprint_records`. JSON is compared by
    value, so reordered keys do not count as a change. Only keys and fingerprints are shuffled.
    """
    stored_fingerprints_df = _with_content_fingerprint(
        bloom_prefilter(stored_df, latest_df.selectExpr(*resource.key)),
        resource,
        "_ingested_at",
    )
    return filter_new_or_changed(
        latest_df, stored_fingerprints_df, resource.key, "_content = stored._content"
    )
