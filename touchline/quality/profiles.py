"""Profile raw tables and source payloads for the catalog and for monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from touchline.functions.json_values import json_type_of, parse
from touchline.functions.literals import literal_list
from touchline.functions.sketches import distinct_sketch
from touchline.ingest.resources import RESOURCES, source_field
from touchline.ingest.responses import filter_by_resource
from touchline.models.lineage import RawSource
from touchline.models.staging import with_scope
from touchline.operators.frames import aggregate, derive, union_all
from touchline.operators.versions import first_per_key
from touchline.schemas import RAW

# Key columns that identify a loaded record within its competition.
_LOAD_KEYS = {
    "raw_matches": ("id",),
    "raw_standings": ("season_year", "matchday", "type"),
    "raw_top_scorers": ("season_year", "player_id"),
}


def load_progress(raw: RawSource) -> DataFrame:
    """Return the row count, distinct key count, latest season and last ingestion time per table and competition."""
    progress_dfs, watermark_dfs = [], []
    for name, key in _LOAD_KEYS.items():
        raw_df = raw(name)
        key_stats_df = aggregate(
            with_scope(name, raw_df),
            ["competition_id", *key],
            loads="count(*)",
            latest_season="max(season_year)",
            latest_load="max(_ingested_at)",
        )
        progress_dfs.append(derive(key_stats_df.drop(*key), table_name=f"'{name}'"))
        watermark_dfs.append(
            raw_df.selectExpr(
                f"'{name}' AS table_name", "max(_ingested_at) AS table_watermark"
            )
        )
    competition_stats_df = aggregate(
        union_all(progress_dfs),
        ["table_name", "competition_id"],
        row_count="sum(loads)",
        key_count="count(*)",
        max_season="max(latest_season)",
        last_ingested_at="max(latest_load)",
    )
    # The broadcast side has one row per table.
    return competition_stats_df.join(broadcast(union_all(watermark_dfs)), "table_name")


def column_profile(raw: RawSource) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column, in one scan per table."""
    profile_dfs = []
    for name, schema in RAW.items():
        entries = ", ".join(
            f"'{column}', count(*), count_if({column} IS NULL), hll_sketch_estimate({distinct_sketch(column)})"
            for column in schema
        )
        stack_expr = f"stack({len(schema)}, {entries}) AS (column_name, row_count, null_count, distinct_values)"
        profile_dfs.append(raw(name).selectExpr(f"'{name}' AS table_name", stack_expr))
    return union_all(profile_dfs)


def field_drift(parsed_df: DataFrame) -> DataFrame:
    """Report schema drift: top-level record fields by JSON type, and whether the raw table stores them."""
    resources = [
        resource for resource in RESOURCES.values() if not resource.keyed_by_scope
    ]
    types_expr = f"transform_values({parse('record.text', 'map<string,variant>')}, (name, value) -> {json_type_of('value')})"
    schemas_df = filter_by_resource(
        parsed_df, *(resource.name for resource in resources)
    ).selectExpr(
        "response_id",
        "resource",
        "fetched_at",
        f"transform(records, record -> {types_expr}) AS outlines",
    )
    fields_df = (
        first_per_key(schemas_df, ["response_id"], ["fetched_at"])
        .selectExpr("resource", "fetched_at", "explode(outlines) AS outline")
        .selectExpr(
            "resource", "fetched_at", "explode(outline) AS (field_name, json_type)"
        )
    )
    field_stats_df = aggregate(
        fields_df,
        ["resource", "field_name", "json_type"],
        record_count="count(*)",
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
    )
    is_stored_cases = " ".join(
        f"WHEN '{resource.name}' THEN field_name IN "
        f"({literal_list(source_field(column) for column in RAW[resource.table] if column != '_ingested_at')})"
        for resource in resources
    )
    return derive(field_stats_df, is_stored=f"CASE resource {is_stored_cases} END")
