"""Audit entries recording the load outcome of each record and rejected response."""

from pyspark.sql import DataFrame

from touchline.ingest.resources import TOP_SCORERS_LIMIT, Resource
from touchline.ingest.responses import filter_by_resource, explode_records
from touchline.operators.frames import aggregate

RECORD_KEY = ("_response_id", "_place")

_REQUEST_COLUMNS = ("competition_code", "season_year")


def build_audit_entries(
    parsed_df: DataFrame,
    resource: Resource,
    planned_df: DataFrame,
    deduplicated_df: DataFrame,
    appended_df: DataFrame,
) -> DataFrame:
    """Build one audit row per record and rejected response of a resource, with its ``action`` and skip ``reason``.

    ``planned_df``, ``deduplicated_df`` and ``appended_df`` hold the records that passed each load stage:
    scope filtering, deduplication by key and append. The stage that dropped a record determines its reason.
    """
    record_id_expr = "CAST(NULL AS bigint)" if resource.name == "standings" else "id"
    lineage_df = explode_records(parsed_df, resource.name).selectExpr(
        *RECORD_KEY, *_REQUEST_COLUMNS, f"{record_id_expr} AS id", "0 AS passed"
    )
    for stage, stage_df in enumerate((planned_df, deduplicated_df, appended_df), 1):
        lineage_df = lineage_df.unionByName(
            stage_df.selectExpr(*RECORD_KEY, f"{stage} AS passed"),
            allowMissingColumns=True,
        )
    reason_expr = f"""CASE WHEN passed = 3 THEN NULL WHEN passed = 2 THEN 'already_exists'
        WHEN passed = 0 THEN 'out_of_scope'
        WHEN {resource.name == "top_scorers"} AND _place >= {TOP_SCORERS_LIMIT} THEN 'over_limit'
        WHEN {resource.name != "standings"} AND id IS NULL THEN 'no_id' ELSE 'duplicate' END"""
    outcomes_df = aggregate(
        lineage_df,
        RECORD_KEY,
        **{name: f"max({name})" for name in (*_REQUEST_COLUMNS, "id", "passed")},
    ).selectExpr(
        "_response_id AS response_id",
        "_place + 1L AS record_no",
        *_REQUEST_COLUMNS,
        "id AS record_id",
        f"{reason_expr} AS reason",
    )
    rejected_df = filter_by_resource(parsed_df, resource.name).where(
        "status != 'readable'"
    )
    entries_df = outcomes_df.union(
        rejected_df.selectExpr(
            "response_id", "0L", *_REQUEST_COLUMNS, "NULL", "status"
        ).distinct()
    )
    return entries_df.selectExpr(
        "*",
        f"'{resource.name}' AS resource",
        "if(reason IS NULL, 'appended', 'skipped') AS action",
        "if(record_no = 0, 'WARNING', 'INFO') AS level",
    )
