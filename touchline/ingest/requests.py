"""Derive the fetcher's pending requests and rate limit breaches from landed responses."""

from pyspark.sql import DataFrame

from touchline.functions.literals import literal_list
from touchline.functions.times import floor_time
from touchline.ingest.resources import (
    LIST_FIELDS,
    PER_SEASON_RESOURCES,
    REQUESTS_PER_MINUTE,
)
from touchline.ingest.responses import filter_by_resource, summarize_response_statuses
from touchline.operators.frames import aggregate, derive, summary_table
from touchline.operators.joins import join_on
from touchline.operators.sorted_groups import sort_groups

_REQUEST_KEY = ("resource", "competition_code", "season_year")
_LIST_RESOURCES = ("areas", "competitions")


def find_pending_requests(
    planned_scopes_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Return planned requests that have no readable response, with a summary of their failed attempts.

    The plan covers the area and competition lists, each planned competition's details, and four resources per
    known season. Seasons come from the details, so per-season requests appear only after those have landed.
    """
    list_requests_df = summary_table(
        parsed_df.sparkSession, "resource string", [[name] for name in _LIST_RESOURCES]
    )
    detail_requests_df = planned_scopes_df.selectExpr(
        "'competition_detail' AS resource", "competition_code"
    ).distinct()
    season_requests_df = planned_scopes_df.where("status = 'ready'").selectExpr(
        f"explode(array({literal_list(PER_SEASON_RESOURCES)})) AS resource",
        "competition_code",
        "season_year",
    )
    expected_df = season_requests_df.unionByName(
        detail_requests_df, allowMissingColumns=True
    ).unionByName(list_requests_df, allowMissingColumns=True)
    responses_df = derive(
        summarize_response_statuses(filter_by_resource(parsed_df, *LIST_FIELDS)),
        competition_code=f"if(resource IN ({literal_list(_LIST_RESOURCES)}), NULL, competition_code)",
        season_year=f"if(resource IN ({literal_list(PER_SEASON_RESOURCES)}), season_year, NULL)",
    )
    attempts_df = aggregate(
        responses_df,
        _REQUEST_KEY,
        answered="bool_or(status = 'readable')",
        attempts="count(*)",
        last_attempt_at="max(fetched_at)",
        last_status="max_by(status, struct(fetched_at, response_id))",
    )
    pending_df = join_on(expected_df, attempts_df, _REQUEST_KEY, "left").where(
        "answered IS NOT TRUE"
    )
    return pending_df.selectExpr(
        *_REQUEST_KEY,
        "coalesce(attempts, 0) AS attempts",
        "last_attempt_at",
        "last_status",
    )


def count_rate_limit_breaches(
    responses_df: DataFrame, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Count responses and breaches per clock hour. A breach has at least ``limit`` others in the prior 60 seconds."""
    order_by = ["fetched_at", "response_id"]
    sorted_responses = sort_groups(
        responses_df.selectExpr(*order_by).distinct(), [], order_by
    )
    lagged_df = sorted_responses.nearby(
        limit, window_opened=f"lag(fetched_at, {limit}) OVER ({{group}})"
    ).rows()
    return aggregate(
        derive(lagged_df, hour_start=floor_time("fetched_at", 60)),
        ["hour_start"],
        responses="count(*)",
        over_limit="count_if(fetched_at < window_opened + INTERVAL 60 SECONDS)",
    )
