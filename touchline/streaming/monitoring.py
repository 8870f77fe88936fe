"""Event-time monitoring of the response stream: hourly health metrics and fetch sessions.

A response can arrive more than a year after it was fetched, so no watermark could evict state without data
loss. State is stored in a narrow table of seen responses, partitioned by day. Each batch appends its new
responses and recomputes only the affected hours or sessions. Batch processing is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, session_window
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.times import floor_time, to_instant
from touchline.ingest.responses import parse_responses
from touchline.operators.frames import aggregate, derive
from touchline.operators.joins import excluding, semi_join
from touchline.plans.run import Run
from touchline.storage.table import Table
from touchline.storage.warehouse import Warehouse
from touchline.streaming.sink import start_stream

# Target maximum duration of a fetch session.
RUN_TARGET = "INTERVAL 2 HOURS"

# An inactivity gap this long ends a session, so all responses in one slot of that length share a session.
_GAP_MINUTES = 30
_SLOT = f"INTERVAL {_GAP_MINUTES} MINUTES"
# Subtract one microsecond because Spark also merges session windows that only share a boundary.
_SESSION_GAP = f"{_GAP_MINUTES - 1} minutes 59.999999 seconds"


def start_response_health(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``response_health``: response, reject and record counts per resource and hour.

    Response bodies are validated before any shuffle, so only a few bytes per response are shuffled or
    stored as state.
    """
    hour_expr = floor_time("fetched_at", 60)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        seen_table = run.table("response_health_seen")
        incoming_df = _record_seen_responses(run, seen_table, parse_responses(batch_df))
        affected_hours_df = incoming_df.selectExpr(
            "resource", f"{hour_expr} AS window_start"
        ).distinct()
        metrics_df = aggregate(
            semi_join(
                derive(seen_table.scan_for(incoming_df), window_start=hour_expr),
                affected_hours_df,
            ),
            affected_hours_df.columns,
            responses="count(*)",
            rejected="count_if(record_count IS NULL)",
            records="coalesce(sum(record_count), 0)",
        )
        metrics_df = run.scratch.save(metrics_df)
        run.table("response_health").merge(
            metrics_df, metrics_df.selectExpr(*affected_hours_df.columns)
        )

    return start_stream(
        warehouse, "stream_response_health", responses, write_batch, every
    )


def start_fetch_sessions(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``fetch_sessions``: sessions per resource, flagged if they exceed ``RUN_TARGET``.

    Open sessions are written immediately, and a late response can merge two sessions. Responses are
    pre-aggregated into half-hour slots, so each resource contributes at most 48 rows per day to
    sessionization, regardless of response volume.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        seen_table = run.table("fetch_sessions_seen")
        sessions_table = run.table("fetch_sessions")
        batch_slots_df = (
            _record_seen_responses(run, seen_table, batch_df)
            .selectExpr("resource", f"{_floor_to_slot('fetched_at')} AS slot")
            .distinct()
        )
        padded_slots_expr = _explode_slots(
            f"session_start - {_SLOT}", f"session_end + {_SLOT}"
        )
        affected_sessions_df = run.scratch.save(
            semi_join(
                sessions_table.read().selectExpr("*", padded_slots_expr), batch_slots_df
            )
            .drop("slot")
            .distinct()
        )
        affected_slots_df = batch_slots_df.union(
            affected_sessions_df.selectExpr(
                "resource", _explode_slots("session_start", "session_end")
            )
        )
        slot_stats_df = aggregate(
            derive(
                seen_table.scan_for(affected_slots_df.selectExpr("slot AS fetched_at")),
                slot=_floor_to_slot("fetched_at"),
            ),
            affected_slots_df.columns,
            first="min(fetched_at)",
            last="max(fetched_at)",
            responses="count(*)",
        )
        sessions_df = run.scratch.save(
            _sessionize(semi_join(slot_stats_df, affected_slots_df))
        )
        sessions_table.merge(
            sessions_df, affected_sessions_df.selectExpr("resource", "session_start")
        )

    return start_stream(
        warehouse, "stream_fetch_sessions", responses, write_batch, every
    )


def _record_seen_responses(
    run: Run, seen_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Append new responses to ``seen_table``, scanning only the batch's day partitions.

    Return the batch's deduplicated valid responses, including those already seen.
    """
    valid_df = batch_df.where(
        "response_id IS NOT NULL AND resource IS NOT NULL AND fetched_at IS NOT NULL"
    )
    deduplicated_df = run.scratch.save(
        valid_df.selectExpr(*seen_table.spec.declared).distinct()
    )
    seen_table.append(
        excluding(
            deduplicated_df,
            seen_table.scan_for(deduplicated_df).selectExpr(
                "response_id", "fetched_at"
            ),
        )
    )
    return deduplicated_df


def _floor_to_slot(time_expr: str) -> str:
    return floor_time(time_expr, _GAP_MINUTES)


def _explode_slots(start_expr: str, end_expr: str) -> str:
    offsets_expr = f"sequence(0, ({_floor_to_slot(end_expr)} - {_floor_to_slot(start_expr)}) DIV {_SLOT})"
    return f"explode(transform({offsets_expr}, step -> {_floor_to_slot(start_expr)} + step * {_SLOT})) AS slot"


def _sessionize(slot_stats_df: DataFrame) -> DataFrame:
    """Group slots into sessions. Only each slot's first and last timestamps are needed to detect session gaps."""
    slot_bounds_df = slot_stats_df.selectExpr(
        "resource", "stack(2, first, responses, last, 0L) AS (fetched_at, responses)"
    )
    events_df = derive(slot_bounds_df, instant=to_instant("fetched_at"))
    return events_df.groupBy("resource", session_window("instant", _SESSION_GAP)).agg(
        expr("min(fetched_at) AS session_start"),
        expr("max(fetched_at) AS session_end"),
        expr("sum(responses) AS responses"),
        expr(f"max(fetched_at) > min(fetched_at) + {RUN_TARGET} AS over_target"),
    )
