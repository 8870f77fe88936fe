"""Builders for small synthetic records, API responses and raw rows used in tests."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.ingest.resources import LIST_FIELDS, source_field
from touchline.schemas import JSON_TYPES, RAW, Schema, columns, spark_type
from touchline.sources.dataset import SCHEMAS

LEAGUE, CUP = 2000, 2001

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_response_ids = count(1)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema: Schema, rows: list) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or tuples. Missing values are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[spark_type(dtype)] for name, dtype in schema.items()}
        ),
    )


def make_df(spark, schema: str, rows: list):
    """Build a DataFrame. ``schema`` is a known table name or a string of column definitions."""
    resolved_schema = SCHEMAS.get(schema) or columns(schema)
    ddl = ", ".join(
        f"{name} {spark_type(dtype)}" for name, dtype in resolved_schema.items()
    )
    return spark.createDataFrame(make_arrow_table(resolved_schema, rows), ddl)


def write_tables(output_dir: Path, **rows: list) -> str:
    """Write every dataset table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_goal(minute, scorer, team=1, **fields) -> dict:
    return {
        "minute": minute,
        "type": "REGULAR",
        "team": {"id": team},
        "scorer": {"id": scorer},
        "assist": None,
        **fields,
    }


def match(
    match_id, score=(1, 0), teams=(1, 2), competition=LEAGUE, season=2023, **fields
) -> dict:
    """Build a match record in the source API format: finished if it has a score, otherwise scheduled."""
    return {
        "id": match_id,
        "utcDate": "2024-02-03T15:00:00Z",
        "status": "FINISHED" if score else "SCHEDULED",
        "matchday": 1,
        "stage": "REGULAR_SEASON",
        "competition": {"id": competition},
        "season": {"startDate": f"{season}-08-11"},
        "homeTeam": {"id": teams[0]},
        "awayTeam": {"id": teams[1]},
        "score": {"fullTime": dict(zip(("home", "away"), score or (None, None)))},
        **fields,
    }


def make_standings_table(points_by_team: dict, **fields) -> dict:
    """Build one element of a standings response."""
    entries = [
        {"team": {"id": team}, "points": points}
        for team, points in points_by_team.items()
    ]
    return {"type": "TOTAL", "stage": "REGULAR_SEASON", "table": entries, **fields}


def make_scorer(player_id, goals) -> dict:
    return {"player": {"id": player_id}, "team": {"id": 1}, "goals": goals}


def make_response(
    resource: str, content, at: float = 0, code="PL", season=2023, matchday=1
) -> dict:
    """Build a landed API response. ``content`` is a list of records, one person record or a malformed body string."""
    if isinstance(content, list):
        content = {
            LIST_FIELDS[resource]: content,
            "season": {"currentMatchday": matchday},
        }
    is_per_season = resource in ("matches", "teams", "standings", "top_scorers")
    return {
        "response_id": next(_response_ids),
        "resource": resource,
        "competition_code": (
            code if is_per_season or resource == "competition_detail" else None
        ),
        "season_year": season if is_per_season else None,
        "fetched_at": day(at),
        "body": json.dumps(content) if isinstance(content, dict) else content,
    }


def make_competitions_response(at: float = 0) -> dict:
    return make_response(
        "competitions", [{"id": LEAGUE, "code": "PL"}, {"id": CUP, "code": "CL"}], at
    )


def make_raw_row(table: str, record: dict, at: float = 0, **overrides) -> dict:
    """Build the raw row that ingesting a well-formed record would produce."""
    row = {}
    for column, dtype in RAW[table].items():
        value = record.get(source_field(column))
        if dtype in JSON_TYPES:
            value = json.dumps(value)
        elif dtype == "timestamp_ntz" and value:
            value = datetime.fromisoformat(value.removesuffix("Z"))
        row[column] = value
    return row | {"_ingested_at": day(at)} | overrides


def make_raw_match(match_id, at: float = 0, **fields) -> dict:
    return make_raw_row("raw_matches", match(match_id, **fields), at)


def values(rows, *column_names: str) -> list:
    """Collect the given columns, sorted with nulls first. Return scalars for one column, otherwise tuples."""
    collected = [
        tuple(row)
        for row in rows.select(*column_names).orderBy(*column_names).collect()
    ]
    return [row[0] for row in collected] if len(column_names) == 1 else collected


def list_data_files(table) -> set[Path]:
    """Return the paths of a warehouse table's Parquet files."""
    return set(Path(table.location.removeprefix("file:")).rglob("*.parquet"))


def read_log_events(warehouse) -> list[dict]:
    """Parse the events in the latest run log."""
    latest_log = max(
        Path(warehouse.root.path("_logs").removeprefix("file:")).glob("*.jsonl")
    )
    return [json.loads(line) for line in latest_log.read_text().splitlines()]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    monkeypatch,
    target,
    method_name: str,
    predicate=lambda *args: True,
    after: bool = False,
) -> None:
    """Patch a method so its first matching call raises :class:`SimulatedCrash`, before or after it runs."""
    original = getattr(target, method_name)
    call_counter = count()

    def crash_once(*args, **kwargs):
        if predicate(*args) and next(call_counter) == 0:
            if after:
                original(*args, **kwargs)
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, crash_once)
