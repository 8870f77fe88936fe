"""Warehouse table definitions, including partitioning and sort order."""

from dataclasses import dataclass, field

from touchline import schemas
from touchline.schemas import SCOPE, Schema, columns

NAMESPACES = ("raw", "staging", "intermediate", "marts", "audit")

_SCOPE_COLUMNS = dict.fromkeys(SCOPE, "bigint")

# The key column that each table uses to shard the rows of one competition season.
_SHARD_KEYS = {
    "raw_matches": "id",
    "raw_standings": "matchday",
    "raw_top_scorers": "player_id",
    "fct_matches": "match_id",
    "fct_match_events": "match_id",
    "fct_standings": "matchday",
    "fct_top_scorers": "person_id",
    "team_totals": "team_id",
}


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column derived from the ``source`` column by the SQL template ``rule``.

    It is never null, because Spark cannot target a null partition in order to truncate it.
    """

    name: str
    type: str
    source: str
    rule: str = "{}"

    @property
    def expression(self) -> str:
        return self.rule.format(self.source)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``declared`` columns are exposed to readers; ``bookkeeping`` columns are job metadata."""

    namespace: str
    declared: Schema
    bookkeeping: Schema = field(default_factory=dict)
    partition_by: tuple[PartitionColumn, ...] = ()
    sort_by: tuple[str, ...] = ()


# Out-of-range and null years map to season 0, so that dirty data cannot inflate the partition count.
SEASON = PartitionColumn(
    "partition_season", "int", "season_year", "if({0} BETWEEN 1850 AND 2150, {0}, 0)"
)

_BY_LOAD = (PartitionColumn("partition_load", "bigint", "_load_id"),)
_BY_RESOURCE = (PartitionColumn("partition_resource", "string", "resource"),)


def _hash_partition_column(
    name: str, source_column: str, num_buckets: int
) -> PartitionColumn:
    return PartitionColumn(
        name, "int", source_column, f"pmod(hash(CAST({{}} AS bigint)), {num_buckets})"
    )


def _partition_by_day(time_column: str) -> tuple[PartitionColumn, ...]:
    day_template = "coalesce(CAST(to_date({}) AS string), 'unknown')"
    return (PartitionColumn("partition_day", "string", time_column, day_template),)


def _partition_by_month(time_column: str) -> tuple[PartitionColumn, ...]:
    return (
        PartitionColumn(
            "partition_month",
            "int",
            time_column,
            "coalesce(100 * year({0}) + month({0}), 0)",
        ),
    )


def _append_only_spec(namespace: str, schema: Schema) -> TableSpec:
    """Build the spec for an append-only table with one partition per load."""
    return TableSpec(namespace, schema, columns("_load_id bigint"), _BY_LOAD)


@dataclass(frozen=True)
class Layout:
    """The physical layout of a warehouse, fixed on first write.

    Rows that belong to a competition are partitioned by season, by one of ``buckets`` hash buckets
    of the competition, and by one of ``shards`` hash buckets of their shard key. Buckets bound the
    partition count as competitions are added, and shards split the largest competition, so a
    changed row rewrites only part of its season. The defaults suit up to a few gigabytes per season.

    With ``raw_by_day`` the raw tables are partitioned by day instead: matches by kick-off, the
    others by ingestion time. That speeds up single-day reads, but a refresh touches more files.
    """

    buckets: int = 2
    shards: int = 2
    raw_by_day: bool = False

    def __post_init__(self) -> None:
        if min(self.buckets, self.shards) < 1:
            raise ValueError("A layout needs at least one bucket and one shard.")

    @property
    def is_fine_grained(self) -> bool:
        """Whether writing one file per task per partition would create too many files."""
        return self.raw_by_day or self.buckets * self.shards > 4

    def tables(self) -> dict[str, TableSpec]:
        """Return the spec of every warehouse table, keyed by table name."""
        specs = {name: self._raw(name) for name in schemas.RAW}
        for name, schema in schemas.MARTS.items():
            specs[name] = self._mart(name, "marts", schema)
            specs[quarantine_of(name)] = self._mart(
                name, "audit", schema | {"failed_checks": "array<string>"}
            )
        return specs | self._job_tables()

    def _by_scope(self, name: str) -> tuple[PartitionColumn, ...]:
        bucket_column = _hash_partition_column(
            "partition_bucket", "competition_id", self.buckets
        )
        return (
            SEASON,
            bucket_column,
            _hash_partition_column("partition_shard", _SHARD_KEYS[name], self.shards),
        )

    def _raw(self, name: str) -> TableSpec:
        schema = schemas.RAW[name]
        is_scoped = name in schemas.SCOPED_RAW
        metadata_columns = (_SCOPE_COLUMNS if is_scoped else {}) | columns(
            "_response_id bigint, _load_id bigint"
        )
        sort_by = tuple(column for column in ("id", "status") if column in schema)
        if self.raw_by_day:
            partition_by = _partition_by_day(
                "utc_date" if name == "raw_matches" else "_ingested_at"
            )
            return TableSpec(
                "raw", schema, metadata_columns, partition_by, sort_by or SCOPE
            )
        if is_scoped:
            return TableSpec(
                "raw",
                schema,
                metadata_columns,
                self._by_scope(name),
                ("competition_id", *sort_by),
            )
        return TableSpec("raw", schema, metadata_columns, _BY_LOAD, sort_by)

    def _mart(self, name: str, namespace: str, schema: Schema) -> TableSpec:
        if name in schemas.DIMENSIONS:
            return TableSpec(namespace, schema, sort_by=(next(iter(schema)),))
        sort_by = (
            ("competition_id", "match_id")
            if "match_id" in schema
            else ("competition_id",)
        )
        metadata_columns = _SCOPE_COLUMNS | columns("_ingested_at timestamp_ntz")
        if (namespace, name) == ("marts", "fct_matches"):
            metadata_columns |= columns("referee_names string")
        return TableSpec(
            namespace, schema, metadata_columns, self._by_scope(name), sort_by
        )

    def _job_tables(self) -> dict[str, TableSpec]:
        health_seen_schema = schemas.SEEN_RESPONSES | columns("record_count bigint")
        return {
            "deferred_responses": TableSpec(
                "staging", schemas.PARSED_RESPONSES, {}, _BY_RESOURCE
            ),
            "loaded_files": _append_only_spec(
                "staging", columns("path string, size bigint, modified bigint")
            ),
            "missing_persons": _append_only_spec(
                "staging", columns("person_id bigint")
            ),
            "removed_keys": _append_only_spec(
                "intermediate",
                columns("table_name string, match_id bigint") | _SCOPE_COLUMNS,
            ),
            "rejected_responses": _append_only_spec(
                "audit", schemas.RESPONSES | columns("status string")
            ),
            "unknown_codes": _append_only_spec(
                "audit", columns("competition_code string")
            ),
            "refreshed_scopes": _append_only_spec("audit", schemas.REFRESHED_SCOPES),
            "check_results": _append_only_spec("audit", schemas.CHECK_RESULTS),
            "load_log": _append_only_spec("audit", schemas.LOAD_LOG),
            "forecast_scores": _append_only_spec("audit", schemas.FORECAST_SCORES),
            "model_columns": TableSpec("audit", schemas.MODEL_COLUMNS),
            "person_directory": TableSpec(
                "marts", schemas.PERSON_DIRECTORY, sort_by=("person_id",)
            ),
            "response_health": TableSpec(
                "audit",
                schemas.RESPONSE_HEALTH,
                {},
                _partition_by_month("window_start"),
            ),
            "fetch_sessions": TableSpec(
                "audit",
                schemas.FETCH_SESSIONS,
                {},
                _partition_by_month("session_start"),
            ),
            "response_health_seen": TableSpec(
                "intermediate", health_seen_schema, {}, _partition_by_day("fetched_at")
            ),
            "fetch_sessions_seen": TableSpec(
                "intermediate",
                schemas.SEEN_RESPONSES,
                {},
                _partition_by_day("fetched_at"),
            ),
            "match_events_versions": self._mart(
                "fct_matches", "intermediate", schemas.FACTS["fct_matches"]
            ),
            "team_totals_versions": self._mart(
                "fct_matches", "intermediate", schemas.FACTS["fct_matches"]
            ),
            "team_totals": TableSpec(
                "marts", schemas.TEAM_TOTALS, {}, self._by_scope("team_totals"), SCOPE
            ),
        }


def quarantine_of(mart: str) -> str:
    """Return the name of the quarantine table that holds a mart's rejected rows."""
    return f"quarantined_{mart}"
