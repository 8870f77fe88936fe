"""Detect problems that the declared checks miss: cast failures and orphaned foreign keys."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import Field, day, integer, parse_typed_array
from touchline.functions.literals import literal_list
from touchline.operators.flatten import flatten
from touchline.operators.frames import aggregate, union_all
from touchline.operators.joins import excluding
from touchline.operators.versions import newest
from touchline.quality.checks import ModelLookup

_TYPED_FIELDS = (
    day("season.startDate"),
    integer("competition.id"),
    integer("home_team.id"),
    integer("away_team.id"),
    integer("score.fullTime.home"),
    integer("score.fullTime.away"),
    integer("score.halfTime.home"),
    integer("score.halfTime.away"),
)
_TIMED_LISTS = ("goals", "bookings", "substitutions")

PARENT_KEYS = {
    "dim_areas": "area_id",
    "dim_competitions": "competition_id",
    "dim_teams": "team_id",
    "dim_persons": "person_id",
    "fct_matches": "match_id",
}

FOREIGN_KEYS = {
    "dim_competitions": {"area_id": "dim_areas"},
    "dim_teams": {"area_id": "dim_areas"},
    "dim_seasons": {"competition_id": "dim_competitions"},
    "fct_matches": {
        "competition_id": "dim_competitions",
        "home_team_id": "dim_teams",
        "away_team_id": "dim_teams",
    },
    "fct_standings": {"competition_id": "dim_competitions", "team_id": "dim_teams"},
    "fct_top_scorers": {
        "competition_id": "dim_competitions",
        "team_id": "dim_teams",
        "person_id": "dim_persons",
    },
    "fct_match_events": {
        "match_id": "fct_matches",
        "team_id": "dim_teams",
        "person_id": "dim_persons",
    },
}


def count_cast_failures(raw_matches: DataFrame) -> DataFrame:
    """Count non-null values that fail to cast, per JSON path in the latest version of each match."""
    flags = {
        f"_bad_{index}": _cast_failure_flag(field)
        for index, field in enumerate(_TYPED_FIELDS)
    }
    count_exprs = {field.path: flag for flag, field in flags.items()}
    for name in _TIMED_LISTS:
        minute_flags = parse_typed_array(
            name, bad=_cast_failure_flag(integer("minute"))
        )
        count_exprs[f"{name}[].minute"] = (
            f"size(array_remove({minute_flags}.bad, false))"
        )
    entries = ", ".join(
        f"'{path}', CAST({expr} AS bigint)" for path, expr in count_exprs.items()
    )
    versions_df = flatten(raw_matches, **flags).selectExpr(
        "id AS match_id", "_ingested_at", f"map({entries}) AS counts"
    )
    counts_df = newest(versions_df, "match_id").selectExpr(
        "match_id", "explode(counts) AS (json_path, bad_values)"
    )
    return counts_df.where("bad_values > 0")


def _cast_failure_flag(field: Field) -> Field:
    def build_predicate(variant: str) -> str:
        return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}) AND {field.convert(variant)} IS NULL)"

    return Field(field.path, build_predicate)


def orphaned_ids(marts: ModelLookup) -> DataFrame:
    """Return foreign key values missing from their parent table, with the number of referencing rows.

    Keys are aggregated before the join, so a hot key contributes only one row to it.
    """
    reference_dfs = []
    for model, parents in FOREIGN_KEYS.items():
        entries = ", ".join(
            f"{literal_list([model, column, parent])}, {column}"
            for column, parent in parents.items()
        )
        stack_expr = f"stack({len(parents)}, {entries}) AS (model, column_name, parent_model, missing_id)"
        reference_dfs.append(marts[model].selectExpr(stack_expr))
    reference_counts_df = aggregate(
        union_all(reference_dfs).where("missing_id IS NOT NULL"),
        ["model", "column_name", "missing_id", "parent_model"],
        row_count="count(*)",
    )
    parent_keys_df = union_all(
        marts[parent].selectExpr(f"'{parent}' AS parent_model", f"{key} AS missing_id")
        for parent, key in PARENT_KEYS.items()
    )
    return excluding(reference_counts_df, parent_keys_df)
