"""Directory of all persons referenced in the raw tables. ``dim_persons`` has only squad members with loaded details."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from touchline.functions.json_values import Field, day, integer, text, parse_typed_array
from touchline.models.lineage import Models
from touchline.operators.flatten import flatten
from touchline.operators.frames import aggregate, union_all
from touchline.operators.versions import newest

_ATTRIBUTES = ("name", "date_of_birth", "nationality", "position")
_MENTION_FIELDS: dict[str, tuple[Callable[[str], Field], str]] = {
    "person_id": (integer, "id"),
    "name": (text, "name"),
    "date_of_birth": (day, "dateOfBirth"),
    "nationality": (text, "nationality"),
    "position": (text, "position"),
}
_EVENT_LISTS = ("goals", "bookings", "substitutions", "penalties")
_EVENT_PERSON_PREFIXES = ("scorer.", "assist.", "player.", "playerIn.", "playerOut.")


def person_directory(models: Models) -> DataFrame:
    """Return one row per player, coach and referee, with a flag for each role.

    Each attribute comes from ``dim_persons``, falling back to the latest non-null value in any mention.
    Ties go to the greatest value. Only the latest version of a team or match is used, and id 0 is excluded.
    """
    teams = flatten(models.raw("raw_teams"), **_fields("coach."))
    coach_sql = f"array(struct({', '.join(_MENTION_FIELDS)}, 'coach' AS role))"
    event_exprs = [
        _list_mentions_sql(name, "player", _EVENT_PERSON_PREFIXES)
        for name in _EVENT_LISTS
    ]
    scorers = flatten(models.raw("raw_top_scorers"), **_fields("player."))
    mentions = [
        _get_latest_mentions(
            teams,
            [
                coach_sql,
                _list_mentions_sql("staff", "coach"),
                _list_mentions_sql("squad", "player"),
            ],
        ),
        _get_latest_mentions(
            models.raw("raw_matches"),
            [*event_exprs, _list_mentions_sql("referees", "referee")],
        ),
        scorers.selectExpr(
            "player_id AS person_id", *_ATTRIBUTES, "'player' AS role", "_ingested_at"
        ),
        models.dim_persons.selectExpr("*", "'detail' AS role", "NULL AS _ingested_at"),
    ]
    preferred_value_template = (
        "max(nvl2({0}, struct(role = 'detail', _ingested_at, {0}), NULL)).{0}"
    )
    return aggregate(
        union_all(mentions).where("person_id != 0"),
        ["person_id"],
        **{name: preferred_value_template.format(name) for name in _ATTRIBUTES},
        has_detail="bool_or(role = 'detail')",
        **{
            f"is_{role}": f"bool_or(role = '{role}')"
            for role in ("player", "coach", "referee")
        },
    )


def _fields(prefix: str, suffix: str = "") -> dict[str, Field]:
    return {
        name + suffix: make_field(prefix + path)
        for name, (make_field, path) in _MENTION_FIELDS.items()
    }


def _list_mentions_sql(column: str, role: str, prefixes: Sequence[str] = ("",)) -> str:
    """Build SQL that extracts person mentions from a JSON array's elements, or their objects at ``prefixes``."""
    fields = {
        name: field
        for index, prefix in enumerate(prefixes)
        for name, field in _fields(prefix, str(index)).items()
    }
    mention_exprs = (
        f"struct({', '.join(f'entry.{name}{index} AS {name}' for name in _MENTION_FIELDS)}, '{role}' AS role)"
        for index in range(len(prefixes))
    )
    return f"flatten(transform({parse_typed_array(column, **fields)}, entry -> array({', '.join(mention_exprs)})))"


def _get_latest_mentions(raw_df: DataFrame, array_exprs: Sequence[str]) -> DataFrame:
    """Return the mentions in the latest row per id. They are extracted first to avoid shuffling raw JSON."""
    mentions_sql = f"filter(concat({', '.join(array_exprs)}), mention -> mention.person_id IS NOT NULL)"
    versions = raw_df.selectExpr("id", "_ingested_at", f"{mentions_sql} AS mentions")
    return newest(versions, "id").selectExpr("inline(mentions)", "_ingested_at")
