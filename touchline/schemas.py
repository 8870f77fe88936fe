"""Declared schemas of the inputs, the raw tables and the marts. Every column is nullable."""

Schema = dict[str, str]


def columns(declaration: str) -> Schema:
    """Read ``"id bigint, name string"`` into an ordered mapping of column name to type."""
    return dict(column.split() for column in declaration.split(", "))


def spark_type(declared_type: str) -> str:
    """Return the Spark type for a declared type. ``json`` and ``json_list`` are stored as strings."""
    return "string" if declared_type in JSON_TYPES else declared_type


def ddl(schema: Schema) -> str:
    """Format the schema as a Spark DDL string."""
    return ", ".join(
        f"{name} {spark_type(declared_type)}" for name, declared_type in schema.items()
    )


JSON_TYPES = ("json", "json_list")

RESPONSES = columns(
    "response_id bigint, resource string, competition_code string, season_year bigint, "
    "fetched_at timestamp_ntz, body string"
)

DELIVERIES = columns(
    "response_id bigint, landed_at timestamp_ntz, requested_person_id bigint"
)

PLAN_CODES = columns("code string")

RAW = {
    "raw_areas": columns(
        "id bigint, name string, code string, parent_area json, child_areas json_list, "
        "_ingested_at timestamp_ntz"
    ),
    "raw_competitions": columns(
        "id bigint, name string, code string, type string, emblem string, "
        "last_updated timestamp_ntz, area json, seasons json_list, current_season json, "
        "_ingested_at timestamp_ntz"
    ),
    "raw_matches": columns(
        "id bigint, utc_date timestamp_ntz, status string, matchday bigint, stage string, "
        "last_updated timestamp_ntz, attendance bigint, venue string, area json, "
        "competition json, season json, home_team json, away_team json, score json, "
        "goals json_list, bookings json_list, substitutions json_list, penalties json_list, "
        "referees json_list, odds json, _ingested_at timestamp_ntz"
    ),
    "raw_teams": columns(
        "id bigint, name string, short_name string, tla string, address string, website string, "
        "founded bigint, club_colors string, venue string, last_updated timestamp_ntz, "
        "area json, coach json, running_competitions json_list, squad json_list, "
        "staff json_list, _ingested_at timestamp_ntz"
    ),
    "raw_persons": columns(
        "id bigint, name string, first_name string, last_name string, date_of_birth date, "
        "nationality string, position string, shirt_number bigint, last_updated timestamp_ntz, "
        "current_team json, _ingested_at timestamp_ntz"
    ),
    "raw_standings": columns(
        "competition_id bigint, season_year bigint, matchday bigint, type string, stage string, "
        "group_name string, table_rows json_list, _ingested_at timestamp_ntz"
    ),
    "raw_top_scorers": columns(
        "competition_id bigint, season_year bigint, player_id bigint, goals bigint, "
        "assists bigint, penalties bigint, player json, team json, _ingested_at timestamp_ntz"
    ),
}

DIMENSIONS = {
    "dim_areas": columns(
        "area_id bigint, name string, code string, parent_area_id bigint"
    ),
    "dim_competitions": columns(
        "competition_id bigint, name string, code string, type string, area_id bigint, "
        "area_name string"
    ),
    "dim_teams": columns(
        "team_id bigint, name string, short_name string, tla string, area_id bigint, "
        "founded bigint, club_colors string, venue string"
    ),
    "dim_persons": columns(
        "person_id bigint, name string, date_of_birth date, nationality string, position string"
    ),
    "dim_seasons": columns(
        "season_key string, competition_id bigint, season_year bigint, start_date date, "
        "end_date date"
    ),
}

FACTS = {
    "fct_matches": columns(
        "match_id bigint, competition_id bigint, season_year bigint, matchday bigint, "
        "stage string, status string, utc_date timestamp_ntz, home_team_id bigint, "
        "away_team_id bigint, home_score_full bigint, away_score_full bigint, "
        "home_score_half bigint, away_score_half bigint, winner string"
    ),
    "fct_standings": columns(
        "standing_id string, competition_id bigint, season_year bigint, matchday bigint, "
        "type string, team_id bigint, position bigint, points bigint, played_games bigint, "
        "won bigint, drawn bigint, lost bigint, goals_for bigint, goals_against bigint, "
        "goal_difference bigint"
    ),
    "fct_top_scorers": columns(
        "scorer_id string, competition_id bigint, season_year bigint, person_id bigint, "
        "team_id bigint, goals bigint, assists bigint, penalties bigint"
    ),
    "fct_match_events": columns(
        "event_id string, match_id bigint, event_type string, minute bigint, person_id bigint, "
        "team_id bigint, detail string, additional_person_id bigint"
    ),
}

MARTS = DIMENSIONS | FACTS

# One season of one competition: the unit that is fetched, refreshed and reported on.
SCOPE = ("competition_id", "season_year")

# The raw tables whose rows belong to a scope.
SCOPED_RAW = ("raw_matches", "raw_standings", "raw_top_scorers")

PARSED_RESPONSES = RESPONSES | columns(
    "status string, record_count bigint, current_matchday bigint, records array<struct<id:bigint,text:string>>"
)

REFRESHED_SCOPES = columns(
    "table_name string, competition_id bigint, season_year bigint, outcome string, "
    "rows_deleted bigint, rows_inserted bigint"
)

CHECK_RESULTS = columns(
    "model string, check_name string, column_name string, failures bigint, passed boolean, row_count bigint"
)

LOAD_LOG = columns(
    "logged_at timestamp_ntz, level string, run_id string, response_id bigint, record_no bigint, resource string, "
    "competition_code string, season_year bigint, record_id bigint, action string, reason string"
)

MODEL_COLUMNS = columns(
    "model string, column_name string, layer string, column_no bigint, data_type string, inputs array<string>"
)

FORECAST_SCORES = columns(
    "cutoff timestamp_ntz, metric string, matches bigint, model double, baseline double"
)

PERSON_DIRECTORY = DIMENSIONS["dim_persons"] | columns(
    "has_detail boolean, is_player boolean, is_coach boolean, is_referee boolean"
)

SEEN_RESPONSES = columns(
    "response_id bigint, resource string, fetched_at timestamp_ntz"
)

RESPONSE_HEALTH = columns(
    "window_start timestamp_ntz, resource string, responses bigint, rejected bigint, records bigint"
)

FETCH_SESSIONS = columns(
    "resource string, session_start timestamp_ntz, session_end timestamp_ntz, responses bigint, "
    "over_target boolean"
)

TEAM_TOTALS = columns(
    "competition_id bigint, season_year bigint, team_id bigint, played bigint, points bigint, "
    "goals_for bigint, goals_against bigint"
)
