"""Generate small adversarial tables with a high rate of data quality problems.

All data is synthetic, and the malformed JSON is intentional. Ids and timestamps are drawn from
narrow ranges to force duplicate keys and ties. Any JSON value may be missing or have the wrong type.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import write_tables
from touchline.ingest.resources import LIST_FIELDS, PER_SEASON_RESOURCES, source_field
from touchline.schemas import JSON_TYPES, RAW

_CODES = ["PL", "PL", "PL", "CL", "CL", "ELC", "XX", "pl", "Ü1"]
_SEASONS = [2021, 2023, 2023, 2024, 2025]
_NAMES = [
    "Northbridge",
    " São Telmo ",
    'The "Owls"',
    "{}",
    "[1]",
    "null",
    "",
    "Ωmega",
    "𝔘nited",
    "ｚ",
    "a\\b'c",
]
_MALFORMED_VALUES = [
    None,
    "45+2",
    "",
    " 7",
    "+7",
    "7\n",
    "-3",
    "007",
    1.5,
    True,
    2**70,
    "2023-02-30",
    "2023",
    [],
    [1],
    {},
    {"id": 1},
]
_SCALAR_TYPES = {"bigint": int, "string": str}


class _HostileDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def number(self, max_value: int) -> int:
        return self.random.randint(0, max_value)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.number(max_count))]

    def time(self) -> datetime:
        """Return a random timestamp near the merge cutoff or New York's daylight saving time gap."""
        start = self.pick(
            datetime(2025, 3, 9, 1, 30),
            datetime(2025, 11, 30, 23),
            datetime(2026, 3, 8, 1, 30),
        )
        return start + timedelta(
            minutes=self.pick(0, 20, 40, 60, 80, 100, 121, 151, 200),
            microseconds=self.pick(0, 0, 1),
        )

    def named(self, max_id: int) -> dict:
        return {"id": self.number(max_id), "name": self.pick(*_NAMES)}

    def season(self) -> dict:
        year = self.pick(*_SEASONS)
        return {
            "id": year,
            "startDate": f"{year}-08-1{self.number(1)}",
            "endDate": f"{year + 1}-05-1{self.number(1)}",
        }

    def areas(self) -> dict:
        return self.named(24) | {
            "code": self.pick("A", "B"),
            "parentArea": self.named(28),
            "childAreas": [],
        }

    def competitions(self) -> dict:
        code = self.pick(*_CODES)
        return {
            "id": self.pick(_CODES.index(code), _CODES.index(code), self.number(9)),
            "name": self.pick(*_NAMES),
            "code": code,
            "type": self.pick("LEAGUE", "CUP", "CUP", "PLAYOFFS"),
            "area": self.named(28),
            "seasons": self.some(self.season, 3),
            "currentSeason": self.season(),
        }

    def competition_detail(self) -> dict:
        return self.season()

    def matches(self) -> dict:
        home, away = self.named(9), self.named(9)

        def make_event(**fields) -> dict:
            return {
                "minute": self.pick(10, 45, 80),
                "team": self.pick(home, home, away, away, self.named(9)),
                **fields,
            }

        def make_goal() -> dict:
            return make_event(
                type=self.pick("REGULAR", "PENALTY", "OWN"),
                scorer=self.named(3),
                assist=self.named(3),
            )

        return {
            "id": self.number(220),
            "utcDate": f"{self.time():%Y-%m-%dT%H:%M:%S}Z",
            "status": self.pick(*["FINISHED"] * 9, "SCHEDULED", "AWARDED", "finished"),
            "matchday": self.number(3),
            "stage": self.pick(*["REGULAR_SEASON"] * 8, "FINAL", "QUALIFYING"),
            "attendance": self.number(50),
            "competition": {
                "id": self.pick(0, 0, 3, self.number(9)),
                "code": self.pick(*_CODES),
            },
            "season": self.season(),
            "homeTeam": home,
            "awayTeam": away,
            "score": {
                "winner": self.pick(
                    "HOME_TEAM", "HOME_TEAM", "AWAY_TEAM", "DRAW", "home"
                ),
                **{
                    period: {"home": self.number(2), "away": self.number(2)}
                    for period in ("fullTime", "halfTime")
                },
            },
            "goals": self.some(make_goal, 4),
            "bookings": self.some(
                lambda: make_event(
                    card=self.pick("YELLOW", "RED", "YELLOW_RED"), player=self.named(3)
                ),
                3,
            ),
            "substitutions": self.some(
                lambda: make_event(playerIn=self.named(3), playerOut=self.named(50)), 3
            ),
            "penalties": self.some(
                lambda: make_event(
                    player=self.named(3), scored=self.pick(True, True, False)
                ),
                3,
            ),
            "referees": self.some(
                lambda: self.named(3) | {"type": self.pick("REFEREE", "VAR")}, 3
            ),
            "odds": {
                outcome: self.pick(1.25, 2.5, 3.75, 6, 0)
                for outcome in ("homeWin", "draw", "awayWin")
            },
            "extra field": self.pick(*_MALFORMED_VALUES),
        }

    def teams(self) -> dict:
        return self.named(14) | {
            "founded": 1900,
            "area": self.named(28),
            "squad": self.some(lambda: self.named(50), 6),
        }

    def persons(self) -> dict:
        return self.named(50) | {
            "position": self.pick("Goalkeeper", "Midfield", "Sweeper"),
            "dateOfBirth": "1999-12-31",
            "lastUpdated": self.pick(
                "2024-02-29T23:59:59Z", "2024-02-29T24:00:00Z", "2024-02-29 10:00:00"
            ),
            "currentTeam": self.named(3),
        }

    def standings(self) -> dict:
        stat_fields = (
            "position",
            "playedGames",
            "won",
            "draw",
            "lost",
            "points",
            "goalsFor",
            "goalsAgainst",
            "goalDifference",
        )
        return {
            "type": self.pick("TOTAL", "TOTAL", "TOTAL", "HOME", "total"),
            "stage": self.pick("REGULAR_SEASON", "REGULAR_SEASON", "PLAYOFFS"),
            "group": self.pick(None, None, "GROUP_A"),
            "table": self.some(
                lambda: {
                    "team": self.named(9),
                    **{name: self.number(2) for name in stat_fields},
                },
                4,
            ),
        }

    def top_scorers(self) -> dict:
        return {
            "player": {"id": self.number(8)},
            "team": {"id": self.number(1)},
            "goals": self.number(2),
            "assists": None,
        }

    def spoil(self, value):
        """Recursively corrupt a value by randomly dropping keys, reordering them or injecting malformed values."""
        if self.random.random() < 0.03:
            return self.pick(*_MALFORMED_VALUES)
        if isinstance(value, dict):
            keys = self.random.sample(list(value), len(value))
            return {
                key: self.spoil(value[key])
                for key in keys
                if self.random.random() > 0.01
            }
        if isinstance(value, list):
            return [self.spoil(item) for item in value]
        return (
            str(value) if type(value) is int and self.random.random() < 0.05 else value
        )

    def text(self, value) -> str | None:
        body = json.dumps(
            self.spoil(value),
            ensure_ascii=self.pick(True, False),
            indent=self.pick(None, None, 1),
        )
        if self.random.random() > 0.05:
            return body
        return self.pick(
            None,
            "",
            "<html>busy</html>",
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            '{"error": 429}',
        )

    def raw_rows(self, resource: str, count: int) -> list[dict]:
        rows = {}
        for index in range(count):
            record, row = getattr(self, resource)(), {"_ingested_at": self.time()}
            for column, dtype in RAW[f"raw_{resource}"].items():
                value = record.get(source_field(column))
                if dtype in JSON_TYPES:
                    row[column] = self.text(value)
                elif dtype in _SCALAR_TYPES and (
                    column == "id" or self.random.random() > 0.04
                ):
                    row[column] = value
            if resource == "matches":
                row["utc_date"] = self.pick(*[self.time()] * 12, None)
            if resource in ("standings", "top_scorers"):
                row |= {
                    "competition_id": self.pick(0, 0, 3),
                    "season_year": self.pick(*_SEASONS),
                }
                row |= {
                    "matchday": self.pick(None, 1, 2, 3),
                    "player_id": record.get("player", {}).get("id"),
                }
            key_columns = (
                ("id", "_ingested_at")
                if "id" in row
                else (*RAW["raw_standings"].keys() - {"table_rows"},)
            )
            rows[
                (
                    index
                    if resource == "top_scorers"
                    else tuple(row.get(column) for column in key_columns)
                )
            ] = row
        return self.with_copies(list(rows.values()))

    def responses(self) -> list[dict]:
        counts = {
            "areas": 3,
            "competitions": 4,
            "competition_detail": 12,
            "persons": 40,
        }
        counts |= dict.fromkeys(PER_SEASON_RESOURCES, 30)
        response_rows = []
        for resource, count in counts.items():
            for _ in range(count):
                factory = getattr(self, resource)
                list_body = {
                    LIST_FIELDS.get(resource): self.some(
                        factory, 60 if resource == "top_scorers" else 9
                    )
                }
                list_body["season"] = {"currentMatchday": self.pick(None, 1, 2)}
                body = factory() if resource == "persons" else list_body
                response_rows.append(
                    {
                        "resource": self.pick(
                            *[resource] * 30, resource.title(), "line/ups", ""
                        ),
                        "competition_code": self.pick(*_CODES, None),
                        "season_year": self.pick(*_SEASONS, None),
                        "fetched_at": self.time(),
                        "body": self.text(body),
                    }
                )
        self.random.shuffle(response_rows)
        return self.with_copies(
            [row | {"response_id": index} for index, row in enumerate(response_rows)]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))


def write_hostile_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _HostileDataGenerator(seed)
    row_counts = {
        "areas": 25,
        "competitions": 8,
        "matches": 330,
        "teams": 14,
        "persons": 45,
        "standings": 90,
        "top_scorers": 150,
    }
    return write_tables(
        output_dir,
        api_responses=generator.responses(),
        plan_codes=[("PL",), ("CL",), ("ELC",), ("Ü1",), ("NONE",)],
        **{
            f"raw_{resource}": generator.raw_rows(resource, count)
            for resource, count in row_counts.items()
        },
    )
