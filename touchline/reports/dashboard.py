"""The dashboard's five reports, served from the published marts. They never read a raw table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.operators.joins import semi_join
from touchline.reports import matches, people, standings, teams
from touchline.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """Filtered reports over one warehouse. A filter that matches nothing produces an empty result.

    ``competition`` selects every published competition with that code. It and ``season``
    apply to all reports, ``matchday`` to results, league tables and details, and ``match_id`` to results
    and details. Each report prunes partitions using its filters.
    """

    warehouse: Warehouse
    competition: str | None = None
    season: int | None = None
    matchday: int | None = None
    match_id: int | None = None

    def match_results(self) -> DataFrame:
        """Return finished matches with competition and team names, newest first."""
        filtered_matches = self._fact(
            "fct_matches", matchday=self.matchday, match_id=self.match_id
        )
        return matches.match_results(
            filtered_matches, *self._dimensions("competitions", "teams")
        )

    def league_table(self) -> DataFrame:
        """Return standings at the selected matchday, defaulting to each season's latest."""
        filtered_standings = self._fact("fct_standings", matchday=self.matchday)
        return standings.league_table(
            filtered_standings,
            *self._dimensions("competitions", "teams"),
            matchday=self.matchday,
        )

    def scorer_leaderboard(self) -> DataFrame:
        """Return each season's scorers, ranked by goals."""
        return people.scorer_leaderboard(
            self._fact("fct_top_scorers"), *self._dimensions("persons", "teams")
        )

    def team_season_stats(self) -> DataFrame:
        """Return each team's statistics per season."""
        return teams.team_season_stats(
            self._fact("fct_matches"), *self._dimensions("teams")
        )

    def match_detail(self) -> DataFrame:
        """Return each match's event timeline and referees."""
        filtered_matches = self._fact(
            "fct_matches", matchday=self.matchday, match_id=self.match_id
        )
        events = self._fact("fct_match_events", match_id=self.match_id)
        return matches.build_match_timeline(
            filtered_matches.join(events, "match_id", "left"),
            *self._dimensions("persons"),
        )

    def _dimensions(self, *names: str) -> list[DataFrame]:
        return [self.warehouse.read(f"dim_{name}") for name in names]

    def _fact(self, name: str, **filters: int | None) -> DataFrame:
        table, filters = self.warehouse.table(name), filters | {
            "season_year": self.season
        }
        active_filters = {
            column: value for column, value in filters.items() if value is not None
        }
        if self.competition is None:
            return table.scan(**active_filters)
        competition_ids = self.warehouse.read(
            "dim_competitions", code=self.competition
        ).selectExpr("competition_id")
        return semi_join(
            table.scan_for(competition_ids, **active_filters), competition_ids
        )


REPORTS: dict[str, Callable[[Dashboard], DataFrame]] = {
    "match_results": Dashboard.match_results,
    "league_table": Dashboard.league_table,
    "scorer_leaderboard": Dashboard.scorer_leaderboard,
    "team_season_stats": Dashboard.team_season_stats,
    "match_detail": Dashboard.match_detail,
}
