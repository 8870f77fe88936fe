"""SQL generation for the staging and intermediate models, since persistent views require a SQL definition."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchline.models.intermediate import SEASON_COLUMNS
from touchline.models.lineage import STAGING, Models
from touchline.operators.versions import newest
from touchline.schemas import RAW


@dataclass(frozen=True)
class _Select:
    """SQL builder with a DataFrame-like API, so the model functions can be reused for view definitions."""

    sparkSession: SparkSession
    text: str

    @property
    def columns(self) -> list[str]:
        return self.sparkSession.sql(self.text).columns

    def selectExpr(self, *expressions: str) -> "_Select":
        return _Select(
            self.sparkSession, f"SELECT {', '.join(expressions)} FROM ({self.text})"
        )

    def where(self, condition: str) -> "_Select":
        return _Select(
            self.sparkSession, f"SELECT * FROM ({self.text}) WHERE {condition}"
        )

    def drop(self, column: str) -> "_Select":
        return self.selectExpr(f"* EXCEPT ({column})")

    def withColumnRenamed(self, old: str, new: str) -> "_Select":
        return self.selectExpr(f"* EXCEPT ({old})", f"{old} AS {new}")


def build_view_queries(spark: SparkSession, raw_namespace: str) -> dict[str, str]:
    """Return the SQL query for each of the nine views, reading from the raw tables in ``raw_namespace``."""
    models = Models(
        lambda name: _Select(
            spark, f"SELECT {', '.join(RAW[name])} FROM {raw_namespace}.{name}"
        )
    )
    seasons_sql = f"""SELECT {", ".join(SEASON_COLUMNS)}
        FROM (SELECT competition_id, season_year, count(*) AS match_count FROM ({models.fct_matches.text}) GROUP BY ALL)
        LEFT JOIN ({newest(models.stg_competitions, "competition_id").text}) USING (competition_id)"""
    return {name: models[name].text for name in (*STAGING, "int_match_events")} | {
        "int_competition_seasons": seasons_sql
    }
