"""Input datasets stored as Parquet, with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.files import HadoopDirectory
from touchline.sources.landing import LandingZone

SCHEMAS = {
    "api_responses": schemas.RESPONSES,
    "api_refetches": schemas.RESPONSES,
    "api_deliveries": schemas.DELIVERIES,
    "plan_codes": schemas.PLAN_CODES,
    **schemas.RAW,
}


class Dataset:
    """Read-only access to exported raw tables, landed responses and the plan's competition codes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, str(location))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(schemas.ddl(SCHEMAS[name])).parquet(
            self._folder.path(f"{name}.parquet")
        )

    def responses(self) -> DataFrame:
        """Read the landed API responses with their request metadata."""
        return self.table("api_responses")

    def landing(self) -> LandingZone:
        """Expose the response files as a landing zone, for incremental loads that read each file once."""
        reader = self.spark.read.schema(schemas.ddl(schemas.RESPONSES))
        return LandingZone(
            self.spark,
            self._folder.path("api_responses.parquet"),
            lambda _, paths: reader.parquet(*paths),
        )

    def plan_codes(self) -> DataFrame:
        """Read the codes of the competitions to load."""
        return self.table("plan_codes")
