"""An unordered feed of match versions, stored as Parquet files with the ``raw_matches`` schema."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import RAW, ddl
from touchline.scratch import generate_unique_name


def append_versions(raw_matches_df: DataFrame, feed_dir: str) -> None:
    """Append match versions to the feed as one new delivery."""
    raw_matches_df.selectExpr(*RAW["raw_matches"]).write.parquet(
        f"{feed_dir}/{generate_unique_name('delivery')}"
    )


def stream_versions(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream match versions from new files in the feed."""
    reader = spark.readStream.schema(ddl(RAW["raw_matches"])).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)
