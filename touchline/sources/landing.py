"""The landing zone: JSON Lines files, plain or gzipped, with one response per line.

Each line contains the request (``resource``, ``competition_code``, ``season_year``), a ``response_id``,
``fetched_at`` in ISO 8601 format (UTC unless a time zone is given), and the ``body``. The body is
stored as a string so that the line remains valid JSON even if the body is truncated.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.functions.times import to_utc_time
from touchline.scratch import generate_unique_name

_LINE_SCHEMA = schemas.ddl(
    schemas.RESPONSES | {"fetched_at": "timestamp", "_line": "string"}
)
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": "_line",
    "recursiveFileLookup": "true",
    "timeZone": "UTC",
}

# Gzip files are not splittable, so write a large delivery as many files that can be read in parallel.
_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1000}


def write_landing_responses(responses_df: DataFrame, landing_dir: str) -> None:
    """Write responses to the landing zone as one new delivery of compressed files."""
    writer = responses_df.selectExpr(*schemas.RESPONSES).write.options(**_WRITE_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        f"{landing_dir}/{generate_unique_name('delivery')}"
    )


def read_landed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read responses from a directory or files. A corrupt record gets a null resource and its raw text as the body."""
    return _parse_responses(
        spark.read.schema(_LINE_SCHEMA).options(**_READ_OPTIONS).json(paths)
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory of landed responses and the ``read`` function that loads selected files from it."""

    spark: SparkSession
    folder: str
    read: Callable[[SparkSession, list[str]], DataFrame] = read_landed

    def files(self) -> DataFrame:
        """List the ``path``, ``size`` and modification time of every file without opening it."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.folder)
        )
        return files_df.selectExpr(
            "path", "length AS size", "unix_millis(modificationTime) AS modified"
        )

    def responses(self, paths: list[str]) -> DataFrame:
        """Read responses from the given files, escaping glob characters so that Spark treats paths literally."""
        return self.read(
            self.spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        )


def stream_landed(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream responses from new files, producing the same rows as :func:`read_landed`."""
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _parse_responses(reader.json(landing_dir))


def _parse_responses(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "response_id",
        "if(_line IS NULL, resource, NULL) AS resource",
        "competition_code",
        "season_year",
        f"{to_utc_time('fetched_at')} AS fetched_at",
        "coalesce(_line, body) AS body",
    )
