"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.files import HadoopDirectory

# zstd compresses JSON text and hexadecimal ids to just over half their size under Snappy.
COMPRESSION = "zstd"

_SPLIT_FOLDERS = 64

# Keep row groups small: Spark reads up to 4,096 rows per batch, and one response can be a megabyte.
_ROW_GROUP_BYTES = 2**22


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a directory name or catalog identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{generate_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. Intended for narrow rows."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage. The files are retained because the result reads from them."""
    path = generate_scratch_path(rows.sparkSession, "kept")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=COMPRESSION
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """A unique directory of temporary tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a saved table supports column pruning and has size statistics, so Spark can
    choose a broadcast join before it shuffles the other side.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = HadoopDirectory(spark, get_checkpoint_dir(spark))
        self._name = generate_unique_name("scratch")

    def save(self, rows: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write ``rows`` to a temporary table and return a DataFrame that reads from it.

        With ``split_by``, an equality filter on that column prunes to one partition. Partitioning by
        its hash bounds the partition count and keeps unusual values out of directory names.
        """
        if split_by is None:
            return self._write(rows)
        partition_expr = f"pmod(hash({split_by}), {_SPLIT_FOLDERS})"
        saved_df = self._write(
            rows.selectExpr("*", f"{partition_expr} AS scratch_folder"),
            "scratch_folder",
        )
        return saved_df.where(f"scratch_folder = {partition_expr}").drop(
            "scratch_folder"
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = self._shared.path(f"{self._name}/{generate_unique_name('table')}")
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self._shared.discard(self._name)
