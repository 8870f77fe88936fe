"""Helpers that provide models and a temporary warehouse for queries over exported tables."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from touchline.models.lineage import Models
from touchline.plans.run import start_run
from touchline.plans.setup import import_raw
from touchline.scratch import generate_scratch_path
from touchline.sources.dataset import Dataset
from touchline.storage.layout import Layout
from touchline.storage.warehouse import Warehouse


def load_models(spark: SparkSession, data_dir: str) -> Models:
    """Return models that read directly from the exported raw tables."""
    return Models(Dataset(spark, data_dir).table)


def create_scratch_warehouse(
    dataset: Dataset, raw_tables: Iterable[str] = (), raw_by_day: bool = False
) -> Warehouse:
    """Create a temporary warehouse with default partitioning, seeded with copies of ``raw_tables``."""
    spark = dataset.spark
    warehouse = Warehouse(
        spark,
        generate_scratch_path(spark, "trial"),
        layout=Layout(raw_by_day=raw_by_day),
    )
    if raw_tables:
        with start_run(warehouse, "import") as run:
            import_raw(run, dataset.table, raw_tables)
    return warehouse
