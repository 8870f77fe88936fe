"""Register the models in the Spark catalog, so any session can query them by name, and document their columns."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.literals import literal_list
from touchline.models.lineage import INTERMEDIATE, LAYERS, MODELS, STAGING
from touchline.models.views import build_view_queries
from touchline.operators.frames import derive, summary_table, union_all
from touchline.plans.run import Run
from touchline.plans.setup import create_raw_store
from touchline.schemas import MARTS

_MODEL_INPUTS = {
    model: deps or (model.replace("stg_", "raw_"),)
    for layer in LAYERS
    for model, deps in layer.items()
}
_COLUMN_METADATA_DDL = (
    "model string, column_name string, layer string, column_no bigint, data_type string"
)


def get_layer(model: str) -> str:
    return (
        "staging"
        if model in STAGING
        else "intermediate" if model in INTERMEDIATE else "marts"
    )


def get_published_name(warehouse_name: str, model: str) -> str:
    """Return a model's qualified catalog name, such as ``football_staging.stg_matches``."""
    return f"{warehouse_name}_{get_layer(model)}.{model}"


def publish_models(run: Run) -> None:
    """Register all 18 models, and write their columns, types and direct inputs to ``model_columns``.

    Staging and intermediate models are views over the raw tables, so they store no data and reflect
    subsequent loads. Marts are empty until a build populates them. Publishing is idempotent.
    """
    spark = run.spark
    warehouse_name = run.warehouse.name
    create_raw_store(run)
    for model, query in build_view_queries(spark, f"{warehouse_name}_raw").items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {get_published_name(warehouse_name, model)} AS {query}"
        )
    run.for_each(MARTS, run.table)
    column_metadata = [
        (*column, ",".join(_MODEL_INPUTS[model]))
        for model in MODELS
        for column in _describe_columns(spark, warehouse_name, model)
    ]
    metadata_df = summary_table(
        spark, f"{_COLUMN_METADATA_DDL}, inputs string", column_metadata
    )
    run.table("model_columns").replace(
        derive(metadata_df, inputs="split(inputs, ',')").coalesce(1)
    )
    run.log("models_published", models=len(MODELS), columns=len(column_metadata))


def profile_published(spark: SparkSession, warehouse_name: str) -> DataFrame:
    """Return the catalog metadata, row count and null count for every column of every published model."""
    profiles = []
    for model in MODELS:
        column_metadata = _describe_columns(spark, warehouse_name, model)
        stack_args = ", ".join(
            f"{literal_list(column)}, count(*), count_if({column[1]} IS NULL)"
            for column in column_metadata
        )
        aliases = (
            "model, column_name, layer, column_no, data_type, row_count, null_rows"
        )
        stack_expr = f"stack({len(column_metadata)}, {stack_args}) AS ({aliases})"
        profiles.append(
            spark.table(get_published_name(warehouse_name, model)).selectExpr(
                stack_expr
            )
        )
    return derive(union_all(profiles), column_no="CAST(column_no AS bigint)")


def _describe_columns(
    spark: SparkSession, warehouse_name: str, model: str
) -> list[tuple]:
    dtypes = spark.table(get_published_name(warehouse_name, model)).dtypes
    return [
        (model, column, get_layer(model), position, data_type)
        for position, (column, data_type) in enumerate(dtypes, 1)
    ]
