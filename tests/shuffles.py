"""Helpers for measuring the shuffle volume of a query plan."""

from pyspark.sql import DataFrame

# Disable broadcast joins to mimic large tables, and AQE so that the plan is static and can be traversed.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written. Requires ``FORCE_SHUFFLE_CONF`` to be applied."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
