"""Tests for the DataFrame helpers and SQL expressions shared by the operators."""

from itertools import accumulate

from tests.llm.corpus import make_df
from touchline.llm.expressions import running
from touchline.llm.frames import salted_join, unwrap_columns, wrap_columns
from touchline.operators.frames import aggregate
from touchline.scratch import keep


def test_running_computes_cumulative_sum_and_max_of_arrays(spark):
    arrays = [[(7 * n) % 11 for n in range(size)] for size in (0, 1, 2, 3, 8, 9, 1025)]
    df = make_df(spark, "numbers array<int>", [(array,) for array in arrays])
    actual = df.selectExpr(
        running("numbers"), running("numbers", "greatest({}, {})")
    ).collect()
    assert list(map(tuple, actual)) == [
        (list(accumulate(array)), list(accumulate(array, max))) for array in arrays
    ]


def test_wrapped_columns_round_trip_with_dotted_and_conflicting_names(spark):
    df = make_df(
        spark, "given long, `a.b` string, Score long, doubled long", [(1, "x", 3, 4)]
    )
    result_df = unwrap_columns(
        wrap_columns(df, doubled="2 * given"), score="doubled", extra="5"
    )
    assert result_df.first().asDict() == {
        "given": 1,
        "a.b": "x",
        "score": 2,
        "doubled": 4,
        "extra": 5,
    }


def test_salted_join_distributes_skewed_null_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(40_000).selectExpr(
        "id", "if(id < 30000, NULL, id DIV 10) AS host"
    )
    joined_df = salted_join(
        skewed_df,
        keep(aggregate(skewed_df, ["host"], n_rows="count(*)")),
        ["host"],
        "id",
    )
    partition_stats = aggregate(
        joined_df.selectExpr("*", "spark_partition_id() AS task"),
        ["task"],
        n="count(*)",
        total="sum(n_rows)",
    ).collect()
    assert sum(stats.total for stats in partition_stats) == 30_000**2 + 10_000 * 10
    assert max(stats.n for stats in partition_stats) < 8_000
