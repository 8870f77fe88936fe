"""Test the CLI end to end, from landing files to SQL queries on the marts. The API responses are synthetic."""

from tests.builders import (
    make_competitions_response,
    make_df,
    match,
    make_response,
    values,
)
from touchline.cli import main
from touchline.scratch import generate_unique_name
from touchline.sources.landing import write_landing_responses


def test_exit_codes_distinguish_clean_incomplete_and_fatal_runs(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    plan_path = tmp_path / "plan.txt"
    plan_path.write_text("PL\n\nCL\n")
    write_landing_responses(
        make_df(
            spark,
            "api_responses",
            [
                make_competitions_response(),
                make_response("matches", [match(1), match(2)]),
            ],
        ),
        landing_dir,
    )
    warehouse_args = ["--warehouse", str(tmp_path / generate_unique_name("store"))]

    assert main(["sql", *warehouse_args, "SELECT * FROM stg_matches"], spark) == 2
    assert main(["setup", *warehouse_args, "--buckets", "1"], spark) == 0
    assert main(["setup", *warehouse_args], spark) == 0
    assert (
        main(
            [
                "daily",
                *warehouse_args,
                "--landing",
                landing_dir,
                "--plan",
                str(plan_path),
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--landing",
                landing_dir,
                "--resource",
                "matches",
                "--competition",
                "XX",
            ],
            spark,
        )
        == 1
    )
    assert (
        main(["load", *warehouse_args, "--landing", str(tmp_path / "absent")], spark)
        == 2
    )
    assert main(["monitor", *warehouse_args, "--landing", landing_dir], spark) == 0
    assert (
        main(
            [
                "report",
                "team_season_stats",
                *warehouse_args,
                "--competition",
                "PL",
                "--output",
                str(tmp_path / "teams"),
            ],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "teams")), "team_id", "points") == [
        (1, 6),
        (2, 0),
    ]

    statement = "SELECT match_id, season_key FROM stg_matches JOIN dim_seasons USING (competition_id, season_year)"
    assert (
        main(
            ["sql", *warehouse_args, statement, "--output", str(tmp_path / "answer")],
            spark.newSession(),
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "answer")), "match_id", "season_key"
    ) == [(1, "PL-2023"), (2, "PL-2023")]


def test_stream_exit_code_reports_skipped_responses(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    write_landing_responses(
        make_df(spark, "api_responses", [make_response("areas", "<html>busy</html>")]),
        landing_dir,
    )
    command = [
        "stream",
        "--warehouse",
        str(tmp_path / generate_unique_name("store")),
        "--landing",
        landing_dir,
        "--no-quarantine",
    ]
    assert main(command, spark) == 1
    assert main(command, spark) == 0


def test_runs_query_by_name(spark, sample_dir, capsys):
    assert main(["query", "head_to_head", "--data", sample_dir], spark) == 0
    assert "team_a_id" in capsys.readouterr().out
