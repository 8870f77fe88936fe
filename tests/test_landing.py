"""Tests for writing a batch of responses to the landing zone. All input is synthetic."""

from tests.builders import make_df, match, make_response
from tests.comparison import row_multiset
from touchline.sources.landing import write_landing_responses, read_landed


def test_large_batch_is_split_into_compressed_files_and_round_trips(spark, tmp_path):
    rows = [
        make_response("matches", [match(match_id), match(-match_id)])
        for match_id in range(2500)
    ]
    responses_df = make_df(spark, "api_responses", rows).coalesce(1)
    write_landing_responses(responses_df, str(tmp_path))
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("part-*")]
    assert (
        len(file_sizes) == 3
        and sum(file_sizes) < sum(len(row["body"]) for row in rows) / 5
    )
    assert row_multiset(read_landed(spark, str(tmp_path))) == row_multiset(responses_df)
