"""Write the records skipped by a load or refresh to audit tables.

The log contains the count, a sample of competitions and seasons, and the load id for looking up the rest.
"""

from pyspark.sql import DataFrame

from touchline.functions.literals import literal_list
from touchline.ingest.resources import KNOWN_RESOURCES
from touchline.operators.frames import aggregate, derive
from touchline.operators.joins import excluding
from touchline.operators.versions import first_per_key
from touchline.plans.run import Run

# A malformed line may have no response id, so the deduplication key includes the body hash.
_REJECT_KEY = ("response_id", "body_hash")
_LOG_SAMPLE_SIZE = 20


def store_rejects(run: Run, parsed_df: DataFrame) -> dict[str, int]:
    """Store deduplicated unreadable responses with their reject reason and body. Returns counts by resource."""
    rejects_df = first_per_key(
        _with_body_hash(parsed_df.where("status != 'readable'")),
        _REJECT_KEY,
        ["fetched_at"],
    )
    labeled_df = derive(
        rejects_df,
        resource=f"if(resource IN ({literal_list(KNOWN_RESOURCES)}), resource, 'other')",
    )
    counts = dict(aggregate(labeled_df, ["resource"], responses="count(*)").collect())
    if counts:
        existing_keys_df = _with_body_hash(
            run.warehouse.read("rejected_responses")
        ).selectExpr(*_REJECT_KEY)
        load_id = run.warehouse.next_load_id()
        run.journal(
            "rejected_responses", excluding(rejects_df, existing_keys_df), load_id
        )
        scoped_df = rejects_df.where("competition_code IS NOT NULL")
        sample_scopes = _sample_for_log(
            scoped_df, "resource", "competition_code", "season_year"
        )
        run.warn(
            "responses_rejected",
            responses=counts,
            first_scopes=sample_scopes,
            load_id=load_id,
        )
    return counts


def report_unknown_codes(
    run: Run, requested_df: DataFrame, competitions_df: DataFrame
) -> int:
    """Record requested competition codes that are not planned or have no id. Returns their count."""
    known_df = competitions_df.where("competition_id IS NOT NULL").selectExpr(
        "competition_code"
    )
    load_id = run.warehouse.next_load_id()
    unknown_count = run.journal(
        "unknown_codes",
        excluding(requested_df.selectExpr("code AS competition_code"), known_df),
        load_id,
    )
    if unknown_count:
        sample_codes = _sample_for_log(
            run.warehouse.read("unknown_codes", _load_id=load_id), "competition_code"
        )
        run.warn(
            "codes_unknown",
            codes=unknown_count,
            first_scopes=sample_codes,
            load_id=load_id,
        )
    return unknown_count


def report_missing_details(run: Run, person_ids_df: DataFrame) -> int:
    """Record squad members with missing details, unless already recorded. Returns the total number missing."""
    missing_count = person_ids_df.count()
    if missing_count:
        run.journal(
            "missing_persons",
            excluding(person_ids_df, run.warehouse.read("missing_persons")),
        )
        run.warn("person_details_missing", persons=missing_count)
    return missing_count


def _sample_for_log(df: DataFrame, *columns: str) -> list[dict]:
    return [
        row.asDict()
        for row in df.select(*columns)
        .distinct()
        .orderBy(*columns)
        .take(_LOG_SAMPLE_SIZE)
    ]


def _with_body_hash(responses_df: DataFrame) -> DataFrame:
    return derive(responses_df, body_hash="md5(body)")
