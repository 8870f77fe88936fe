"""Write candidate rows to a mart, optionally quarantining those that fail its data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.plans.run import Run
from touchline.quality.checks import may_have_duplicates, with_failed_checks
from touchline.quality.rules import get_publish_checks
from touchline.storage.layout import quarantine_of


def get_watermark_name(mart: str) -> str:
    """Return the warehouse state key for a mart's watermark."""
    return f"watermarks/{mart}"


def publish(
    run: Run, mart: str, candidates_df: DataFrame, quarantine: bool = False
) -> int:
    """Overwrite a mart and its quarantine table. Returns the candidate row count.

    Existing rows remain until the new ones are staged. The mart's watermark is cleared first, so
    the next build is a full rebuild unless the watermark has been set again.
    """
    run.warehouse.state.clear(get_watermark_name(mart))
    quarantined_count = 0
    if quarantine:
        candidates_df, invalid_df = _split_valid_invalid(
            mart, run.scratch.save(candidates_df)
        )
        quarantined_count = run.table(quarantine_of(mart)).replace(invalid_df)
    elif run.warehouse.has(quarantine_of(mart)):
        run.table(quarantine_of(mart)).clear()
    published_count = run.table(mart).replace(
        candidates_df, gather=run.warehouse.layout.is_fine_grained
    )
    return _log_publish_counts(
        run, "mart_rebuilt", mart, published_count, quarantined_count
    )


def merge_into(
    run: Run,
    mart: str,
    candidates_df: DataFrame,
    replaced_keys: Sequence[DataFrame],
    quarantine: bool,
) -> int:
    """Replace the fact rows matching ``replaced_keys`` with materialized candidates. Returns the candidate row count.

    The keys are deleted from both the fact and its quarantine table, so a row moves between them
    when a new version starts failing or passing the checks.
    """
    quarantined_count = 0
    if quarantine:
        candidates_df, invalid_df = _split_valid_invalid(mart, candidates_df)
        quarantined_count = run.table(quarantine_of(mart)).merge(
            invalid_df, *replaced_keys
        )
    return _log_publish_counts(
        run,
        "mart_merged",
        mart,
        run.table(mart).merge(candidates_df, *replaced_keys),
        quarantined_count,
    )


def _split_valid_invalid(
    mart: str, candidates_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split candidates into valid and invalid rows, listing each row's failures in ``failed_checks``."""
    # Duplicate keys are rare. Checking the key columns first usually avoids a join on the full rows.
    checks = [
        check
        for check in get_publish_checks(mart)
        if not check.is_uniqueness or may_have_duplicates(candidates_df, check)
    ]
    checked_df = with_failed_checks(candidates_df, checks)
    return checked_df.where("size(failed_checks) = 0"), checked_df.where(
        "size(failed_checks) > 0"
    )


def _log_publish_counts(
    run: Run, event: str, mart: str, published_count: int, quarantined_count: int
) -> int:
    run.log(event, model=mart, rows=published_count)
    if quarantined_count:
        run.warn("rows_quarantined", model=mart, rows=quarantined_count)
    return published_count + quarantined_count
