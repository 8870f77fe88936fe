"""Parse and validate API responses, and explode them into records."""

from pyspark.sql import DataFrame

from touchline.functions.json_values import (
    allow_duplicate_keys,
    extract_array_elements,
    integer,
    parse,
    struct_type,
)
from touchline.functions.literals import literal, literal_list
from touchline.ingest.resources import KNOWN_RESOURCES, LIST_FIELDS
from touchline.operators.frames import aggregate

ENVELOPE_COLUMNS = (
    "response_id",
    "resource",
    "competition_code",
    "season_year",
    "fetched_at",
)

_ID_FIELD = integer("id")
_MATCHDAY_FIELD = integer("season.currentMatchday")
_RECORD_ID_FIELDS = dict.fromkeys(LIST_FIELDS.values(), _ID_FIELD) | {
    "scorers": integer("player.id")
}
_LIST_TYPES = ",".join(
    f"{name}:array<{struct_type([field.path])}>"
    for name, field in _RECORD_ID_FIELDS.items()
)
_DOCUMENT_SCHEMA = (
    f"struct<id:variant,season:struct<currentMatchday:variant>,{_LIST_TYPES}>"
)


def _case_by_resource(list_exprs: dict[str, str], person_expr: str) -> str:
    cases = " ".join(
        f"WHEN '{resource}' THEN {list_exprs[name]}"
        for resource, name in LIST_FIELDS.items()
    )
    return f"CASE resource {cases} WHEN 'persons' THEN {person_expr} END"


# One ID struct per element, or null for non-objects. The whole array is null if the body lacks its records.
_RECORD_IDS_EXPR = _case_by_resource(
    {
        name: f"transform(document.{name}, item -> nvl2(item, named_struct('id', {field.variant('item')}), NULL))"
        for name, field in _RECORD_ID_FIELDS.items()
    },
    f"nvl2({_ID_FIELD.read('document')}, array(named_struct('id', document.id)), NULL)",
)

# Extract each element's JSON from the raw body, because a variant would normalize 2.0 to 2.
_RECORD_TEXTS_EXPR = _case_by_resource(
    {name: extract_array_elements("body", name) for name in _RECORD_ID_FIELDS},
    "array(body)",
)

_STATUS_EXPR = f"""CASE
    WHEN response_id IS NULL OR resource IS NULL OR fetched_at IS NULL THEN 'broken_line'
    WHEN resource NOT IN ({literal_list(KNOWN_RESOURCES)}) THEN 'unknown_resource'
    WHEN document IS NULL THEN 'invalid_body'
    WHEN heads IS NULL THEN 'no_records'
    ELSE 'readable' END"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Assign each response a ``status`` and extract ``records`` (ID and JSON text) from the readable ones.

    A response is readable if its body is a single complete JSON object containing the resource's
    array, which may be empty; a persons response needs an integer ID. Only rejected responses retain
    ``body``. Duplicate responses are kept, since downstream steps deduplicate by key. Supports streaming.
    """
    allow_duplicate_keys(responses_df.sparkSession)
    # The generator blocks predicate pushdown, so downstream filters do not reparse the body.
    documents_df = responses_df.selectExpr(
        *ENVELOPE_COLUMNS,
        "body",
        f"explode(array({parse('body', _DOCUMENT_SCHEMA)})) AS document",
    )
    validated_df = documents_df.selectExpr(
        "*", f"{_RECORD_IDS_EXPR} AS heads"
    ).selectExpr("*", f"{_STATUS_EXPR} AS status")
    record_expr = (
        f"named_struct('id', {_ID_FIELD.read('head')}, 'text', nvl2(head, text, NULL))"
    )
    return validated_df.selectExpr(
        *ENVELOPE_COLUMNS,
        "if(status = 'readable', NULL, body) AS body",
        "status",
        "if(status = 'readable', CAST(size(heads) AS bigint), NULL) AS record_count",
        f"{_MATCHDAY_FIELD.read('document')} AS current_matchday",
        f"if(status = 'readable', zip_with(heads, {_RECORD_TEXTS_EXPR}, (head, text) -> {record_expr}), NULL) AS records",
    )


def filter_by_resource(responses_df: DataFrame, *resources: str) -> DataFrame:
    """Filter raw or parsed responses to the given resources."""
    return responses_df.where(f"resource IN ({literal_list(resources)})")


def explode_records(parsed_df: DataFrame, resource: str) -> DataFrame:
    """Return one row per record of a resource, with its request metadata, array index (``_place``) and JSON text."""
    exploded_df = parsed_df.where(f"resource = {literal(resource)}").selectExpr(
        "*", "posexplode(coalesce(records, array())) AS (_place, record)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (response_id, resource, fetched_at, body, status, record_count, records, record)",
        "response_id AS _response_id",
        "fetched_at AS _ingested_at",
        "record.id AS id",
        "record.text AS _record",
    )


def summarize_response_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per response with its number of landed copies, status and record count."""
    counts_df = aggregate(
        parsed_df, [*ENVELOPE_COLUMNS, "status", "record_count"], copies="count(*)"
    )
    return counts_df.selectExpr(*ENVELOPE_COLUMNS, "copies", "status", "record_count")
