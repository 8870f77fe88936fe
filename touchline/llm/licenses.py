"""Licence detection with ordered signature rules. Uses only built-in functions and requires no shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.llm.expressions import find_all, let, running
from touchline.llm.frames import unwrap_columns, wrap_columns
from touchline.llm.license_rules import EVIDENCE_TYPES, RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` of each document for licence statements.

    A rule runs only on texts that contain its keyword as a word. Detections nested in another are dropped
    first, so "CC BY-NC" suppresses "CC BY". Remaining overlaps are resolved by priority. Ties between equal
    spans are broken by priority, then rule order. A denial, such as "not licensed under the GPL", takes
    part in overlap resolution like any other detection but is excluded from the output.

    Adds ``n_words``, ``detections`` (after suppression), ``base_detections`` (all base rule matches, even if
    suppressed), ``labels`` (the sorted, distinct labels of both) and ``score`` (the highest confidence in
    ``detections``, or 0), replacing existing columns with those names. Each detection has ``label``, ``rule``,
    and zero-based word offsets ``start`` and ``end``. Null text is treated as empty. Rows are scanned
    independently, including duplicates.
    """
    keywords_sql = f"array({literal_list(sorted({rule.keyword for rule in rules}))})"
    report_sql = let(
        """named_struct('n_words', CAST(size(words) AS BIGINT), 'detections', remaining, 'base_detections', base,
            'labels', sort_array(array_union(remaining.label, base.label)),
            'score', coalesce(array_max(remaining.confidence), 0D))""",
        words=find_all("lower(coalesce(text, ''))", _WORD_PATTERN),
        present=f"array_intersect(words, {keywords_sql})",
        found=f"if(size(present) = 0, array(), {_match_rules(rules)})",
        base="filter(found, hit -> hit.is_base)",
        remaining=f"filter({_resolve_overlaps(_drop_nested_detections('found'))}, hit -> hit.confidence > 0)",
    )
    # A generator evaluates the report once, however many of its fields are selected or filtered on later.
    scanned = wrap_columns(docs, text="text").selectExpr(
        "given", f"inline(array({report_sql}))"
    )
    return unwrap_columns(scanned, **{name: name for name in scanned.columns[1:]})


def _match_rules(rules: Sequence[Rule]) -> str:
    """Build SQL that finds all matches in ``words`` for the rules whose keyword is in ``present``.

    Matches are delimited with ``|``, which cannot occur in a word. Counting the spaces before each
    delimiter gives its word offset.
    """
    rule_structs_sql = ", ".join(
        f"""named_struct('number', {rule_index}, 'keyword', {literal(rule.keyword)}, 'label', {literal(rule.label)},
            'pattern', {literal(f" (?:{rule.pattern})(?= )")}, 'is_base', {rule.is_base},
            'priority', {EVIDENCE_TYPES[rule.evidence][0]}, 'confidence', {literal(EVIDENCE_TYPES[rule.evidence][1])})"""
        for rule_index, rule in enumerate(rules)
    )
    detection_sql = """named_struct('start', edges[i - 1], 'end', edge, 'label', sign.label, 'rule', sign.number,
        'priority', sign.priority, 'confidence', sign.confidence, 'is_base', sign.is_base)"""
    detections_sql = let(
        f"array_compact(transform(edges, (edge, i) -> if(i % 2 = 1, {detection_sql}, NULL)))",
        pieces=f"split(regexp_replace(spaced, sign.pattern, {literal('|$0|')}), {literal(r'\|')})",
        edges=running(
            "transform(pieces, piece -> octet_length(piece) - octet_length(replace(piece, ' ')))"
        ),
    )
    candidate_rules_sql = f"filter(array({rule_structs_sql}), sign -> array_contains(present, sign.keyword))"
    return let(
        f"flatten(transform({candidate_rules_sql}, sign -> {detections_sql}))",
        spaced="concat(' ', array_join(words, ' '), ' ')",
    )


def _drop_nested_detections(detections_sql: str) -> str:
    """Build SQL that sorts detections by start offset and drops those contained in another.

    After sorting, a detection is nested if an earlier one ends at or after its end.
    """
    sort_key_sql = "struct(hit.start, -hit.end AS longer, -hit.priority AS stronger, hit.rule, hit AS hit)"
    return let(
        "filter(ordered, (hit, i) -> i = 0 OR reach[i - 1] < hit.end)",
        ordered=f"sort_array(transform({detections_sql}, hit -> {sort_key_sql})).hit",
        reach=running("ordered.end", "greatest({}, {})"),
    )


def _resolve_overlaps(detections_sql: str) -> str:
    """Build SQL that drops detections overlapping one with a higher priority.

    The input is sorted with distinct start offsets, so only a bounded window of neighbours is checked.
    """
    neighbours_sql = "slice(spans, greatest(i - longest, 0) + 1, 2 * longest + 1)"
    suppresses_sql = "rival.priority > hit.priority AND rival.start < hit.end AND hit.start < rival.end"
    return let(
        f"filter(spans, (hit, i) -> NOT exists({neighbours_sql}, rival -> {suppresses_sql}))",
        spans=detections_sql,
        longest="array_max(transform(spans, hit -> hit.end - hit.start))",
    )
