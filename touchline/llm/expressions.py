"""SQL expression builders for strings and arrays."""

from touchline.functions.literals import literal

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_all(text: str, pattern: str) -> str:
    """Extract all regex matches as an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def count_matches(text: str, pattern: str) -> str:
    """Count regex matches, returning 0 for null text."""
    return f"CAST(coalesce(regexp_count({text}, {literal(pattern)}), 0) AS BIGINT)"


def non_blank_lines(text: str) -> str:
    """Split text into lines, dropping those that are empty or contain only whitespace."""
    return f"filter(split({text}, '\\n'), line -> line RLIKE {literal(WORD_PATTERN.removesuffix('+'))})"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in named bindings, each evaluated once and visible to later bindings.

    A regular column is not enough: Spark may inline it into a lambda and re-evaluate it for every element.
    """
    for name, sql in reversed(bindings.items()):
        body = f"transform(array({sql}), {name} -> {body})[0]"
    return body


def running(array: str, combine: str = "{} + {}") -> str:
    """Compute an array's inclusive prefix scan for an associative operation, in O(n log n) by recursive doubling."""
    step = f"if(place < shiftleft(1, bit), total, {combine.format('totals[place - shiftleft(1, bit)]', 'total')})"
    bits = "sequence(0, CAST(log2(greatest(size(terms), 1)) AS INT))"
    return let(
        f"aggregate({bits}, terms, (totals, bit) -> transform(totals, (total, place) -> {step}))",
        terms=array,
    )
