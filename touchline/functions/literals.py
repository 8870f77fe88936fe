"""Format Python values as SQL literals."""

from collections.abc import Iterable
from datetime import date, datetime

LiteralValue = str | int | float | date | None

# Escape $ as well, because Spark applies ${name} variable substitution inside literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: LiteralValue) -> str:
    """Format ``value`` as a SQL literal, escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)
