"""SQL expression builders for strict, typed JSON parsing.

Missing paths, JSON nulls, type mismatches and malformed JSON all evaluate to null instead of
raising. JSON is parsed into a variant to preserve the type of each value: ``from_json`` would
coerce an object to a string, or a single object to an array.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

_INTEGER_PATTERN = r"^(-?\d+)\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_STRING_BODY_PATTERN = r"""(?:[^"\\]++|\\.)*+"""
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"

# Matches numeric members that do not round-trip through a double (e.g. 1.50, 1e3). The sentinel tags quoted numbers.
_LOSSY_NUMBER_PATTERN = (
    r":\s*+-?\d++(?:\.\d++(?<=\d0|\d{8})|[.\d]*+[eE]|\.000|(?<=\d{8})\.)"
)
_NUMBER_SENTINEL = "touchline:number:"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate JSON key. By default the whole object is rejected."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(json_text: str, sql_type: str = "variant") -> str:
    """Parse ``json_text`` as ``sql_type``, nulling only the fields that do not match their type.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an array
    followed by its own hash, and is accepted only if that hash parses as the second element. Malformed
    input cannot spoof this check, since it would have to contain its own hash.
    """
    checksum = f"CAST(xxhash64({json_text}) AS string)"
    wrapped = f"""try_parse_json(concat('[', {json_text}, ',"', {checksum}, '"]'))"""
    value = f"if(try_variant_get(pair, '$[1]', 'string') = {checksum}, try_variant_get(pair, '$[0]', '{sql_type}'), NULL)"
    return f"transform(array({wrapped}), pair -> {value})[0]"


def extract_array_elements(json_text: str, field_name: str) -> str:
    """Extract each object in the ``field_name`` array of a valid JSON object as text, preserving number formatting.

    ``from_json`` reformats decimals. If that would alter one, all numbers are quoted and tagged
    with a sentinel before parsing, then restored.
    """

    def extract_elements(source: str) -> str:
        return f"from_json({source}, '{field_name} array<string>').{field_name}"

    next_number_pattern = (
        rf"""\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+)({_NUMBER_PATTERN})"""
    )
    tagged = f"""regexp_replace({json_text}, r'{next_number_pattern}', '$1"{_NUMBER_SENTINEL}$2"')"""
    restored = f"""transform({extract_elements(tagged)}, item -> regexp_replace(item, '"{_NUMBER_SENTINEL}([^"]*)"', '$1'))"""
    return f"if({json_text} RLIKE r'{_LOSSY_NUMBER_PATTERN}', {restored}, {extract_elements(json_text)})"


def canonicalize(json_text: str) -> str:
    """Normalize JSON text so that equal values serialize identically."""
    return f"coalesce(to_json({parse(json_text)}), 'null')"


def json_equals(left: str, right: str) -> str:
    """Compare two JSON strings by value, ignoring whitespace, escaping and key order."""
    return f"({left} <=> {right} OR {canonicalize(left)} = {canonicalize(right)})"


def array_length(json_text: str) -> str:
    """Return the length of a JSON array, or 0 for any other input."""
    return f"CAST(coalesce(array_size({parse(json_text, 'array<struct<>>')}), 0) AS bigint)"


def struct_type(paths: Iterable[str]) -> str:
    """Build a nested struct type with a variant field at each dotted path."""
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        subpaths.setdefault(head, []).extend([rest] if rest else [])
    members = (
        f"`{head}`:{struct_type(rest) if rest else 'variant'}"
        for head, rest in subpaths.items()
    )
    return f"struct<{','.join(members)}>"


def json_type_of(variant: str) -> str:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    return f"""CASE substring_index(schema_of_variant({variant}), '<', 1)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def _extract_and_cast(variant: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract(CAST({variant} AS string), r'{pattern}') AS {sql_type})"


def _as_integer(variant: str) -> str:
    # Casting via a string is several times faster than casting the variant directly.
    return f"""CASE schema_of_variant({variant}) WHEN 'BIGINT' THEN CAST(to_json({variant}) AS bigint)
        WHEN 'STRING' THEN {_extract_and_cast(variant, _INTEGER_PATTERN, "bigint")} END"""


def _as_text(variant: str) -> str:
    return f"if(endswith(schema_of_variant({variant}), '>'), NULL, CAST({variant} AS string))"


@dataclass(frozen=True)
class Field:
    """A dotted JSON path and the conversion applied to the variant at that path."""

    path: str
    convert: Callable[[str], str]
    keeps_spelling: bool = False

    def variant(self, parsed: str) -> str:
        """Select the unconverted variant from ``parsed``, a struct typed by :func:`struct_type`."""
        return parsed + "".join(f".`{segment}`" for segment in self.path.split("."))

    def read(
        self, parsed: str, json_text: str | None = None, index: str | None = None
    ) -> str:
        """Read the typed value from ``parsed``, the parsed form of ``json_text`` or of its element at ``index``.

        Variants normalize ``1.50`` to ``1.5``. In the rare case that such a number is read as text,
        the source is reparsed with all numbers quoted to preserve the original formatting.
        """
        variant = self.variant(parsed)
        if not self.keeps_spelling:
            return self.convert(variant)
        quoted = f"""try_parse_json(regexp_replace({json_text}, r'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})', '"$1$2"'))"""
        path = (
            f"concat('$[', {index}, '].{self.path}')" if index else f"'$.{self.path}'"
        )
        is_fractional = f"substring_index(schema_of_variant({variant}), '(', 1) IN ('DECIMAL', 'DOUBLE')"
        return f"""CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS string)
            WHEN {is_fractional} THEN try_variant_get({quoted}, {path}, 'string') ELSE {self.convert(variant)} END"""

    def split(self) -> tuple[str, "Field"]:
        """Return the first path segment and a copy of this field relative to it."""
        head, _, rest = self.path.partition(".")
        return head, replace(self, path=rest)


def integer(path: str) -> Field:
    """Define a 64-bit integer field read from a JSON integer or digit string. ``"45+2"`` and ``1.5`` yield null."""
    return Field(path, _as_integer)


def text(path: str) -> Field:
    """Define a string field. Numbers and booleans are read exactly as written in the source."""
    return Field(path, _as_text, keeps_spelling=True)


def boolean(path: str) -> Field:
    """Define a boolean field that accepts only JSON ``true`` or ``false``."""
    return Field(
        path,
        lambda variant: f"CASE to_json({variant}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    )


def day(path: str) -> Field:
    """Define a date field that accepts a valid ``YYYY-MM-DD``."""
    return Field(
        path,
        lambda variant: _extract_and_cast(variant, rf"^({_DATE_PATTERN})\z", "date"),
    )


def utc_time(path: str) -> Field:
    """Define a UTC timestamp field that accepts a valid ``YYYY-MM-DDThh:mm:ssZ``."""
    pattern = rf"^({_DATE_PATTERN}T\d\d:\d\d:\d\d)Z\z"
    return Field(
        path, lambda variant: _extract_and_cast(variant, pattern, "timestamp_ntz")
    )


def leading_year(path: str) -> Field:
    """Define a year field read from four leading digits, without validating the rest of the date."""
    return Field(
        path, lambda variant: _extract_and_cast(variant, r"^(\d{4})", "bigint")
    )


def parse_array(json_text: str, fields: Iterable[Field]) -> str:
    """Parse a JSON array into an array of structs for :meth:`Field.read`. Non-array input yields null."""
    return parse(json_text, f"array<{struct_type(field.path for field in fields)}>")


def parse_typed_array(json_text: str, **members: Field | str) -> str:
    """Parse a JSON array into one typed struct per element. Non-array input yields an empty array.

    Each member is either a field to read from the element or a constant SQL expression.
    """
    parsed = parse_array(
        json_text, (member for member in members.values() if isinstance(member, Field))
    )
    struct_args = ", ".join(
        f"'{name}', {member.read('item', json_text, 'place') if isinstance(member, Field) else member}"
        for name, member in members.items()
    )
    return f"coalesce(transform({parsed}, (item, place) -> named_struct({struct_args})), array())"
