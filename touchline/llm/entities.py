"""SQL expression builders for detecting PII and secrets in text."""

from dataclasses import dataclass

from touchline.functions.literals import literal, literal_list
from touchline.llm.expressions import find_all, let
from touchline.llm.names import SCRIPTS, STREET_WORDS, TITLES


@dataclass(frozen=True)
class Detector:
    """Regex detector for one entity type: a sensitive ``value`` after a non-identifying ``lead`` that is preserved.

    For ambiguous patterns, ``cue`` is a bounded-length lookbehind that must match immediately before the entity.
    """

    kind: str
    value: str
    lead: str = ""
    cue: str = ""

    @property
    def pattern(self) -> str:
        mention = f"(?:{self.lead})(?:{self.value})"
        return f"(?={mention})(?<={self.cue}){mention}" if self.cue else mention


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE"
_ASSIGNMENT = r"""(?i:(?:api|access|secret|private)[_-]?key|secret|token|passw(?:or)?d)["']? {0,3}[:=] {0,3}["']?"""
_PHONE_PREFIX = (
    r"\b(?iu:t[eé]l|phone|telephone|mobile|fax|telefon|téléphone|teléfono)[.:]{1,2} "
)

_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+"
_HOUSE_NUMBER = r"[1-9]\d{0,3}+[a-dA-D]?"
_STREET_TYPES = {
    position: f"(?:{'|'.join(words.split())})"
    for position, words in STREET_WORDS.items()
}
_STREET_NAME = rf"(?:d[eu][ls]? )?(?:l[ae] )?{_NAME}(?:[ -]{_NAME})?"
_STREET_PATTERNS = (
    rf"{_HOUSE_NUMBER}(?: (?:{_NAME} ){{1,3}}{_STREET_TYPES['after_name']}|,? {_STREET_TYPES['after_number']} {_STREET_NAME})",
    rf"{_STREET_TYPES['before_name']} {_STREET_NAME},? {_HOUSE_NUMBER}",
    rf"{_NAME}(?: {_STREET_TYPES['before_number']}|(?= \d)(?<={_STREET_TYPES['before_number'].lower()})) {_HOUSE_NUMBER}",
)

# In priority order: if several detectors match at the same position, the first is used.
DETECTORS = (
    Detector(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+'-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    Detector(
        "secret",
        r"[\w-]{16,}+",
        lead="AKIA|AIza|gh[opsu]_|[sr]k_(?:live|test)_|xox[abp]-",
    ),
    Detector("secret", r"(?=[\w+/.!@#-]{0,40}\d)[\w+/.!@#-]{7,}\w", lead=_ASSIGNMENT),
    Detector("secret", r"[\w+/.-]{19,}\w", lead="Bearer "),
    Detector("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", lead="eyJ"),
    Detector(
        "secret",
        r"[\w+/=\r\n]{31,}[\w+/=]",
        lead=r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s{1,2}",
    ),
    Detector("secret", r"""(?<![^"'])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)"""),
    Detector(
        "iban",
        rf"(?:{_IBAN_COUNTRIES})\d\d ?[A-Z\d]{{4}}(?: ?\d[A-Z\d]{{3}}){{1,6}}(?: ?\d{{1,3}})?",
    ),
    Detector(
        "card",
        r"(?<!\d\.)(?:\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    ),
    Detector("ssn", r"\d{3}-\d\d-\d{4}"),
    Detector("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    Detector(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+1[ .-]?|1[.-])?",
    ),
    Detector(
        "phone",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
        lead=r"\+(?:[17]|[2-689]\d(?:\d(?= ))?)[ .-]?",
    ),
    Detector("mac", "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:)"),
    Detector(
        "ipv6",
        rf"{_HEX}(?::{_HEX}){{6}}|(?:{_HEX}:){{1,5}}(?::{_HEX}){{1,5}}",
        lead="2[0-9A-Fa-f]{3}:",
    ),
    Detector("phone", r"\d(?:[ ./()-]{0,2}\d){6,11}", lead=r"\(?0?", cue=_PHONE_PREFIX),
    Detector("street", "|".join(_STREET_PATTERNS)),
)

# Entity types that are compared with separators removed.
GROUPED_KINDS = ("iban", "card", "ssn", "phone", "mac")
# Entity types that are compared by exact match.
VERBATIM_KINDS = ("secret", "street")

# Uncased letters count as a boundary because their scripts put no space before a number or an address.
_END_BOUNDARY = r"(?![\p{LC}\d])"
# No entity starts with a plain lowercase word, so most words are skipped without trying any detector.
_START_BOUNDARY = r"(?<![\p{LC}\d])(?!\s|\p{Ll}++[,.]?\s(?![ :=]))"
_STRUCTURED_ENTITY_PATTERN = "|".join(detector.pattern for detector in DETECTORS)

_GIVEN_NAMES = {
    style: [name for script in SCRIPTS.values() for name in script.names[style].split()]
    for style in ("female", "male")
}
_TITLE = rf"(?:{'|'.join(' '.join(TITLES.values()).split())})\.? "
_NEXT_NAME = rf"(?:[ -](?:\p{{Lu}}\. |van |von )?{_NAME})"
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -][\p{{Lu}}v])"
    rf"(?:{_TITLE}{_NAME}{_NEXT_NAME}{{0,2}}|(?:{'|'.join(_GIVEN_NAMES['female'] + _GIVEN_NAMES['male'])}){_NEXT_NAME}{{1,2}})"
)


def has_entity(text: str) -> str:
    """Return whether the text contains any PII or secret; false for null."""
    return f"coalesce({text} RLIKE {literal(f'{_START_BOUNDARY}(?:{_STRUCTURED_ENTITY_PATTERN}|{_FULL_NAME}){_END_BOUNDARY}')}, false)"


def extract_name_words(text: str) -> str:
    """Extract a ``(word, style)`` struct for each word of the personal names in the text.

    A name starts with a title or a known given name. The style is ``female`` or ``male`` for a known given
    name, or for the first of several words after a gendered title, and ``family`` otherwise.
    """
    name_cases = " ".join(
        f"WHEN word IN ({literal_list(names)}) THEN '{style}'"
        for style, names in _GIVEN_NAMES.items()
    )
    title_cases = " ".join(
        f"WHEN title IN ({literal_list(titles.split())}) THEN '{style}'"
        for style, titles in TITLES.items()
    )
    style = f"CASE {name_cases} WHEN i > 0 OR size(parts) = 1 THEN 'family' {title_cases} ELSE 'family' END"
    tagged_words = let(
        f"transform(parts, (word, i) -> named_struct('word', word, 'style', {style}))",
        title="rtrim('.', substring_index(full_name, ' ', 1))",
        parts=find_all(
            f"regexp_replace(full_name, {literal(f'^(?:{_TITLE})+')}, '')", _NAME
        ),
    )
    return f"flatten(transform(array_distinct({find_all(text, _START_BOUNDARY + _FULL_NAME + _END_BOUNDARY)}), full_name -> {tagged_words}))"


def mention_pattern(name_words: str) -> str:
    """Build the regex for all entity mentions in a text. ``name_words`` match anywhere, including in uppercase."""
    names = f"array_join(array_distinct(flatten(transform({name_words}, word -> array(word, upper(word))))), '|')"
    name_branch = f"if(size({name_words}) = 0, '', concat({literal(r'|(?=\p{Lu})(?:')}, {names}, ')'))"
    return f"concat({literal(f'{_START_BOUNDARY}(?:{_STRUCTURED_ENTITY_PATTERN}')}, {name_branch}, {literal(f'){_END_BOUNDARY}')})"


def parse_mention(mention: str) -> str:
    """Parse a match of :func:`mention_pattern` into a ``(kind, lead, surface, entity)`` struct.

    ``entity`` is the normalized value: ``GROUPED_KINDS`` have their separators removed, and all types
    except ``VERBATIM_KINDS`` are case-folded.
    """
    cases = " ".join(
        f"WHEN {mention} RLIKE {anchored_pattern} "
        f"THEN named_struct('kind', '{detector.kind}', 'lead', regexp_extract({mention}, {anchored_pattern}))"
        for detector in DETECTORS
        for anchored_pattern in [literal(f"^({detector.lead})(?:{detector.value})$")]
    )
    entity = f"""CASE WHEN found.kind IN ({literal_list(VERBATIM_KINDS)}) THEN surface
        WHEN found.kind IN ({literal_list(GROUPED_KINDS)}) THEN lower(regexp_replace(surface, '[^0-9A-Za-z]', ''))
        ELSE {fold_case('surface')} END"""
    return let(
        f"named_struct('kind', found.kind, 'lead', found.lead, 'surface', surface, 'entity', {entity})",
        found=f"CASE {cases} ELSE named_struct('kind', 'name', 'lead', '') END",
        surface=f"substring({mention}, length(found.lead) + 1)",
    )


def fold_case(word: str) -> str:
    """Case-fold a word. Uppercasing first makes letters like the German sharp s match their uppercase form."""
    return f"lower(upper({word}))"
