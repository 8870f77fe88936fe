"""SQL expressions that generate keyed surrogate values for each entity kind."""

import hashlib

from touchline.functions.literals import literal, literal_list
from touchline.llm.entities import GROUPED_KINDS, VERBATIM_KINDS
from touchline.llm.expressions import find_all, let
from touchline.llm.names import SCRIPTS, STREET_WORDS

# After this many collisions, generate synthetic names instead of sampling from the name lists.
_LISTED_NAME_ATTEMPTS = 4
# Each time this many attempts collide, assume the format's value space is exhausted and widen the surrogate.
_ATTEMPTS_PER_WIDTH = 32

_DIGITS = "0123456789"


def candidate_surrogate_sql(secret: str) -> str:
    """Build SQL for a candidate surrogate from the ``kind``, ``entity``, ``style`` and ``attempt`` columns.

    All pseudorandom choices are seeded by a nested SHA-256 of the secret and the entity, so a guessed
    original value cannot be verified without the secret.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()

    def keyed_hash(*parts: str) -> str:
        return f"sha2(concat('{key}', sha2(concat_ws(' ', '{key}', {', '.join(parts)}), 256)), 256)"

    # A domain always maps to the same surrogate, so addresses that shared a domain still do.
    email = let(
        f"concat({_scramble(_pad_for_attempt('mailbox'))}, '@', {_scramble('site', keyed_hash('site', 'ending'))}, '.', ending)",
        mailbox="substring_index(entity, '@', 1)",
        ending="substring_index(entity, '.', -1)",
        site="regexp_extract(entity, '@(.*)[.]')",
    )
    # Area codes and exchanges do not start with 0 or 1, nor social security numbers with 0, 6 or 9.
    phone = _random_digits("if(i IN (0, 3), '23456789', NULL)")
    ssn = _random_digits(
        "CASE WHEN i = 0 THEN '1234578' WHEN i IN (4, 8) THEN '123456789' END"
    )
    surrogate = f"""CASE kind WHEN 'name' THEN {_name()} WHEN 'email' THEN {email} WHEN 'phone' THEN {phone}
        WHEN 'ssn' THEN {ssn} WHEN 'card' THEN {_generate_card_number()} WHEN 'iban' THEN {_generate_iban()} WHEN 'ipv4' THEN {_generate_ipv4()}
        WHEN 'street' THEN {_generate_street_address()} ELSE {_scramble(_pad_for_attempt("entity"))} END"""
    return let(surrogate, seed=keyed_hash("kind", "attempt", "entity"))


def apply_mention_format(surface: str, surrogate: str, kind: str) -> str:
    """Format a surrogate with the separators and letter case of the mention it replaces."""
    match_case = "if(right(old, 1) != lower(right(old, 1)), upper(new), new)"
    groups = find_all(surface, "[^0-9A-Za-z]*[0-9A-Za-z]")
    prepend_separators = "concat_ws('', left(old, length(old) - 1), new)"
    with_separators = f"zip_with({groups}, {_split_characters(surrogate)}, (old, new) -> {prepend_separators})"
    with_case = f"zip_with({_split_characters(surface)}, {_split_characters(surrogate)}, (old, new) -> {match_case})"
    return let(
        f"""CASE WHEN {kind} IN ({literal_list(VERBATIM_KINDS)}) THEN {surrogate} WHEN capitals THEN upper(shaped)
            WHEN {kind} = 'name' THEN initcap(shaped) WHEN {kind} = 'email' THEN array_join({with_case}, '')
            ELSE shaped END""",
        capitals=f"{surface} = upper({surface}) AND {surface} != lower({surface})",
        shaped=f"if({kind} IN ({literal_list(GROUPED_KINDS)}), array_join({with_separators}, ''), {surrogate})",
    )


def _split_characters(text: str) -> str:
    return find_all(text, "(?s).")


def _random_int(upper_bound: str | int, *salts: str, seed: str = "seed") -> str:
    return f"CAST(pmod(xxhash64({', '.join(salts)}, {seed}), {upper_bound}) AS INT)"


def _random_letter(alphabet: str, *salts: str, seed: str = "seed") -> str:
    return let(
        f"substring(letters, 1 + {_random_int('length(letters)', *salts, seed=seed)}, 1)",
        letters=alphabet,
    )


def _random_choice(words: str, salt: str = "0") -> str:
    options = words.lower().split()
    return f"array({literal_list(options)})[{_random_int(len(options), salt)}]"


def _pad_for_attempt(text: str) -> str:
    return f"concat({text}, repeat('0', attempt DIV {_ATTEMPTS_PER_WIDTH}))"


def _scramble(text: str, seed: str = "seed") -> str:
    """Replace digits with digits and letters with letters of the same script, case and vowel/consonant class. Hex stays hex."""
    script_branches = " ".join(
        f"WHEN old RLIKE {literal(rf'\p{{Is{name}}}')} "
        f"THEN if(contains('{script.vowels}', lower(old)), '{script.vowels}', '{script.consonants}')"
        for name, script in SCRIPTS.items()
    )
    alphabet = f"""CASE WHEN contains('{_DIGITS}', old) THEN '{_DIGITS}' WHEN is_hex AND old != ':' THEN 'abcdef'
        {script_branches} ELSE old END"""
    replacement = let(
        "if(old = lower(old), new, upper(new))",
        new=_random_letter(alphabet, "i", seed="own_seed"),
    )
    return let(
        f"array_join(transform({_split_characters('original')}, (old, i) -> {replacement}), '')",
        original=text,
        own_seed=seed,
        is_hex="original RLIKE '^[0-9A-Fa-f:]{5,}$'",
    )


def _random_digits(allowed_digits: str = "NULL") -> str:
    """Generate one digit per character of the padded entity. ``allowed_digits`` can restrict those at position ``i``."""
    digit = _random_letter(f"coalesce({allowed_digits}, '{_DIGITS}')", "i")
    return f"array_join(transform(sequence(0, length({_pad_for_attempt('entity')}) - 1), i -> {digit}), '')"


def _generate_card_number() -> str:
    """Generate a card number with the same network prefix and a valid Luhn check digit."""
    network = "if(i = 0 OR i = 1 AND startswith(entity, '3'), substring(entity, i + 1, 1), NULL)"
    luhn_term = "if(i % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[CAST(digit AS INT)], CAST(digit AS INT))"
    luhn_sum = f"aggregate(transform({_split_characters('reverse(body)')}, (digit, i) -> {luhn_term}), 0, (a, b) -> a + b)"
    return let(
        f"concat(body, pmod(-{luhn_sum}, 10))",
        drawn=_random_digits(network),
        body="left(drawn, length(drawn) - 1)",
    )


def _generate_iban() -> str:
    """Generate an IBAN with the same country code and valid check digits."""
    mod97_step = (
        "(rest * if(symbol > '9', 100, 10) + CAST(conv(symbol, 36, 10) AS INT)) % 97"
    )
    remainder = f"aggregate({_split_characters("concat(account, left(entity, 2), '00')")}, 0, (rest, symbol) -> {mod97_step})"
    account = _scramble(_pad_for_attempt("substring(entity, 5)"))
    return let(
        f"concat(left(entity, 2), lpad(98 - {remainder}, 2, '0'), account)",
        account=account,
    )


def _generate_ipv4() -> str:
    """Generate an IPv4 address that preserves each octet's digit count, or any address after repeated collisions."""
    octet = f"""CASE WHEN attempt >= {_ATTEMPTS_PER_WIDTH} THEN {_random_int(256, "i")}
        WHEN length(part) = 1 THEN 1 + {_random_int(9, "i")} WHEN length(part) = 2 THEN 10 + {_random_int(90, "i")}
        ELSE 100 + {_random_int("if(i = 0, 124, 155)", "i")} END"""
    return f"array_join(transform(split(entity, '[.]'), (part, i) -> CAST({octet} AS STRING)), '.')"


def _generate_street_address() -> str:
    """Generate a house number and street name (a common surname, or synthetic after collisions), keeping the street type."""
    latin = SCRIPTS["Latin"]
    street_types = " ".join(STREET_WORDS.values()).split()
    suffixes = "|".join(STREET_WORDS["before_number"].lower().split())
    tokens = find_all(
        "entity", rf"\p{{Lu}}\p{{L}}+?(?=(?:{suffixes})?(?!\p{{L}}))|\d+|."
    )
    alphabet = f"if(n % 2 = 0, '{latin.vowels}', '{latin.consonants}')"
    synthetic_name = f"array_join(transform(sequence(1, 5 + attempt DIV 8), n -> {_random_letter(alphabet, 'i', 'n')}), '')"
    surname = f"if(attempt < {_LISTED_NAME_ATTEMPTS}, {_random_choice(latin.names['family'], 'i')}, {synthetic_name})"
    house_number = let(
        f"CAST(low + {_random_int('9 * low', 'i')} AS STRING)",
        low="CAST(pow(10, length(piece) - 1) AS INT)",
    )
    replacement = f"""CASE WHEN piece RLIKE '^[0-9]' THEN {house_number}
        WHEN length(piece) = 1 OR piece IN ({literal_list(street_types)}) THEN piece ELSE initcap({surname}) END"""
    return f"array_join(transform({tokens}, (piece, i) -> {replacement}), '')"


def _name() -> str:
    """Pick a common name of the same script and style, falling back to increasingly long synthetic names on collisions."""
    cases = []
    for script_name, script in SCRIPTS.items():
        syllable = f"concat({_random_letter(literal(script.consonants), 'i')}, {_random_letter(literal(script.vowels), '-i')})"
        stem = f"array_join(transform(sequence(1, 2 + attempt DIV 16), i -> {syllable}), '')"
        style_branches = " ".join(
            f"WHEN '{style}' THEN if(attempt < {_LISTED_NAME_ATTEMPTS}, {_random_choice(names)}, "
            f"concat({stem}, {_random_choice(script.endings[style])}))"
            for style, names in script.names.items()
        )
        style = f"if(style = 'family' AND entity RLIKE {literal(script.feminine_family)}, 'feminine_family', style)"
        cases.append(
            (literal(rf"^\p{{Is{script_name}}}"), f"CASE {style} {style_branches} END")
        )
    (_, latin), *non_latin = cases
    return f"CASE {' '.join(f'WHEN entity RLIKE {pattern} THEN {name}' for pattern, name in non_latin)} ELSE {latin} END"
