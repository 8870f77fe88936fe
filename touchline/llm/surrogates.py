"""Replacing personal data with keyed surrogates that read like the real thing. Built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.llm.entities import (
    fold_case,
    has_entity,
    mention_pattern,
    extract_name_words,
    parse_mention,
)
from touchline.llm.expressions import let
from touchline.llm.frames import salted_join, unwrap_columns, wrap_columns
from touchline.llm.surrogate_values import candidate_surrogate_sql, apply_mention_format
from touchline.operators.frames import aggregate, derive, union_all
from touchline.operators.joins import excluding
from touchline.operators.versions import first_per_key
from touchline.scratch import Scratch, keep

_ENTITY_KEY = ("kind", "entity")
_MAX_ATTEMPTS = 1024
_REPLACED_TEXT_SQL = "array_join(transform(parts.gaps, (gap, place) -> concat_ws('', gap, get(fillings, place))), '')"


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Replace names, addresses, account numbers and secrets in ``text`` with surrogates of the same kind.

    A surrogate keeps the gender and script of a name, and the grouping, capitals and check digits of a
    number. Across the whole corpus, one entity gets one surrogate however it is written, two entities never
    share one, and none equals an original. Each word of a name is an entity of its own, so "Mary Smith" and a
    later "Smith" still name the same person. Another ``secret`` gives unrelated surrogates.

    Returns every input row with its columns; ``n_chars``, if there, follows a changed text. Null and empty
    texts, and those without an entity, are unchanged and never shuffled. Repeated rows stay repeated. The
    originals are not left in the shared folder, but a key derived from the secret shows in query plans, so
    guard the event log like the corpus.
    """
    if not secret:
        raise ValueError("Surrogates need a secret.")
    with Scratch(docs.sparkSession) as scratch:
        found = scratch.save(_split_at_mentions(docs.where(has_entity("text"))))
        mentions = found.selectExpr(
            "serial", "posexplode(parts.mentions) AS (place, mention)"
        )
        mentions = scratch.save(
            mentions.selectExpr(
                "serial", "place", f"inline(array({parse_mention('mention')}))"
            )
        )
        surrogates = assign_surrogates(
            scratch.save(_get_distinct_entities(mentions, found)), secret, scratch
        )
        written = derive(
            salted_join(mentions, surrogates, _ENTITY_KEY, "serial, place"),
            written=f"concat(lead, {apply_mention_format('surface', 'surrogate', 'kind')})",
        )
        fillings = aggregate(
            written,
            ["serial"],
            fillings="sort_array(collect_list(struct(place, written))).written",
        )
        lengths = {"n_chars": "length(text)"} if "n_chars" in docs.columns else {}
        filled = derive(found.join(fillings, "serial", "left"), text=_REPLACED_TEXT_SQL)
        rewritten = keep(unwrap_columns(filled, text="text", **lengths))
    return docs.where(f"NOT {has_entity('text')}").union(rewritten)


def assign_surrogates(entities: DataFrame, secret: str, scratch: Scratch) -> DataFrame:
    """Add a ``surrogate`` to each row of a saved table ``(kind, entity, style, n_rows)``.

    Each entity proposes its first keyed candidate that is neither an original nor given away. Where
    proposals collide, the earliest attempt and then the least entity wins. The others try again with
    twice as many candidates, so only the rare losers' surrogates depend on the rest of the corpus.
    """
    taken = [entities.selectExpr("kind", "entity AS surrogate")]
    assigned = []
    waiting = entities
    first = 0
    count = 1
    while first < _MAX_ATTEMPTS:
        attempts = waiting.selectExpr(
            "*", f"explode(sequence({first}, {first + count - 1})) AS attempt"
        )
        candidates = attempts.selectExpr(
            "*", f"explode(array({candidate_surrogate_sql(secret)})) AS surrogate"
        )
        proposals = first_per_key(
            excluding(candidates, union_all(taken)), _ENTITY_KEY, ["attempt"]
        )
        assigned.append(
            scratch.save(
                first_per_key(proposals, ["kind", "surrogate"], ["attempt", "entity"])
            )
        )
        taken.append(assigned[-1].select("kind", "surrogate"))
        if assigned[-1].count() == waiting.count():
            return union_all(assigned).drop("attempt")
        waiting = scratch.save(excluding(waiting, assigned[-1].select(*_ENTITY_KEY)))
        first, count = first + count, max(2 * count, 16)
    raise RuntimeError(
        "The corpus holds so many entities of one kind that no surrogates are left for some."
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Number the rows, and hold each text as its mentions and the gaps around them."""
    named = wrap_columns(
        docs,
        text="text",
        names=extract_name_words("text"),
        serial="monotonically_increasing_id()",
    )
    cut = "named_struct('gaps', split(text, pattern), 'mentions', regexp_extract_all(text, pattern, 0))"
    parts = derive(named, parts=let(cut, pattern=mention_pattern("names.word")))
    return parts.withColumn("given", col("given").withField("text", lit(""))).drop(
        "text"
    )


def _get_distinct_entities(mentions: DataFrame, found: DataFrame) -> DataFrame:
    """The distinct entities. A word that is a given name anywhere in the corpus is one everywhere."""
    words = found.selectExpr("inline(names)")
    evidence = [
        mentions.selectExpr(*_ENTITY_KEY, "'family' AS style", "1 AS n_rows"),
        words.selectExpr(
            "'name' AS kind", f"{fold_case('word')} AS entity", "style", "0 AS n_rows"
        ),
    ]
    return aggregate(
        union_all(evidence), _ENTITY_KEY, style="max(style)", n_rows="sum(n_rows)"
    )
