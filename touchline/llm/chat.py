"""Training samples from multi-party dialogues, with each participant in turn as the assistant.

Built-in functions only.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.literals import literal, literal_list
from touchline.llm.expressions import let, running
from touchline.llm.frames import salted_join
from touchline.operators.frames import aggregate, derive
from touchline.operators.sorted_groups import number_rows
from touchline.scratch import keep

_TURN_ORDER = ("unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around each message. A header names the role and, for a user, the speaker."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    bystanders: Sequence[str] = ("system", "tool"),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation ``(conv_id, turn, speaker, text)`` once for every participant.

    That participant becomes the assistant and the others become named users. ``bystanders`` keep their
    role and get no rendering. A speaker who is only called ``user`` or ``assistant`` is named ``speaker_a``
    or ``speaker_b``, so no name contradicts its role. Markers within texts and names are defused.

    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``messages`` (turn, role, name, content,
    train), ``text``, ``loss_spans`` and ``n_loss_chars``. The spans ``[start, end)``, in code points, mask
    all of ``text`` but the assistant's contents and end markers.

    A conversation of more than ``turns_per_part`` turns is sorted across the cluster and cut into
    consecutive parts, each rendered for those who speak in it. Exact repeats of a row count once. Equal
    turn numbers go by speaker and text, and null ones last. A null text is empty, a null or blank speaker
    is ``unknown``, and null ids form one conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    aside = f"array_contains(CAST(array({literal_list(bystanders)}) AS ARRAY<STRING>), lower(who))"
    rows = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        f"coalesce(nullif(trim(regexp_replace({speaker}, {literal(r'\s+')}, ' ')), ''), 'unknown') AS speaker",
        "coalesce(text, '') AS text",
    )
    dialogue = f"sort_array(collect_set(struct({', '.join(_TURN_ORDER)})))"
    parts = aggregate(
        _assign_parts(rows, turns_per_part), ["conv_id", "part"], dialogue=dialogue
    )
    participants = f"filter(array_distinct(dialogue.speaker), who -> NOT {aside})"
    views = parts.selectExpr("*", f"explode({participants}) AS perspective")

    name = f"decode(who, 'user', 'speaker_a', 'assistant', 'speaker_b', {_escape_markers('who', template)})"
    message = let(
        f"""named_struct('turn', said.turn, 'role', cast_as, 'name', if(cast_as = 'user', {name}, NULL),
            'content', {_escape_markers("said.text", template)}, 'train', who = perspective)""",
        who="said.speaker",
        cast_as=f"CASE WHEN who = perspective THEN 'assistant' WHEN {aside} THEN lower(who) ELSE 'user' END",
    )
    cast = derive(views, messages=f"transform(dialogue, said -> {message})")
    return cast.selectExpr(
        *(
            "conv_id",
            "part",
            "perspective",
            "CAST(size(messages) AS BIGINT) AS n_turns",
            "messages",
        ),
        f"inline(array({_render_messages('messages', template)}))",
    )


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part``. Only the turns of conversations that need several are sorted."""
    long = keep(
        aggregate(rows, ["conv_id"], n_rows="count(*)").where(
            f"n_rows > {turns_per_part}"
        )
    )
    marked = salted_join(rows, long, ["conv_id"], "turn, speaker, text", "left")
    whole = derive(marked.where("n_rows IS NULL"), part="0L")
    numbered = number_rows(
        marked.where("n_rows IS NOT NULL").distinct(), ["conv_id"], _TURN_ORDER, "place"
    )
    return whole.unionByName(
        derive(numbered, part=f"(place - 1) DIV {turns_per_part}").drop("place")
    )


def _escape_markers(text: str, template: ChatTemplate) -> str:
    """A text with a space after the first character of each marker, so that it cannot forge a message."""
    inside = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in (template.start, template.end)
    )
    return f"regexp_replace({text}, {literal(inside)}, {literal('$0 ')})"


def _render_messages(messages: str, template: ChatTemplate) -> str:
    """The struct of ``text``, ``loss_spans`` and ``n_loss_chars``."""
    header = f"concat({literal(template.start)}, concat_ws(' name=', said.role, said.name), '\\n')"
    span = f"named_struct('start', edge - 1 - {len(template.end)} - length(said.content), 'end', edge - 1)"
    return let(
        """named_struct('text', array_join(blocks, ''), 'loss_spans', spans,
            'n_loss_chars', aggregate(spans, 0L, (n, span) -> n + span.end - span.start))""",
        blocks=f"transform({messages}, said -> concat({header}, said.content, {literal(template.end)}, '\\n'))",
        edges=running("transform(blocks, block -> CAST(length(block) AS BIGINT))"),
        spans=f"array_compact(zip_with({messages}, edges, (said, edge) -> if(said.train, {span}, NULL)))",
    )
