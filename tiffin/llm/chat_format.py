"""Format conversations as training text, with a mask of what a model learns to write.

A template declares how each role's turn is written, which parts count for the loss, and
which role may follow which. A finite-state machine over the roles checks the order; the
turns become text segments with a loss flag each. Control strings inside a turn's text are
escaped, so the turns can be read back from the formatted text. All of it is done by
DataFrame functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Part(NamedTuple):
    """A piece of a turn: a control string, or ``{role}`` or ``{text}`` of the turn; and whether it counts for the loss."""

    text: str
    loss: bool = False


class ChatTemplate(NamedTuple):
    """turns: the parts by role, ``*`` for any other role; follows: the roles that may come after a role, the first after ``""``."""

    turns: dict[str, list[Part]]
    follows: dict[str, list[str]]
    last: list[str]


#: Instructions in marks of their own, answers closed by an end mark; only the answers' text counts for the loss.
INSTRUCT = ChatTemplate(
    turns={
        "system": [Part("[SYSTEM]"), Part("{text}"), Part("[/SYSTEM]")],
        "user": [Part("[INST] "), Part("{text}"), Part(" [/INST]")],
        "*": [Part("[ROLE]"), Part("{role}"), Part("[SAYS]"), Part("{text}"), Part("[/ROLE]")],
        "assistant": [Part("{text}", loss=True), Part("</s>")],
    },
    follows={"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]},
    last=["assistant"],
)

ESCAPE = "\\"


def _controls(template: ChatTemplate) -> str:
    """Pattern of all control strings behind their first character; blanks around them are no part of them."""
    marks = {p.text.strip() for parts in template.turns.values() for p in parts} - {"{role}", "{text}"}
    return "|".join(sorted(re.escape(x[1:]) for x in marks))


def _first_signs(template: ChatTemplate) -> str:
    marks = {p.text.strip() for parts in template.turns.values() for p in parts} - {"{role}", "{text}"}
    return "[" + "".join(sorted(re.escape(x[0]) for x in marks)) + "]"


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Put one more escape sign behind the first character of every control string, escaped or not."""
    return F.regexp_replace(text, rf"({_first_signs(template)})(\\*)(?={_controls(template)})", r"$1$2\\")


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"({_first_signs(template)})(\\*)\\(?={_controls(template)})", "$1$2")


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """The parts of a turn, by its role."""
    def written(parts: list[Part]) -> Column:
        fields = {"{role}": escape(turn["role"], template), "{text}": escape(turn["text"], template)}
        return F.array(*[F.struct(fields.get(p.text, F.lit(p.text)).alias("text"), F.lit(p.loss).alias("loss"))
                         for p in parts])

    found = written(template.turns["*"])
    for role, parts in template.turns.items():
        if role != "*":
            found = F.when(turn["role"] == role, written(parts)).otherwise(found)
    return found


def _first_break(turns: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's order: the place (from 1) of the first turn out of order, or null.

    A conversation that stops before one of the ``last`` roles breaks behind its last turn.
    """
    allowed = F.lit([f"{a}>{b}" for a, roles in template.follows.items() for b in roles])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("broken"))

    def step(at: Column, turn: Column) -> Column:
        fits = F.array_contains(allowed, F.concat(at["state"], F.lit(">"), turn["role"]))
        return F.struct(turn["role"].alias("state"), (at["n"] + 1).alias("n"),
                        F.coalesce(at["broken"], F.when(~fits, at["n"] + 1)).alias("broken"))

    return F.aggregate(turns, start, step, lambda at: F.coalesce(
        at["broken"], F.when(~at["state"].isin(template.last), at["n"] + 1)))


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """One row per conv_id: ``segments`` (text and loss flag of each part), ``formatted`` and ``broken_at``.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn (null first), then
    role and text, and repeated rows are turns of their own. A null role or text counts as
    empty, and a null conv_id is a conversation like any other. ``broken_at`` is the place of the
    first turn that the template's order doesn't allow; such conversations are formatted all
    the same. A conversation is put together in one task, as its result is one text. Other
    columns are ignored.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = F.sort_array(F.collect_list(F.struct("turn", *text)))
    whole = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    parts = F.flatten(F.transform("turns", lambda turn: _segments(turn, template)))
    return (whole.select("conv_id", parts.alias("segments"), _first_break(F.col("turns"), template).alias("broken_at"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns (role, text) that a formatted text holds."""
    patterns = {role: "".join("(.*?)" if p.text in ("{role}", "{text}") else re.escape(p.text) for p in parts)
                for role, parts in template.turns.items()}
    # Turns that open with their text come last: any other one opens with its mark.
    roles = sorted(patterns, key=lambda role: template.turns[role][0].text == "{text}")
    found = F.regexp_extract_all(formatted, F.lit("(?s)" + "|".join(patterns[r] for r in roles)), F.lit(0))

    def read(turn: Column) -> Column:
        result = None
        for role in reversed(roles):
            fields = [p.text for p in template.turns[role] if p.text in ("{role}", "{text}")]
            own = {f: unescape(F.regexp_extract(turn, f"(?s)^{patterns[role]}$", i + 1), template)
                   for i, f in enumerate(fields)}
            value = F.struct(own.get("{role}", F.lit(role)).alias("role"), own["{text}"].alias("text"))
            opening = template.turns[role][0].text
            result = value if result is None else F.when(turn.startswith(opening), value).otherwise(result)
        return result

    return F.transform(found, read)


def learned_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """What a model learns to write: the text of the segments that count for the loss."""
    learned = F.filter(segments, lambda part: part["loss"])
    return F.array_join(F.transform(learned, lambda part: unescape(part["text"], template)), "")


def format_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and SHA-256 digests of the turns and of the learned text."""
    lines = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(turns)
            .select("conv_id", "formatted", "broken_at", lines.alias("lines"),
                    learned_text(F.col("segments")).alias("learned"))
            .select("conv_id", F.size("lines").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "broken_at"))
