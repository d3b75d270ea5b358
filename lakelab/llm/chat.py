"""Chat conversations as training text with a loss mask.

A template says how a turn is written, which role may follow which, and which roles'
texts are learnt. The same table drives a finite-state machine that validates the order
of the turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """``open`` and ``middle`` stand around a turn's role, ``close`` after its text."""

    open: str = "### "
    middle: str = ": "
    close: str = " </turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    learnt: tuple[str, ...] = ("assistant",)
    # For every state the roles that may come next; a role's name is the state after it.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


TEMPLATE = Template()


def escape(text: Column, template: Template = TEMPLATE) -> Column:
    """Double backslashes and put one between the first two letters of a control string wherever they meet.

    So no control string is left, however its letters repeat; colons of roles stay.
    """
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for first, second in {control[:2] for control in template.controls}:
        out = F.regexp_replace(out, rf"\Q{first}\E(?=\Q{second}\E)", r"$0\\")
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _valid(roles: Column, template: Template) -> Column:
    """Whether the state machine accepts a conversation's roles."""
    def step(state: Column, role: Column) -> Column:
        next_state = F.lit("error")
        for known, allowed in template.follows.items():
            next_state = F.when((state == known) & role.isin(*allowed), role).otherwise(next_state)
        return next_state
    return F.aggregate(roles, F.lit("start"), step).isin(*template.final)


def format_chats(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """(conv_id, n_turns, valid, segments) for every conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss); the training text is all segments in order.
    Turns are ordered by ``turn``, ties by role and text. Control strings inside texts and
    roles are escaped, ``unescape`` restores them. Null texts and roles are empty, rows
    without a conversation id form one conversation. Conversations whose turns the
    template's state machine rejects are formatted as well and have ``valid`` false.
    """
    turns = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def written(turn: Column) -> Column:
        role = F.replace(escape(turn.role, template), F.lit(":"), F.lit("\\:"))
        return F.array(
            F.struct(F.concat(F.lit(template.open), role, F.lit(template.middle)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text, template).alias("text"), turn.role.isin(*template.learnt).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")))
    return chats.select("conv_id", F.size("t").cast("long").alias("n_turns"), _valid(F.col("t.role"), template).alias("valid"),
                        F.flatten(F.transform("t", written)).alias("segments"))


def read_turns(text: Column, template: Template = TEMPLATE) -> Column:
    """The (role, text) pairs of a formatted conversation, parsed from its training text alone."""
    closed = F.split(text, template.close.replace("\n", "\\n"), -1)
    head = r"(?s)^" + template.open + r"((?:[^\\:]|\\.)*+)" + template.middle

    def parsed(turn: Column) -> Column:
        role = F.regexp_extract(turn, head, 1)
        start = F.char_length(role) + len(template.open) + len(template.middle) + 1
        return F.struct(unescape(role).alias("role"), unescape(turn.substr(start, F.char_length(turn))).alias("text"))
    return F.transform(F.slice(closed, 1, F.size(closed) - 1), parsed)


def chat_digests(turns: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Per conversation, digests of the turns and of the learnt text, both read back from the formatted output."""
    chats = format_chats(turns, template)
    formatted = F.array_join("segments.text", "")
    learnt = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: s.text), ""))
    chats = chats.select("conv_id", "valid", formatted.alias("formatted"), learnt.alias("learnt"))
    chats = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
