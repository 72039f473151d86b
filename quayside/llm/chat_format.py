"""Chat formatting from a declarative template.

A template names the strings that open and close a turn of each role, whether
the role's text counts for the training loss, and which role may follow which.
A finite-state machine over the roles validates the order. Control strings
inside texts are escaped by one backslash after their first character (one
more where backslashes already stand there), so the formatted text can be
taken apart again without loss.

Only DataFrame expressions are used. The turns of one conversation are
gathered in one row; conversations are the unit of the output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks around the text of a role and its part in the loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turn marks by role and the allowed role order.

    Every mark starts with ``[`` or ``<`` and ends with ``]`` or ``>``, and no
    other character of it is one of these four. Roles without marks of their
    own are written by name between ``role`` marks.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    other_end: str = "[/TURN]"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def marks(self) -> list[str]:
        own = [m for t in self.turns.values() for m in (t.before, t.after)]
        return [*own, *self.role, self.other_end]


def _tails(template: Template) -> str:
    return "|".join(re.escape(m[1:]) for m in template.marks())


def escape(text: Column, template: Template) -> Column:
    """Make control strings in a text harmless; ``unescape`` reverses it."""
    return F.regexp_replace(text, rf"([\[<])(\\*)(?={_tails(template)})", r"$1$2\\")


def unescape(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)\\(?={_tails(template)})", "$1$2")


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation with its formatted text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns ``conv_id``, ``valid`` (the role order passes the
    state machine), ``segments`` (array of ``text`` and ``loss``: marks carry
    no loss) and ``formatted``, the joined segments.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own. A null role or text counts as empty. Rows with a null
    ``conv_id`` form one conversation.
    """
    template = template or Template()
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def written(turn: Column) -> Column:
        name, text = turn["role"], escape(turn["text"], template)
        out = F.array(segment(F.concat(F.lit(template.role[0]), escape(name, template), F.lit(template.role[1])), False),
                      segment(text, False), segment(F.lit(template.other_end), False))
        for role, t in template.turns.items():
            own = F.array(segment(F.lit(t.before), False), segment(text, t.loss), segment(F.lit(t.after), False))
            out = F.when(name == role, own).otherwise(out)
        return out

    steps = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), t["role"])), t["role"]).otherwise(F.lit("!")))
    return (
        chats.withColumn("segments", F.flatten(F.transform("turns", written)))
        .select("conv_id", last.isin(*template.ends).alias("valid"), "segments",
                F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))
    )


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The turns of a formatted text: array of ``role`` and original ``text``."""
    template = template or Template()
    before = [t.before for t in template.turns.values()]
    opened = "|".join([*map(re.escape, before), rf"{re.escape(template.role[0])}(?s:.*?){re.escape(template.role[1])}"])
    closed = "|".join(map(re.escape, [*[t.after for t in template.turns.values()], template.other_end]))
    pattern = F.lit(rf"({opened})((?s:.*?))(?:{closed})")
    heads, texts = (F.regexp_extract_all(formatted, pattern, F.lit(i)) for i in (1, 2))
    ends = [len(m) for m in template.role]

    def turn(head: Column, text: Column) -> Column:
        role = unescape(F.substring(head, F.lit(ends[0] + 1), F.length(head) - sum(ends)), template)
        for name, t in template.turns.items():
            role = F.when(head == t.before, F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.zip_with(heads, texts, turn)


def chat_digests(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of every conversation, read back from its formatted output.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn, and
    ``loss_sha256`` the original text under the loss mask. ``n_turns``,
    ``loss_chars`` and ``formatted_chars`` count turns and code points.
    """
    template = template or Template()
    out = format_chats(turns, template)
    masked = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                      lambda s: unescape(s["text"], template)), "")
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.withColumns({"read": read_turns(F.col("formatted"), template), "masked": masked}).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid")
