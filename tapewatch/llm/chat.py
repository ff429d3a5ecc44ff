"""Render conversations as training text with a loss mask, from a declarative template.

A template names the marks around a turn and the roles that may follow each
other; rendering is one projection and one aggregation in Spark SQL. Texts are
escaped so that no text can open or close a turn, and :func:`read_back` recovers
roles, texts and loss flags from the rendered segments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Role transitions: after which roles a role may come; "" is the start.
TURN_ORDER = {
    "system": ("",),
    "user": ("", "system", "assistant"),
    "assistant": ("user",),
}


@dataclass(frozen=True)
class Template:
    """Marks of a turn: ``open`` role ``head`` text ``close``; all marks begin with ``guard``."""

    open: str = "<|im_start|>"
    head: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    guard: str = "<|"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(TURN_ORDER))


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    """Double backslashes and split every guard string with one."""
    guarded = template.guard[:1] + "\\" + template.guard[1:]
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(template.guard), F.lit(guarded))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def segments(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row for each text segment, in order within its conversation.

    ``turns`` needs conv_id, turn, role and text. A null role or text counts as
    empty. Rows of a conversation are ordered by turn, role and text, null turns
    first; repeated rows are separate turns. Returns conv_id, place (turn number
    from 0, and 0 for its opening, 1 for its text, 2 for its end), segment, loss
    (whether the segment is learned) and valid_turn (whether the turn's role may
    follow the one before). Invalid turns are flagged, never dropped.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", "role", "text",
        (F.row_number().over(order) - 1).alias("number"),
        F.coalesce(F.lag("role").over(order), F.lit("")).alias("previous"))
    allowed = F.lit(False)
    for name, after in template.order.items():
        allowed = allowed | ((F.col("role") == name) & F.col("previous").isin(*after))
    learned = F.col("role").isin(*template.learned)

    def part(place: int, content: Column, loss: Column) -> Column:
        return F.struct(F.lit(place).alias("part"), content.alias("segment"), loss.alias("loss"))

    parts = F.array(
        part(0, F.concat(F.lit(template.open), escape(F.col("role"), template), F.lit(template.head)), F.lit(False)),
        part(1, escape(F.col("text"), template), learned),
        part(2, F.lit(template.close), F.lit(False)))
    return rows.select("conv_id", "number", allowed.alias("valid_turn"), F.inline(parts)).select(
        "conv_id", F.struct("number", "part").alias("place"), "segment", "loss", "valid_turn")


def render(parts: DataFrame) -> DataFrame:
    """Join segments into one text for each conversation.

    Returns conv_id, formatted, loss_spans (start and length in characters of
    every learned segment, in order) and valid (whether all turns came in an
    allowed order). A conversation is one string by nature, so one of them must
    fit in a task; different conversations never meet.
    """
    start = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("length", F.char_length("segment")).withColumn(
        "start", F.coalesce(F.sum("length").over(start), F.lit(0)))
    whole = F.array_sort(F.collect_list(F.struct("place", "segment", "start", "length", "loss")))
    return placed.groupBy("conv_id").agg(whole.alias("parts"), F.min("valid_turn").alias("valid")).select(
        "conv_id",
        F.array_join(F.col("parts.segment"), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["loss"]),
                    lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss_spans"),
        "valid")


def read_back(rendered: DataFrame, template: Template = CHAT) -> DataFrame:
    """Recover from rendered text the turns (role, text) and the learned texts, unescaped."""
    turns = F.slice(F.split("formatted", _literal(template.open)), 2, 1 << 30)

    def turn(rendered_turn: Column) -> Column:
        head = F.substring_index(rendered_turn, template.head, 1)
        body = F.substring(rendered_turn, F.char_length(head) + len(template.head) + 1, F.char_length(rendered_turn))
        return F.struct(
            unescape(head).alias("role"),
            unescape(F.substring(body, F.lit(1), F.char_length(body) - len(template.close))).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return rendered.select("*", F.transform(turns, turn).alias("turns"), learned.alias("learned"))


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render all conversations and sum up what reading the result back gives."""
    back = read_back(render(segments(turns)))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.col("valid").alias("valid_order"))
