"""Conversations as one formatted text each, in Spark expressions only.

Turns are sorted, adjacent turns of one role share a frame, and everything is joined with
four markers:

    <s>user[INST]first message[/INST]second message</s><s>assistant[INST]answer</s>

Markers inside roles and messages get a backslash after their first character, and one more
if they already have some, so the format reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, HEADER_END, NEXT_MESSAGE, END = "<s>", "[INST]", "[/INST]", "</s>"
_MARKER = r"(/?s>|/?INST\])"
LOSS_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARKER}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARKER}", r"$1$2$3")


def formatted(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", loss_role: str = LOSS_ROLE
) -> DataFrame:
    """Columns conversation, `formatted` and `loss`, one row for each conversation.

    ``loss`` has start and length, in characters of the formatted text, of each message of
    ``loss_role``. NULL texts and roles count as empty, and a NULL turn comes first. Turns
    with the same number follow by role and text; repeated rows stay. A conversation's text is
    built in one place, since it is one value of the result.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(message)).alias("formatted"))

    def framed(t: Column, before: Column) -> Column:
        head = F.concat(F.lit(START), escaped(t["role"]), F.lit(HEADER_END))
        joint = F.when(before.isNull(), head).when(before["role"] == t["role"], F.lit(NEXT_MESSAGE)).otherwise(F.concat(F.lit(END), head))
        return F.struct(joint.alias("joint"), escaped(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss"))

    pieces = sorted_turns.withColumn(
        "formatted", F.transform(F.array("formatted"), lambda turns: F.transform(turns, lambda t, i: framed(t, F.get(turns, i - 1))))[0]
    )
    whole = F.concat(F.array_join(F.transform("formatted", lambda p: F.concat(p["joint"], p["text"])), ""), F.lit(END))
    span = "struct<start:bigint,length:bigint>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def advance(state: Column, p: Column) -> Column:
        start = state["at"] + F.char_length(p["joint"])
        length = F.char_length(p["text"]).cast("long")
        spans = F.when(p["loss"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), length.alias("length"))))).otherwise(state["spans"])
        return F.struct((start + length).alias("at"), spans.alias("spans"))

    return pieces.select(conversation, whole.alias("formatted"), F.aggregate("formatted", begin, advance, lambda s: s["spans"]).alias("loss"))


def messages(text: Column) -> Column:
    """The role and text of each message, read back from a formatted conversation."""
    frames = F.filter(F.split(text, END), lambda frame: frame != "")

    def opened(frame: Column) -> Column:
        header = F.locate(HEADER_END, frame)
        role = unescaped(F.substring(frame, F.lit(len(START) + 1), header - len(START) - 1))
        body = F.substring(frame, header + len(HEADER_END), F.char_length(frame))
        return F.transform(F.split(body, r"\[/INST\]"), lambda m: F.struct(role.alias("role"), unescaped(m).alias("text")))

    return F.flatten(F.transform(frames, opened))


def under_loss(text: Column, loss: Column) -> Column:
    """All text under the loss mask, without the escapes."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
