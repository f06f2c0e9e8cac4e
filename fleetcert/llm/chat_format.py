"""Chat formatting with a grammar that can always be read back.

A conversation is rendered as one text, turn by turn::

    [INST]role[/INST]text</s>

``read_turns`` is the deterministic parser of that grammar. Before rendering,
each role and text is put through a one-turn round trip; content that comes
back different (it holds a control string, or looks like an escaped one) gets
one more backslash inside its control strings, which the parser takes away
again. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.llm.columns import fresh

OPEN, HEAD, CLOSE = "[INST]", "[/INST]", "</s>"

# What follows the first character of a control string, behind any number of backslashes.
_TAIL = r"(\\*(?:/?INST\]|/s>))"
_ESCAPED = r"(?<=[\[<])\\" + _TAIL
_CONTROL = r"(?<=[\[<])" + _TAIL


def escape(content: Column) -> Column:
    """One backslash more in every control string; ``unescape`` undoes it exactly."""
    return F.regexp_replace(content, _CONTROL, r"\\$1")


def unescape(content: Column) -> Column:
    """One backslash less in every escaped control string."""
    return F.regexp_replace(content, _ESCAPED, "$1")


def _turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(HEAD), text, F.lit(CLOSE))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    parts = F.split(formatted, rf"\Q{CLOSE}\E")

    def turn(part: Column) -> Column:
        sides = F.split(part, rf"\Q{HEAD}\E", 2)
        role = F.substring(F.get(sides, F.lit(0)), len(OPEN) + 1, 2**31 - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.get(sides, F.lit(1))).alias("text"))

    # The last part lies behind the last closing mark and is empty.
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def _safe(content: Column, alone: Column, field: str) -> Column:
    """``content``, escaped if it holds a control string or the one-turn text ``alone`` gives it back changed."""
    back = read_turns(alone)
    same = (F.size(back) == 1) & F.get(back, F.lit(0))[field].eqNullSafe(content)
    free = F.lit(True)
    for mark in (OPEN, HEAD, CLOSE):
        free &= ~content.contains(mark)
    return F.when(free & same, content).otherwise(escape(content))


def format_chats(
    turns: DataFrame,
    chat: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its key, ``formatted``, ``loss`` and ``intact``.

    ``loss`` lists the spans (``start`` from 0 and ``chars``, in code points) of
    the texts by the role ``learn``. ``intact`` is true when the rendered text
    parses back into the source turns. Turns are ordered by number (null last), then role,
    then text; null roles and texts count as empty, rows without a key are one
    conversation, repeated rows are repeated turns. A conversation is gathered
    in one row, as its text is one value.
    """
    said = turns.select(
        F.col(chat).alias("chat"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    nobody = F.lit("")
    safe = said.withColumn("safe_role", _safe(F.col("role"), _turn(F.col("role"), nobody), "role")).withColumn(
        "safe_text", _safe(F.col("text"), _turn(nobody, F.col("text")), "text")
    )
    piece = _turn(F.col("safe_role"), F.col("safe_text"))
    so_far = Window.partitionBy("chat").orderBy(F.col("turn").asc_nulls_last(), "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = safe.withColumn("piece", piece).withColumn(
        "start", F.coalesce(F.sum(F.length("piece")).over(so_far), F.lit(0))
    )
    sizes = (F.length("safe_role").alias("r"), F.length("safe_text").alias("t"))
    whole = placed.groupBy("chat").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", "role", "text", *sizes))).alias("all")
    )
    spans = F.transform(
        F.filter("all", lambda x: x["role"] == learn),
        lambda x: F.struct((x["start"] + len(OPEN) + x["r"] + len(HEAD)).alias("start"), x["t"].alias("chars")),
    )
    source = F.transform("all", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    (key,) = fresh(turns.select(F.lit(0).alias("formatted"), F.lit(0).alias("loss"), F.lit(0).alias("intact")), chat)
    rendered = whole.withColumn("formatted", F.array_join(F.transform("all", lambda x: x["piece"]), ""))
    intact = (read_turns(F.col("formatted")) == source).alias("intact")
    return rendered.select(F.col("chat").alias(key), "formatted", spans.alias("loss"), intact)


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was said: spans in order, nothing between."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["chars"]))), ""
    )
