"""Conversations as training text, in Spark expressions only.

A conversation becomes ``<s>`` and its turns: ``[SYS]system[/SYS]``,
``[INST]user[/INST]``, ``assistant</s>`` and, for any other role,
``[ROLE]role[NEXT]text[/ROLE]``. Neighbouring turns of one role share their marks,
with ``[NEXT]`` between the texts. Where a text itself holds one of these marks, a
backslash goes before the mark's last character (one more if some are there
already), so a text cannot end its turn and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, NEXT, END = "<s>", "[NEXT]", "</s>"
_MARK = r"(</?s|\[/?(?:INST|SYS|ROLE|NEXT))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _MARK + r"(\\*)([>\]])", r"$1\\$2$3")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, _MARK + r"\\(\\*)([>\]])", r"$1$2$3")


def _marks(role: Column) -> tuple[Column, Column]:
    """What goes before and after the texts of a role."""
    before = F.when(role == "assistant", "").when(role == "user", "[INST]").when(role == "system", "[SYS]")
    after = F.when(role == "assistant", END).when(role == "user", "[/INST]").when(role == "system", "[/SYS]")
    return before.otherwise(F.concat(F.lit("[ROLE]"), escaped(role), F.lit(NEXT))), after.otherwise("[/ROLE]")


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` has the start (from 0) and length, in code points, of each assistant
    text in ``formatted``: what a model is trained to write. Turns are ordered by number;
    equal numbers by role and text, repeated rows included. Null roles and texts count
    as empty. Rows without a key form one conversation. Other columns are ignored.
    """
    empty = F.lit("")
    collected = turns.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"), F.coalesce(F.col(text), empty).alias("text")
    ))).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        """A turn with its marks; the place of its text; neighbours of the same role are merged."""
        before, after = _marks(t["role"])
        follows = F.coalesce(F.get(F.col("turns"), i - 1)["role"] == t["role"], F.lit(False))
        goes_on = F.coalesce(F.get(F.col("turns"), i + 1)["role"] == t["role"], F.lit(False))
        return F.struct(
            F.when(follows, F.lit("")).otherwise(before).alias("before"), escaped(t["text"]).alias("text"),
            F.when(goes_on, F.lit(NEXT)).otherwise(after).alias("after"), (t["role"] == "assistant").alias("loss"),
        )

    def placed(done: Column, p: Column) -> Column:
        start = done["at"] + F.char_length(p["before"])
        size = F.char_length(p["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct(
            (start + size + F.char_length(p["after"])).alias("at"),
            F.when(p["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(len(BEGIN)).alias("at"), F.expr("cast(array() AS array<struct<start: int, length: int>>)").alias("spans"))
    pieces = collected.select("key", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        F.col("key").alias(key),
        F.concat(F.lit(BEGIN), F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")).alias("formatted"),
        F.aggregate("pieces", nothing, placed)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: str) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    blocks = F.regexp_extract_all(F.substring(formatted, len(BEGIN) + 1, 2**31 - 1), F.lit(r"(?s)(.*?)(\[/INST\]|\[/SYS\]|\[/ROLE\]|</s>)"), F.lit(0))

    def turns(block: Column) -> Column:
        other = block.endswith("[/ROLE]")
        inner = F.regexp_replace(block, r"^\[(INST|SYS|ROLE)\]|(\[/(INST|SYS|ROLE)\]|</s>)$", "")
        texts = F.split(inner, r"\[NEXT\]", -1)
        role = F.when(block.endswith(END), "assistant").when(block.endswith("[/INST]"), "user").when(
            block.endswith("[/SYS]"), "system").otherwise(restored(F.get(texts, F.lit(0))))
        texts = F.when(other, F.slice(texts, F.lit(2), F.size(texts))).otherwise(texts)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), restored(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: str, spans: str) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(spans, lambda s: restored(F.substring(F.col(formatted), s["start"] + 1, s["length"])))


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Formats conversations and digests what can be read back from the result.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text, with a line feed
    after both; ``loss_chars`` and ``loss_sha256`` the assistant texts, joined.
    """
    read = format_conversations(turns, key).select(
        key, "formatted", read_turns("formatted").alias("turns"), F.array_join(read_loss("formatted", "loss_spans"), "").alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
