"""Training examples from conversations: one for every assistant turn, with all earlier turns as context.

An example is written in the common ``<|im_start|>role`` ... ``<|im_end|>``
template. Only the reply that the example is for is trainable. Control strings
inside texts get a backslash (``<|`` becomes ``<\\|``), which
:func:`turns_of` takes away again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def escaped(text: Column) -> Column:
    """``text`` without control strings: every ``<|``, backslashes between included, gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column, back: bool = False) -> Column:
    for plain, safe in ROLE_ESCAPES[::-1] if back else ROLE_ESCAPES:
        role = F.replace(role, F.lit(safe if back else plain), F.lit(plain if back else safe))
    return role


def training_examples(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id, example, formatted, loss_start, loss_end``: the text of every example and its trainable characters.

    Examples are numbered by conversation from 0. Turns after the last reply
    form one more example without trainable characters, so every turn is in
    the last example of its conversation. Null texts and roles count as empty.
    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own. The total text grows with the square of a
    conversation's turns, which is what separate examples mean.
    """
    filled = lambda name: F.coalesce(F.col(name), F.lit(""))
    told = (
        conversations.select(F.col(conv_id).alias("conv"), F.struct(F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text")).alias("row"))
        .groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    head = lambda r: F.concat(F.lit(START), _role(r["role"]), F.lit("\n"))
    replies = F.filter(F.sequence(F.lit(1), F.size("rows")), lambda n: (n == F.size("rows")) | (F.get("rows", n - 1)["role"] == TRAINED_ROLE))
    last = F.get("rows", F.col("upto") - 1)
    before = F.concat(F.array_join(F.slice("parts", 1, F.col("upto") - 1), ""), head(last))
    return (
        told.withColumn("parts", F.transform("rows", lambda r: F.concat(head(r), escaped(r["text"]), F.lit(END + "\n"))))
        .select("*", F.posexplode(replies).alias("example", "upto"))
        .select("conv", "example", before.alias("before"), last["role"].alias("role"), escaped(last["text"]).alias("reply"))
        .select(
            F.col("conv").alias(conv_id), "example", F.concat("before", "reply", F.lit(END + "\n")).alias("formatted"),
            F.length("before").alias("loss_start"),
            (F.length("before") + F.when(F.col("role") == TRAINED_ROLE, F.length("reply")).otherwise(0)).alias("loss_end"),
        )
    )


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text as ``array<struct<role, text>>``, as they were before formatting."""
    parts = F.split(formatted, r"<\|im_start\|>")
    body = lambda p: F.substring(p, F.position(F.lit("\n"), p) + 1, F.length(p) - F.position(F.lit("\n"), p) - len(END) - 1)
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        _role(F.substring_index(p, "\n", 1), back=True).alias("role"), unescaped(body(p)).alias("text")
    ))


def trained_text(formatted: Column, loss_start: Column, loss_end: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescaped(F.substring(formatted, loss_start + 1, loss_end - loss_start))


def conversation_digests(examples: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its formatted examples, to compare with the source.

    ``n_turns``; ``turns_sha256`` over role, line break, text and line break of
    every turn; ``loss_chars`` and ``loss_sha256`` over all trainable text in
    order; ``formatted_chars`` over all examples.
    """
    whole = (
        examples.groupBy(conv_id).agg(
            turns_of(F.max_by("formatted", "example")).alias("turns"),
            F.array_join(F.transform(
                F.sort_array(F.collect_list(F.struct("example", trained_text(*map(F.col, ("formatted", "loss_start", "loss_end"))).alias("text")))),
                lambda e: e["text"],
            ), "").alias("trained"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        conv_id, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
