"""Format conversations for training and read them back.

A conversation becomes one text. Adjacent turns of the same role form one block:

    <|role|>user<|text|>Hello<|next|>Are you there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Only the template writes `<|`. Where a text or role holds `<|`, or that with backslashes in between, it
gets one more backslash between the two characters, which `unescape` removes again; all other text
stays as it is. The loss mask lists the places of the assistant's texts, without any markers.

Formatting and reading back are DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text with every control sequence made harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _merged(turns: Column) -> Column:
    """Adjacent turns of one role as blocks (role, texts), in order."""
    starts = F.filter(F.sequence(F.lit(1), F.size(turns)), lambda i: (i == 1) | (
        F.element_at(turns, i)["role"] != F.element_at(turns, F.greatest(i - 1, F.lit(1)))["role"]))
    ends = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(turns) + 1))
    return F.transform(F.arrays_zip(starts.alias("first"), ends.alias("after")), lambda b: F.struct(
        F.element_at(turns, b["first"])["role"].alias("role"),
        F.transform(F.slice(turns, b["first"], b["after"] - b["first"]), lambda t: t["text"]).alias("texts")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, `formatted` and `loss_spans`, the (start, length) in code points of every text of
    `trained_role`. Turns are sorted by turn, null first, then role and text; repeated rows stay. Null
    roles and texts count as empty; rows with a null conv_id form one conversation. Longer
    conversations than fit a row cannot be formatted.
    """
    clean = turns.select("conv_id", F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("_turn"))
    talks = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    talks = talks.select("conv_id", _merged(F.col("_turns")).alias("_blocks"))
    block = lambda b: F.concat(F.lit(ROLE), b["role"], F.lit(TEXT), F.array_join(b["texts"], NEXT), F.lit(END))
    talks = talks.withColumn("_parts", F.transform("_blocks", block))
    return talks.select("conv_id", F.array_join("_parts", "").alias("formatted"),
                        _spans(F.col("_blocks"), trained_role).alias("loss_spans"))


def _spans(blocks: Column, role: str) -> Column:
    """Places of the texts of `role`: texts become (length, trained) with the markers between them as
    untrained stretches; running sums over that list give the starts."""
    stretch = lambda length, trained: F.struct(length.cast("long").alias("length"), trained.alias("trained"))
    marks = lambda n: stretch(F.lit(n), F.lit(False))
    head = lambda b: stretch(F.length(b["role"]) + len(ROLE + TEXT), F.lit(False))
    inside = lambda b: F.flatten(F.transform(b["texts"], lambda t: F.array(
        stretch(F.length(t), b["role"] == role), marks(len(NEXT)))))
    # The last marker of a block is the end marker instead of the separator.
    body = lambda b: F.concat(F.array(head(b)), F.slice(inside(b), 1, 2 * F.size(b["texts"]) - 1), F.array(marks(len(END))))
    pieces = F.flatten(F.transform(blocks, body))
    span = F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"))
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array(span).alias("spans"))

    def step(s: Column, p: Column) -> Column:
        found = F.struct(s["at"].alias("start"), p["length"].alias("length"))
        return F.struct((s["at"] + p["length"]).alias("at"),
                        F.when(p["trained"], F.array_append(s["spans"], found)).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(pieces, state, step, lambda s: F.slice(s["spans"], 2, F.size(s["spans"])))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    part = lambda text, mark: F.split(text, mark.replace("|", r"\|"), -1)
    blocks = F.filter(part(formatted, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        sides = part(F.substring(block, len(ROLE) + 1, 2**31 - 1), TEXT)
        return F.transform(part(sides[1], NEXT), lambda t: F.struct(
            unescape(sides[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def summarize(formatted: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted text and loss mask.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars, loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
