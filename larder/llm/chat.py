"""Conversations as training examples: one per assistant turn, with all earlier turns as its context.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed.
Texts are escaped so that none can pose as a turn. Only built-in expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.skew import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that ``<|`` is left to the control strings."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(
    turns: DataFrame, trained_role: str = "assistant", block_chars: int = 8 << 20
) -> DataFrame:
    """From rows of ``conv_id``, ``turn``, ``role`` and ``text``, one example for each turn of ``trained_role``.

    An example has ``conv_id``, ``n_turns``, the formatted ``text`` up to and including its reply,
    and the reply's place in it, from ``loss_start`` up to ``loss_end`` in code points. The last
    example of a conversation ``is_whole``. Where a conversation does not end in a reply, that one
    has an empty mask: it keeps the closing turns, and a trainer can skip it.

    A null role or text is empty, and null ids form one conversation. Null turns come last, and
    ties go by role and text. Repeated rows are repeated turns.

    A conversation must fit in a row, since its last example holds all of it. Its examples grow
    with the square of its length, so beyond ``block_chars`` they are shared among tasks.
    """
    transcripts = _build_transcripts(turns, trained_role)
    per_block = F.greatest(
        F.floor(F.lit(block_chars) / F.length("transcript")), F.lit(1)
    ).cast("int")
    is_short = F.size("cuts") <= per_block
    blocks = (
        transcripts.where(~is_short)
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("cuts"), per_block)))
        .withColumn("cuts", F.slice("cuts", F.col("first"), per_block))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
    )
    cuts = (
        transcripts.where(is_short)
        .unionByName(blocks)
        .select("conv_id", "transcript", F.inline("cuts"))
    )
    text = F.substring("transcript", F.lit(1), F.col("end")).alias("text")
    return cuts.select("conv_id", "n_turns", text, "loss_start", "loss_end", "is_whole")


def _build_transcripts(turns: DataFrame, trained_role: str) -> DataFrame:
    """Each conversation's formatted ``transcript`` and the ``cuts`` at which its examples end."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    closing = f"{TURN_END}\n"
    rendered = (
        turns.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn("body", escape(F.col("text")))
        .withColumn(
            "rendered",
            F.concat(
                F.lit(TURN_START),
                F.url_encode("role"),
                F.lit("\n"),
                "body",
                F.lit(closing),
            ),
        )
    )
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    placed = rendered.withColumns(
        {
            "n_turns": F.row_number().over(in_order),
            "end": F.sum(F.length("rendered"))
            .over(in_order.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
            "is_whole": F.isnull(F.lead("role").over(in_order)),
        }
    )
    is_reply = F.col("role") == trained_role
    loss_end = F.col("end") - len(closing)
    loss_start = loss_end - F.when(is_reply, F.length("body")).otherwise(0)
    cut = F.struct(
        "n_turns",
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    return placed.groupBy("conv_id").agg(
        _concat_ordered("n_turns", "rendered").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_reply | F.col("is_whole"), cut))).alias(
            "cuts"
        ),
    )


def _concat_ordered(place: str, text: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(F.struct(place, text)))[text], "")


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of an example, as they were before formatting."""

    def parse(turn: Column) -> Column:
        line_feed = F.instr(turn, "\n")
        role = F.substring(
            turn, F.lit(len(TURN_START) + 1), line_feed - len(TURN_START) - 1
        )
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(turn, line_feed + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E\n"), ""), parse
    )


def loss_mask_text() -> Column:
    """What an example's loss mask covers, unescaped."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Read examples back, to prove per conversation that no turn was lost and each reply is trained once.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn. ``loss_chars`` and
    ``loss_sha256`` cover the masked texts in order. ``formatted_chars`` adds up all examples.
    """
    turns = F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns")
    plain = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.select(
        "conv_id",
        "n_turns",
        turns,
        loss_mask_text().alias("reply"),
        F.length("text").alias("size"),
    )
    digests = parsed.withColumns(
        {
            "n_parsed": F.array_size("turns"),
            "turns": F.sha2(F.array_join(plain, ""), 256),
        }
    )
    return (
        digests.groupBy("conv_id")
        .agg(
            F.max("n_parsed").cast("long").alias("n_parsed"),
            F.max("turns").alias("turns_sha256"),
            _concat_ordered("n_turns", "reply").alias("trained"),
            F.sum("size").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.col("n_parsed").alias("n_turns"),
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
