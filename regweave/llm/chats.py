r"""Chat formatting: conversations as single texts whose marks can't be confused with what was said.

Neighbouring turns of one role become one block: ``<|role|>user<|text|>Hello.<|text|>Are you there?<|end|>``. All
marks begin with ``<|``. In roles and texts a backslash is put between these two characters, and one more if there are
some already, so every chat text can be turned back into its turns.

A formatted conversation is a list of segments. Their concatenation is the chat text, and ``loss`` tells which of them a
model learns to write: the texts of the assistant, without marks. Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Returns one row for each ``conv_id``, null included, with its ``segments``: structs of ``text`` and ``loss``, true for
    the texts of the roles in ``learn``. Turns are put in order of ``turn``, null first, then of role and text. Null roles
    and texts are empty; repeated rows are turns of their own. A conversation must fit into a Spark string (2 GB).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    spoken = F.col("turns")
    starts = F.filter(F.sequence(F.lit(0), F.size(spoken) - 1), lambda i: (i == 0) | (F.get(spoken, i)["role"] != F.get(spoken, i - 1)["role"]))
    chats = chats.withColumn("starts", starts)

    def block(start: Column, k: Column) -> Column:
        """Merge the turns from one change of role to the next."""
        end = F.coalesce(F.get("starts", k + 1), F.size(spoken))
        return F.struct(F.get(spoken, start)["role"].alias("role"), F.transform(F.slice(spoken, start + 1, end - start), lambda t: t["text"]).alias("texts"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(block: Column) -> Column:
        mark, learned = F.lit(False), block["role"].isin(*learn)
        said = F.transform(block["texts"], lambda t: F.array(segment(F.lit(TEXT), mark), segment(escape(t), learned)))
        return F.concat(F.array(segment(F.concat(F.lit(ROLE), escape(block["role"])), mark)), F.flatten(said),
                        F.array(segment(F.lit(END), mark)))

    return (chats.select("conv_id", F.transform("starts", block).alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")))


def chat_text(segments: Column | str) -> Column:
    """The whole chat text of a conversation's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """What was said in the segments under the loss mask, in order, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Turn a chat text back into its turns: structs of ``role`` and ``text``."""
    blocks = F.transform(F.split(F.replace(text, F.lit(END), F.lit("")), r"<\|role\|>"), lambda b: F.split(b, r"<\|text\|>"))
    # The first block is what comes before the first mark, so it has no texts.
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.slice(b, F.lit(2), F.size(b)), lambda t: F.struct(unescape(F.get(b, F.lit(0))).alias("role"), unescape(t).alias("text")))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: how many turns, how much to learn, and digests of both.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` all text under the loss mask.
    """
    chats = format_chats(turns).select("conv_id", chat_text("segments").alias("chat"), learned_text("segments").alias("learned"))
    back = chats.withColumn("turns", read_turns(F.col("chat")))
    line = F.lit("\n")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("chat").cast("long").alias("formatted_chars"))
