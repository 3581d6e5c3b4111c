"""Format conversations as training examples, one for every assistant reply.

A formatted turn reads ``### role: text</turn>`` and a line break. Inside roles
and texts the characters these marks start with are written as two-character
escapes, so no text can open or close a turn and everything reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: Escapes, in the order in which they are written; read back in reverse.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Expand every assistant turn into an example with all turns before it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``n_turns`` (turns in the example),
    ``formatted``, and ``loss_start`` and ``loss_length``: the characters of
    ``formatted`` that are trained on, always the last turn's text alone.

    Turns are ordered by ``turn``, then role and text, so repeated turn numbers
    have one order. A null role or text is empty. Turns after the last
    assistant reply (or a conversation without one) give one more example with
    nothing to train on (``loss_length`` 0), so that no turn is lost.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.select("conv_id", row.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(TURN_START), escape(t.role), F.lit(ROLE_END), escape(t.text), F.lit(TURN_END))).alias("written"),
        F.transform("turns", lambda t: F.when(t.role == "assistant", F.length(escape(t.text))).otherwise(-1)).alias("reply"))
    examples = written.select("conv_id", "written", F.posexplode("reply").alias("at", "length")).where(
        (F.col("length") >= 0) | (F.col("at") == F.size("written") - 1))
    formatted = examples.select(
        "conv_id", (F.col("at") + 1).alias("n_turns"), F.greatest("length", F.lit(0)).alias("loss_length"),
        F.array_join(F.slice("written", 1, F.col("at") + 1), "").alias("formatted"))
    return formatted.select(
        "conv_id", "n_turns", "formatted",
        (F.length("formatted") - len(TURN_END) - F.col("loss_length")).alias("loss_start"), "loss_length")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted example."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(TURN_START) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substr(x, F.locate(ROLE_END, x) + len(ROLE_END))).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Read examples back and sum up each conversation for comparison with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text that is trained on) and ``formatted_chars`` over all its examples.
    """
    reply = unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.select("conv_id", "n_turns", "formatted", F.struct("n_turns", reply.alias("reply")).alias("loss")).groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("longest"), F.sort_array(F.collect_list("loss")).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    read = whole.select("conv_id", read_turns(F.col("longest")).alias("turns"), F.array_join("losses.reply", "").alias("loss"), "formatted_chars")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
