"""Chat formatting: every assistant turn becomes a training example of its own.

An example is a context (all earlier turns of the conversation and the opening of the reply)
and a target (the reply and its end mark). Only the target is trained on, so each reply is
learnt exactly once. Turns after the last reply, and conversations without any reply, appear as
one more row without a target, so the output holds every turn.

Each turn reads `<|turn|>role<|text|>text<|end|>`. Control strings inside roles and texts, the
template's own and those of common tokenizers, get one backslash after their first character,
and `unescape` takes exactly one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY_ROLE = "assistant"
# What follows the first character of a control string: <|...|>, <s>, </s>, <unk>, [INST], [/INST].
_REST = r"(?=\||/?s>|unk>|/?INST\])"


def escape(text: Column) -> Column:
    """`text` without any control string; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per reply: conv_id, example (from 1), n_turns so far, last, context, target.

    `last` marks the row that ends with the conversation's last turn; its context and target
    together hold the whole conversation. Turns are ordered by `order`, then role and text, so
    repeated turn numbers have a fixed place; repeated rows are turns of their own. Null roles
    and texts are empty; a null conversation id is one conversation. A conversation is built in
    one row, so it has to fit into one, as the training example itself does.
    """
    opening = F.concat(F.lit(TURN), escape(F.col(role)), F.lit(TEXT))
    turn = F.struct(F.col(order).alias("at"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                    opening.alias("opening"), F.concat(escape(F.col(text)), F.lit(END)).alias("body"))
    talks = (turns.groupBy(F.col(conversation).alias("conv_id"))
             .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
             .withColumn("n", F.size("turns"))
             .withColumn("stops", F.expr(
                 f"filter(sequence(1, n), i -> turns[i - 1].role = '{REPLY_ROLE}' or i = n)")))
    one = F.expr("""transform(stops, (i, k) -> struct(
        k + 1 as example, i as n_turns, i = n as last, turns[i - 1].role as role,
        concat(array_join(transform(slice(turns, 1, i - 1), t -> concat(t.opening, t.body)), ''),
               turns[i - 1].opening) as context,
        turns[i - 1].body as body))""")
    e = talks.select("conv_id", F.explode(one).alias("e")).select("conv_id", "e.*")
    reply = F.col("role") == REPLY_ROLE
    return e.select("conv_id", "example", "n_turns", "last",
                    F.when(reply, F.col("context")).otherwise(F.concat("context", "body")).alias("context"),
                    F.when(reply, F.col("body")).alias("target"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of struct(role, text), unescaped."""
    parts = F.slice(F.split(formatted, r"<\|end\|>", -1), F.lit(1), F.size(F.split(formatted, r"<\|end\|>", -1)) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests per conversation, read back from its examples alone.

    n_turns and turns_sha256 cover all turns (role, newline, text, newline each); loss_chars and
    loss_sha256 cover the replies' texts in order; formatted_chars counts all contexts and targets.
    """
    whole = F.when(F.col("last"), read_turns(F.concat("context", F.coalesce("target", F.lit("")))))
    rows = examples.withColumn("turns", whole).select(
        "conv_id", "example",
        F.size("turns").cast("long").alias("n"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("sha"),
        unescape(F.regexp_replace("target", r"<\|end\|>$", "")).alias("reply"),
        (F.length("context") + F.coalesce(F.length("target"), F.lit(0))).cast("long").alias("chars"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda r: r["reply"]), "")
    return (rows.groupBy("conv_id")
            .agg(F.max("n").alias("n_turns"), F.max("sha").alias("turns_sha256"), replies.alias("loss"),
                 F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
